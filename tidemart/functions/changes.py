"""Column expressions for change data capture (CDC) records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tidemart.model.feeds import EFFECTIVE_OPERATIONS, OPERATION_LABELS


def has_operation(operations: Iterable[int]) -> Column:
    """Check whether a change's `cdc_op` is one of `operations`."""
    return expr(f"cdc_op IN ({', '.join(map(str, operations))})")


def is_effective_between(from_lsn: bytes | None, to_lsn: bytes) -> Column:
    """Check whether a change is a delete, insert or update in the LSN range `(from_lsn, to_lsn]`.

    The lower bound is exclusive so that consecutive ranges don't overlap. A `from_lsn` of `None`
    means the start of the log.
    """
    lsn = col("start_lsn")
    in_range = lsn <= to_lsn if from_lsn is None else (lsn > from_lsn) & (lsn <= to_lsn)
    return in_range & has_operation(EFFECTIVE_OPERATIONS)


def operation_label() -> Column:
    """Map `cdc_op` to its operation name, or UNKNOWN for an unrecognized code."""
    cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in OPERATION_LABELS.items()
    )
    return expr(f"CASE cdc_op {cases} ELSE 'UNKNOWN' END")


def row_hash(columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of the columns as `|`-joined strings, or null if there are none.

    Nulls are skipped along with their separator, so different rows can have the same hash. Merges
    therefore compare the columns directly.
    """
    if not columns:
        return expr("string(NULL)")
    string_casts = ", ".join(f"string({column})" for column in columns)
    return expr(f"sha2(concat_ws('|', {string_casts}), 256)")
