"""Validation and repair of SCD Type 2 dimension history."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.functions.times import END_OF_TIME, timestamp_ntz_sql
from tidemart.model.feeds import Dimension
from tidemart.operators.joins import union_all
from tidemart.operators.ordering import with_next_value
from tidemart.operators.scd2 import VERSION_ORDER

# Error conditions for a version, where `next_from` is the start of its key's next version.
HISTORY_CHECKS = {
    "gap": "valid_to < next_from",
    "overlap": "valid_to > next_from",
    "empty": "valid_to <= valid_from",
    "stale_current": "is_current AND next_from IS NOT NULL",
    "flag": f"is_current != (valid_to = {timestamp_ntz_sql(END_OF_TIME)})",
}


class RepairResult(NamedTuple):
    """The kept versions with a `repaired` flag, and the dropped ones with their `drop_reason`."""

    kept: DataFrame
    dropped: DataFrame


def find_history_errors(versions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return one row per version and error. A closed last version is a deleted key, not a gap."""
    all_versions = union_all(
        df.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.key} AS row_key",
            *VERSION_ORDER,
            "valid_to",
            "is_current",
        )
        for dimension, df in versions.items()
    )
    with_next = _with_next_start(all_versions, "dimension", "row_key")
    checks_sql = ", ".join(
        f"if({condition}, '{error}', NULL)"
        for error, condition in HISTORY_CHECKS.items()
    )
    errors_sql = f"explode(array_compact(array({checks_sql}))) AS fault"
    return with_next.selectExpr(
        "dimension", "row_key", *VERSION_ORDER, errors_sql, "valid_to"
    )


def repair_history(versions: DataFrame, key: str) -> RepairResult:
    """Make each key's versions non-overlapping, with at most one of them current.

    Empty versions are dropped, as are those superseded by a later-loaded one with the same start.
    The rest end no later than the next begins, and are current if and only if still open-ended.
    Gaps are preserved because the values during them are unknown. The repair is idempotent.
    """
    empty = versions.filter(HISTORY_CHECKS["empty"]).selectExpr(
        "*", "'empty' AS drop_reason"
    )
    non_empty = versions.filter(f"NOT ({HISTORY_CHECKS['empty']})")
    with_next = _with_next_start(non_empty, key)
    superseded = with_next.filter("next_from = valid_from").selectExpr(
        "*", "'same_start' AS drop_reason"
    )

    new_valid_to = "least(valid_to, next_from)"
    is_open = f"({new_valid_to} = {timestamp_ntz_sql(END_OF_TIME)})"
    retained = with_next.filter("next_from IS DISTINCT FROM valid_from").withColumns(
        {
            "valid_to": expr(new_valid_to),
            "is_current": expr(is_open),
            "repaired": expr(f"valid_to != {new_valid_to} OR is_current != {is_open}"),
        }
    )
    return RepairResult(
        retained.drop("next_from"), empty.unionByName(superseded.drop("next_from"))
    )


def _with_next_start(versions: DataFrame, *keys: str) -> DataFrame:
    return with_next_value(versions, "next_from", "valid_from", keys, VERSION_ORDER)
