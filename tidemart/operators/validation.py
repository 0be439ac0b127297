"""Validation of change records, and casting of text columns to their declared types."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring
from pyspark.sql.types import StructField, StructType

from tidemart.model import schemas
from tidemart.model.feeds import OPERATION_LABELS, UPSERT_OPERATIONS, Feed
from tidemart.operators.joins import join_lookup

# A log sequence number (LSN) is 10 bytes, or 20 hex digits.
LSN_DIGITS = 20


class Check(NamedTuple):
    """A validation rule for one column. `fails` and `cut_value` are SQL expressions."""

    column: str
    fault: str
    fails: str
    cut_value: str = "string(NULL)"

    @property
    def finding(self) -> str:
        """SQL for the check's entry in `faults`, which is null if the row passes."""
        entry = (
            f"struct('{self.column}', '{self.fault}', {self.cut_value} AS cut_value)"
        )
        return f"if({self.fails}, {entry}, NULL)"


class ValidationResult(NamedTuple):
    """Input rows, each in exactly one of `valid` and `faulty`. Errors are listed in `faults`."""

    valid: DataFrame
    faulty: DataFrame


def build_required_checks(feed: Feed) -> list[Check]:
    """Build not-null checks on the required columns of inserts and updates.

    These are the only checks that the merges require.
    """
    return [
        Check(column, "missing", f"cdc_op IN {UPSERT_OPERATIONS} AND {column} IS NULL")
        for column in feed.required
    ]


def build_all_checks(feed: Feed) -> list[Check]:
    """Build the checks for required columns, operation codes and declared column widths."""
    operation_check = Check(
        "cdc_op", "unknown_op", f"cdc_op NOT IN {tuple(OPERATION_LABELS)}"
    )
    length_checks = [
        Check(
            column,
            "too_long",
            f"cdc_op IN {UPSERT_OPERATIONS} AND char_length({column}) > {width}",
            f"left({column}, {width})",
        )
        for column, width in feed.widths.items()
    ]
    return [operation_check, *build_required_checks(feed), *length_checks]


def validate_changes(changes: DataFrame, checks: Sequence[Check]) -> ValidationResult:
    """Split changes into those that pass every check and those that don't."""
    fails_any = " OR ".join(f"({check.fails})" for check in checks) or "false"
    error_entries = ", ".join(check.finding for check in checks)
    errors_sql = f"cast(array_compact(array({error_entries})) AS {schemas.VALIDATION_ERRORS.simpleString()}) AS faults"
    invalid_df = changes.filter(fails_any).selectExpr("*", errors_sql)
    return ValidationResult(changes.filter(f"({fails_any}) IS NOT TRUE"), invalid_df)


def filter_valid_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the changes that pass the required-column checks and can be merged."""
    return validate_changes(changes, build_required_checks(feed)).valid


def with_supplied_values(
    rejected_df: DataFrame, corrections: DataFrame, feed: Feed
) -> DataFrame:
    """Fill missing required values from `corrections` and add an `is_complete` flag.

    A change is only filled if that leaves no required value missing. Corrections are matched to
    changes on `feed`, key, `start_lsn`, `seqval` and `cdc_op`. For each column, the non-null value
    with the highest `fix_id` is used.
    """
    change_key = struct(feed.key, "start_lsn", "seqval", "cdc_op").alias("_change")
    latest_exprs = (
        f"max_by({c}, fix_id) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in feed.required
    )
    latest_values = F.expr(f"struct({', '.join(latest_exprs)}) AS _supplied")
    latest_corrections = (
        corrections.filter(col("feed") == feed.name)
        .groupBy(change_key)
        .agg(latest_values)
    )
    fill_exprs = {name: f"coalesce({name}, _supplied.{name})" for name in feed.required}
    is_complete = " AND ".join(f"{expr} IS NOT NULL" for expr in fill_exprs.values())
    return (
        join_lookup(
            rejected_df.select("*", change_key), latest_corrections, "_change", "left"
        )
        .withColumn("is_complete", F.expr(is_complete))
        .withColumns(
            {
                c: F.expr(f"if(is_complete, {expr}, {c})")
                for c, expr in fill_exprs.items()
            }
        )
        .drop("_change", "_supplied")
    )


def truncate_to_widths(changes: DataFrame, feed: Feed) -> DataFrame:
    """Truncate strings to their declared widths, as an alternative to rejecting the row."""
    truncated_columns = {
        column: substring(column, 1, width) for column, width in feed.widths.items()
    }
    return changes.withColumns(truncated_columns)


def cast_text_columns(
    raw_df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Cast text columns to the types in `schema`, matching them by name.

    Columns missing from the input get their default, or null. A value that fails to cast becomes
    null; `bad_columns` then lists the failed columns, sorted and comma-separated, and
    `original_text` holds the raw row as JSON. If a row has a `malformed_line`, that is used as its
    `original_text`. Both columns are null for valid rows.
    """
    present_fields = [field for field in schema if field.name in raw_df.columns]
    failures = ", ".join(
        f"if({field.name} IS NOT NULL AND {_build_cast_sql(field)} IS NULL, '{field.name}', NULL)"
        for field in sorted(present_fields, key=lambda field: field.name)
    )
    bad_columns = f"nullif(concat_ws(',', {failures or 'NULL'}), '')"
    malformed_line = "malformed_line" if "malformed_line" in raw_df.columns else "NULL"
    checked_df = raw_df.selectExpr(
        "*", "struct(*) AS _text", f"{bad_columns} AS bad_columns"
    )
    typed_df = checked_df.selectExpr(
        *(f"{_build_cast_sql(field)} AS {field.name}" for field in present_fields),
        "bad_columns",
        f"coalesce({malformed_line}, if(bad_columns IS NULL, NULL, to_json(_text))) AS original_text",
    )
    missing_columns = {
        field.name: lit((defaults or {}).get(field.name)).cast(field.dataType)
        for field in schema
        if field not in present_fields
    }
    return typed_df.withColumns(missing_columns)


def _build_cast_sql(field: StructField) -> str:
    """Build a strict SQL cast that returns null for invalid values.

    Spark's own casts would accept a bare year as a date, and any string as binary.
    """
    name = field.name
    if field.dataType == schemas.LSN:
        return f"if(length({name}) = {LSN_DIGITS}, try_to_binary({name}, 'hex'), NULL)"
    cast_sql = f"try_cast({name} AS {field.dataType.simpleString()})"
    if field.dataType == schemas.DATE:
        return f"if({name} RLIKE '^ *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *$', {cast_sql}, NULL)"
    return cast_sql
