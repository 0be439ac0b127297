"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit

# Sentinel `valid_to` for the current version of a record.
END_OF_TIME = datetime(9999, 12, 31)


def timestamp_ntz_sql(timestamp: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal column; `lit` would apply the system time zone."""
    return expr(timestamp_ntz_sql(timestamp))


def date_key(column: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from `start` to `end`, truncated toward zero."""
    return call_function("div", seconds_between(start, end), lit(60))


def epoch_month(date_expr: str) -> Column:
    """Return the number of months since January 1970 for a date or timestamp SQL expression."""
    return expr(f"(year({date_expr}) - 1970) * 12 + month({date_expr}) - 1")


def epoch_month_to_date(month_expr: str) -> Column:
    """Convert an `epoch_month` value to the first day of that month."""
    return expr(f"add_months(DATE '1970-01-01', {month_expr})")
