"""Ratio expressions that return null instead of failing on division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if `denominator` is null or zero.

    Both operands are cast first because dividing high-precision decimals keeps only a few decimal
    places.
    """
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def growth_rate(current: str, previous: str) -> Column:
    """Return the relative change from `previous` to `current`. A null `current` counts as zero."""
    return safe_divide(f"coalesce({current}, 0) - {previous}", previous)


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return one count as a percentage of another, rounded half-even to one decimal place."""
    percent_sql = f"try_divide(100 * cast({numerator} AS decimal(19,0)), {denominator})"
    return expr(f"cast(bround({percent_sql}, 1) AS decimal(4,1))")
