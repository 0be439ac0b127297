"""Column expressions that map codes and amounts to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

# Minimum sales for each customer value segment, and the fallback for all other customers.
SEGMENT_THRESHOLDS = {"High Value": 10000, "Medium Value": 5000, "Low Value": 1000}
LOWEST_SEGMENT = "At Risk"


def value_segment(
    sales: str, thresholds: Mapping[str, int] = SEGMENT_THRESHOLDS
) -> Column:
    """Return the highest segment whose threshold is met. Null sales map to `LOWEST_SEGMENT`."""
    amount = expr(sales)
    segments_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    cases = [when(amount >= thresholds[segment], segment) for segment in segments_desc]
    return coalesce(*cases, lit(LOWEST_SEGMENT))


def growth_color(growth: str) -> Column:
    """Return Green for positive growth and Red otherwise, including for null."""
    return expr(f"if({growth} > 0, 'Green', 'Red')")


def customer_type_name(code: str) -> Column:
    """Return Individual if the code is exactly `I`, and Store otherwise."""
    return expr(f"if({code} = 'I', 'Individual', 'Store')")
