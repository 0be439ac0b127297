"""Sales measures over the star schema, with arbitrary grouping and filters.

selection = Selection(star, by=["month_start"], filters={"color": one_of("Red", "Blue")})
evaluate(selection, ["total_sales", "sales_ytd", "product_contribution"])
"""

from tidemart.measures.catalog import MEASURES, evaluate
from tidemart.measures.selection import (
    Filter,
    Selection,
    all_of,
    at_least,
    at_most,
    between,
    one_of,
)
from tidemart.measures.star import GoldStar, SilverStar, Star

__all__ = [
    "MEASURES",
    "Filter",
    "GoldStar",
    "Selection",
    "SilverStar",
    "Star",
    "all_of",
    "at_least",
    "at_most",
    "between",
    "evaluate",
    "one_of",
]
