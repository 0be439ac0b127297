"""The star schema that measures query: order lines and the columns to group and filter them by."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from tidemart.model import schemas
from tidemart.model.calendar import Calendar
from tidemart.operators import star
from tidemart.operators.membership import bitmap_semi_join
from tidemart.operators.scd2 import get_current_versions


@dataclass(frozen=True)
class Axis:
    """A dimension of the star schema, with its join key, attributes and join type."""

    name: str
    key: str
    attributes: tuple[str, ...]
    join: str = "inner"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


PRODUCT = Axis(
    "product",
    "product_id",
    (
        "product_name",
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "product_subcategory_id",
        *star.CATEGORY_COLUMNS,
    ),
)
CUSTOMER = Axis(
    "customer",
    "customer_id",
    (
        "full_name",
        "account_number",
        "customer_type",
        *star.ADDRESS_COLUMNS,
        "customer_territory_id",
        "customer_territory_name",
    ),
)
TERRITORY = Axis(
    "territory", "territory_key", tuple(schemas.SALES_TERRITORY.names), join="left"
)
DATE = Axis(
    "date",
    "calendar_date",
    (
        "month_start",
        *(name for name in schemas.GOLD_DATE.names if name != "calendar_date"),
    ),
)
AXES = (PRODUCT, CUSTOMER, TERRITORY, DATE)

# Fact table columns. An order line's `calendar_date` is its order date.
LINE_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "product_id",
    "customer_id",
    "territory_key",
    "order_date",
    "order_date_key",
    "ship_date_key",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)

# The partition column of the persisted gold fact table.
MONTH_PARTITION = "order_month"

# Rename the customer's territory columns to distinguish them from the order line's territory.
_CUSTOMER_TERRITORY = {
    "territory_id": "customer_territory_id",
    "territory_name": "customer_territory_name",
}


@dataclass(frozen=True)
class Star(ABC):
    """A star schema, defined by its tables (keyed by name) and its calendar."""

    tables: Mapping[str, DataFrame]
    calendar: Calendar
    _dimensions: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    @cached_property
    def lines(self) -> DataFrame:
        """The order lines in the calendar range. Joins or `matched` must still drop any orphans."""
        lines_df = self._lines()
        partition_columns = {MONTH_PARTITION}.intersection(lines_df.columns)
        return lines_df.selectExpr(
            *LINE_COLUMNS, *partition_columns, "order_date AS calendar_date"
        )

    def dimension(self, axis: Axis, attributes: Sequence[str]) -> DataFrame:
        """Return one row per dimension member, with its key and the given attributes."""
        cache_key = (axis, *attributes)
        if cache_key not in self._dimensions:
            self._dimensions[cache_key] = self._dimension(axis, attributes)
        return self._dimensions[cache_key]

    def _dimension(self, axis: Axis, attributes: Sequence[str]) -> DataFrame:
        dim_df = self._members(axis, set(attributes))
        if axis == DATE:
            dim_df = dim_df.selectExpr(
                "*", "trunc(calendar_date, 'month') AS month_start"
            )
        if axis == CUSTOMER:
            dim_df = dim_df.withColumnsRenamed(_CUSTOMER_TERRITORY)
        return dim_df.select(axis.key, *attributes)

    @abstractmethod
    def matched(self, lines_df: DataFrame, axes: Collection[Axis]) -> DataFrame:
        """Return the lines that joining to `axes` would keep, without adding dimension columns."""

    @abstractmethod
    def _lines(self) -> DataFrame:
        """Return the lines ordered within the calendar range, with at least `LINE_COLUMNS`."""

    @abstractmethod
    def _members(self, axis: Axis, attributes: set[str]) -> DataFrame:
        """Return one row per member, with at least the source columns for `attributes`."""


class GoldStar(Star):
    """The star schema read from the five gold tables."""

    def matched(self, lines_df: DataFrame, axes: Collection[Axis]) -> DataFrame:
        return lines_df

    def _lines(self) -> DataFrame:
        return self.tables["gold_fact_sales"]

    def _members(self, axis: Axis, attributes: set[str]) -> DataFrame:
        return self.tables[f"gold_dim_{axis.name}"]


class SilverStar(Star):
    """The same star schema read directly from silver and lookup tables, without rebuilding gold.

    A lookup table is read only if one of its columns is requested.
    """

    def matched(self, lines_df: DataFrame, axes: Collection[Axis]) -> DataFrame:
        matched_df = lines_df
        for axis in (PRODUCT, CUSTOMER):
            if axis in axes:
                current_df = self.tables[f"silver_{axis.name}"].filter("is_current")
                matched_df = bitmap_semi_join(
                    matched_df, current_df, axis.key, keys_from=lines_df
                )
        return matched_df

    def _lines(self) -> DataFrame:
        lines_df = star.filter_lines_with_date_keys(
            self.tables["silver_fact"], self.calendar
        )
        return lines_df.withColumnRenamed("territory_id", "territory_key")

    def _members(self, axis: Axis, attributes: set[str]) -> DataFrame:
        if axis == PRODUCT:
            return self._products(attributes)
        if axis == CUSTOMER:
            return self._customers(attributes)
        if axis == TERRITORY:
            return self.tables["sales_territory"].selectExpr(
                "*", "territory_id AS territory_key"
            )
        return star.date_dimension(self.lines.sparkSession, self.calendar)

    def _products(self, attributes: set[str]) -> DataFrame:
        if attributes.isdisjoint(star.CATEGORY_COLUMNS):
            return self._current(PRODUCT, attributes)
        df = self._current(PRODUCT, attributes | {"product_subcategory_id"})
        return star.with_category(df, self.tables["product_subcategory"])

    def _customers(self, attributes: set[str]) -> DataFrame:
        source_columns = {
            "full_name": "person_id",
            "customer_territory_id": "territory_id",
            "customer_territory_name": "territory_id",
        }
        df = self._current(
            CUSTOMER, {source_columns.get(name, name) for name in attributes}
        )
        if not attributes.isdisjoint(star.ADDRESS_COLUMNS):
            df = star.with_main_address(df, self.tables["customer_address"])
        if "full_name" in attributes:
            df = star.with_full_name(df, self.tables["person"])
        if "customer_territory_name" in attributes:
            df = star.with_territory_name(df, self.tables["sales_territory"])
        return star.with_type_name(df) if "customer_type" in attributes else df

    def _current(self, axis: Axis, columns: set[str]) -> DataFrame:
        dim_df = self.tables[f"silver_{axis.name}"]
        return get_current_versions(
            dim_df, axis.key, sorted(columns.intersection(dim_df.columns))
        )
