"""The grouping columns and filters under which a measure is evaluated."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, reduce
from operator import and_
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidemart.measures.star import (
    AXES,
    CUSTOMER,
    DATE,
    LINE_COLUMNS,
    MONTH_PARTITION,
    PRODUCT,
    Axis,
    Star,
)
from tidemart.operators.joins import join_lookup
from tidemart.operators.sizes import is_small
from tidemart.sources.scratch import materialize

# A predicate on one column: any function that maps the column to a boolean column.
Filter = Callable[[Column], Column]

COLUMNS = frozenset(LINE_COLUMNS).union(*(axis.columns for axis in AXES))
SUMMED_COLUMNS = ("line_total", "order_qty")


def one_of(*values: Any) -> Filter:
    """Match any of the given values. Include `None` to match nulls."""
    non_null_values = [value for value in values if value is not None]
    if None in values:
        return lambda column: column.isin(non_null_values) | column.isNull()
    return lambda column: column.isin(non_null_values)


def between(lower_bound: Any, upper_bound: Any) -> Filter:
    """Match values between `lower_bound` and `upper_bound`, inclusive."""
    return lambda column: column.between(lower_bound, upper_bound)


def at_least(lower_bound: Any) -> Filter:
    """Match values greater than or equal to `lower_bound`."""
    return lambda column: column >= lower_bound


def at_most(upper_bound: Any) -> Filter:
    """Match values less than or equal to `upper_bound`."""
    return lambda column: column <= upper_bound


def all_of(*filters: Filter) -> Filter:
    """Match values that satisfy all of the filters."""
    return lambda column: reduce(and_, (predicate(column) for predicate in filters))


@dataclass(frozen=True)
class Selection:
    """The order lines of a star schema, filtered per column and grouped by the columns in `by`.

    Filters are keyed by column so that a measure can remove some: a share ignores those on its own
    dimension for the denominator, and a year-to-date total reads beyond the selected dates. Filters
    on the fact's `order_date` are never removed; use date dimension columns to select periods.
    """

    star: Star
    by: Sequence[str] = ()
    filters: Mapping[str, Filter] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := self.used_columns - COLUMNS:
            raise ValueError(
                f"The star has no {sorted(unknown)}; it has {sorted(COLUMNS)}"
            )

    @property
    def used_columns(self) -> set[str]:
        return {*self.by, *self.filters}

    def grouped_by(self, *columns: str) -> Self:
        """Return the selection with `columns` added to its grouping columns."""
        new_columns = [name for name in dict.fromkeys(columns) if name not in self.by]
        return replace(self, by=[*self.by, *new_columns]) if new_columns else self

    def filtered(self, **filters: Filter) -> Self:
        """Return the selection with `filters` added, replacing any on the same columns."""
        return replace(self, filters={**self.filters, **filters})

    def without(self, columns: Collection[str]) -> Self:
        """Return the selection with `columns` removed from its grouping columns and filters."""
        by = [name for name in self.by if name not in columns]
        filters = {
            name: pred for name, pred in self.filters.items() if name not in columns
        }
        return replace(self, by=by, filters=filters)

    @cached_property
    def date_span(self) -> tuple[date, date]:
        """The first and last selected dates. Both are the calendar's first day if none match."""
        calendar = self.star.calendar
        if self.filters.keys().isdisjoint(DATE.columns):
            return calendar.first_day, calendar.last_day
        min_date, max_date = (
            self.members(DATE).agg(F.min(DATE.key), F.max(DATE.key)).first()
        )
        return min_date or calendar.first_day, max_date or calendar.first_day

    def members(self, axis: Axis) -> DataFrame:
        """Return a dimension's filtered rows, with its key and the attributes in use."""
        return self._apply_filters(
            self.star.dimension(axis, self._attributes(axis)), axis.columns
        )

    def lines(self) -> DataFrame:
        """Return the order lines that pass all filters, joined to only the required dimensions."""
        fact_df = self._apply_filters(self.star.lines, [*LINE_COLUMNS, DATE.key])
        if not self.filters.keys().isdisjoint(DATE.attributes):
            # Convert month or year filters to a date range to enable predicate pushdown.
            fact_df = fact_df.filter(F.col(DATE.key).between(*self.date_span))
        if MONTH_PARTITION in fact_df.columns and not self.filters.keys().isdisjoint(
            DATE.columns
        ):
            first_day, last_day = self.date_span
            fact_df = fact_df.filter(
                F.col(MONTH_PARTITION).between(first_day.replace(day=1), last_day)
            )
        unused_axes = [axis for axis in AXES if not self._attributes(axis)]
        lines_df = self.star.matched(fact_df, unused_axes)
        for axis in AXES:
            if attributes := self._attributes(axis):
                dim_df = self.star.dimension(axis, attributes)
                joined_df = join_lookup(
                    lines_df, dim_df, axis.key, axis.join, keys_from=fact_df
                )
                lines_df = self._apply_filters(joined_df, attributes)
        return lines_df

    def amounts(self) -> DataFrame:
        """Return rows with the same per-group `line_total` and `order_qty` sums as `lines`.

        When grouping only by dates and one dimension that is too large to broadcast, lines are
        pre-aggregated by that dimension's join key. This shrinks the join and avoids key skew.
        """
        for axis in (PRODUCT, CUSTOMER):
            attributes = self._attributes(axis)
            can_preaggregate = set(self.by) <= {*axis.columns, *DATE.columns}
            if (
                attributes
                and can_preaggregate
                and not is_small(dim_df := self.members(axis))
            ):
                by_key = self.without(attributes).grouped_by(axis.key)
                sums_df = by_key.aggregate(
                    line_total="sum(line_total)", order_qty="sum(order_qty)"
                )
                return sums_df.join(dim_df, axis.key)
        return self.lines()

    def aggregate(self, **aggregates: str) -> DataFrame:
        """Compute the named SQL aggregates for each group that has order lines."""
        agg_exprs = (expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        return self.lines().groupBy(*self.by).agg(*agg_exprs)

    def _attributes(self, axis: Axis) -> list[str]:
        return [name for name in axis.attributes if name in self.used_columns]

    def _apply_filters(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        for name in columns:
            if name in self.filters:
                df = df.filter(self.filters[name](F.col(name)))
        return df


@dataclass(frozen=True, kw_only=True)
class PreaggregatedSelection(Selection):
    """A selection backed by materialized daily sums, which avoids a fact table scan per measure.

    The sums are also grouped by each filter's result, so measures can still remove filters and
    grouping columns. Measures can only add date groupings, and can only sum `SUMMED_COLUMNS`.
    """

    sums: DataFrame

    @classmethod
    def of(
        cls, selection: Selection, date_range: tuple[date, date], per_line: bool = False
    ) -> Self:
        """Pre-aggregate the order lines in `date_range`, which must cover the selected dates.

        Args:
            per_line: Materialize individual lines with their order ID, for groupings so granular
                that aggregating would cost a shuffle and save few rows. This also allows orders
                to be counted.
        """
        non_date = selection.without(DATE.columns)
        date_filters = {DATE.key: between(*date_range)}
        lines_df = Selection(
            selection.star, sorted(non_date.used_columns), date_filters
        ).lines()
        flags = [
            pred(F.col(col)).alias(f"_passes_{col}")
            for col, pred in non_date.filters.items()
        ]
        if per_line:
            group_columns = non_date.grouped_by("sales_order_id").by
            sums_df = lines_df.select(DATE.key, *group_columns, *flags, *SUMMED_COLUMNS)
        else:
            sums_df = lines_df.groupBy(DATE.key, *non_date.by, *flags).agg(
                *(F.sum(name).alias(name) for name in SUMMED_COLUMNS)
            )
        return cls(
            selection.star, selection.by, selection.filters, sums=materialize(sums_df)
        )

    def lines(self) -> DataFrame:
        flag_columns = [
            f"_passes_{name}" for name in self.filters if name not in DATE.columns
        ]
        filtered_df = self.sums.filter(" AND ".join(flag_columns) or "true")
        return join_lookup(filtered_df, self.members(DATE), DATE.key)

    def amounts(self) -> DataFrame:
        return self.lines()


@dataclass(frozen=True, kw_only=True)
class CellSelection(Selection):
    """A selection backed by the precomputed `total_sales` of a subset of its groups.

    Measures can remove grouping columns but not filters, and can only sum sales.
    """

    cells: DataFrame

    @classmethod
    def of(cls, selection: Selection, cells: DataFrame) -> Self:
        return cls(selection.star, selection.by, selection.filters, cells=cells)

    def lines(self) -> DataFrame:
        return self.cells.selectExpr(*self.by, "total_sales AS line_total")

    def amounts(self) -> DataFrame:
        return self.lines()
