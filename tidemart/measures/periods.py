"""Measures that read outside the selected dates: to-date totals, prior periods, moving averages.

Order lines are aggregated once into a time series per combination of non-date grouping keys. Each
time step is a month, or a day if daily grain is required. Window functions compute every metric
before the date filters and date grouping are applied. The series are sparse, holding only steps
that have sales or feed a result row, so they scale with the input and output, not the calendar.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    expr,
    row_number,
    when,
)

from tidemart.functions.labels import growth_color
from tidemart.functions.ratios import growth_rate, safe_divide
from tidemart.measures.selection import Selection, between
from tidemart.measures.star import DATE
from tidemart.operators.joins import union_all
from tidemart.session import shuffle_partitions

MOVING_AVERAGE_DAYS = 30
# Where the moving average window ends: on each period's last day, or on the calendar's last day.
ANCHORS = ("row", "calendar_end")

_MONTH_COLUMNS = {
    "month_start",
    "calendar_year",
    "calendar_quarter",
    "quarter_name",
    "calendar_month",
    "month_name",
}
_MOVING_AVERAGE_METRICS = {"sales_moving_average", "days_with_sales"}
_YOY_METRICS = {"sales_previous_year", "yoy_growth", "growth_color"}

# Maximum lookback for each metric, in days before the first selected date.
_LOOKBACK_DAYS = {
    "total_sales": 0,
    "sales_mtd": 31,
    "sales_previous_month": 62,
    "mom_growth": 62,
    "sales_ytd": 366,
    "sales_previous_year": 366,
    "yoy_growth": 366,
    "growth_color": 366,
}

# Each metric's step-level source column, and the aggregate that rolls it up to a period.
_SUM = "sum({})"
_FIRST = "min_by({}, step)"
_LAST = "max_by({}, step)"
_STEP_AGGREGATIONS = {
    "total_sales": ("sales", _SUM),
    "sales_mtd": ("month_to_date", _LAST),
    "sales_ytd": ("year_to_date", _LAST),
    "sales_previous_month": ("month_before", _FIRST),
    "sales_previous_year": ("previous_year", _SUM),
    "trailing_sales": ("trailing_sales", _LAST),
    "days_with_sales": ("trailing_days", _LAST),
}

# With a fixed number of slots per month, the same date a year earlier is at a constant offset.
_MONTH_SLOTS = 32
_YEAR_SLOTS = 12 * _MONTH_SLOTS

# A day's contribution to its period's prior-year sales. 29 February maps to the 28th, unless the
# period already includes that day (`continues`). A period that runs through the end of a non-leap
# February also includes the prior year's leap day.
_SAME_DAYS_LAST_YEAR = """
    CASE WHEN month(step) != 2 OR step != last_day(step) THEN year_before
         WHEN day(step) = 29 THEN if(continues, NULL, previous_day)
         WHEN continues THEN coalesce(year_before + next_day, year_before, next_day)
         ELSE year_before END"""


def compute_period_metrics(
    selection: Selection,
    *metrics: str,
    average_days: int = MOVING_AVERAGE_DAYS,
    anchor: str = "row",
    sold_only: bool = False,
) -> DataFrame:
    """Compute metrics per selected period, for each group with sales in the required date range.

    - `total_sales`: sales within the period.
    - `sales_mtd`, `sales_ytd`: from the start of the month or year through the period's last day.
    - `sales_previous_month`: the full month before the period's first day.
    - `sales_previous_year`: the same dates a year earlier.
    - `mom_growth`, `yoy_growth`: growth of `total_sales` over the previous month or year.
    - `growth_color`: the color indicator for `yoy_growth`.
    - `sales_moving_average`: mean daily sales over the `average_days` ending at `anchor` (the
      period's last day by default; see `ANCHORS`), counting only the `days_with_sales`.

    A sum over no order lines is null. With `sold_only`, each group keeps only periods with sales.
    """
    if anchor not in ANCHORS:
        raise ValueError(f"Expected one of {ANCHORS}, got {anchor}")
    date_columns = selection.used_columns.intersection(DATE.columns)
    is_daily = bool(
        date_columns - _MONTH_COLUMNS or _MOVING_AVERAGE_METRICS.intersection(metrics)
    )
    series = selection.without(DATE.columns).by

    date_range = get_required_date_range(selection, metrics, average_days, anchor)
    average_end = None if anchor == "row" else date_range[1]
    all_dates = selection.without(DATE.columns)
    step_sales_df = _aggregate_step_sales(
        all_dates.filtered(calendar_date=between(*date_range)), is_daily
    )

    selected_steps_df = _get_selected_steps(selection, is_daily)
    timeline_df = _build_timeline(
        step_sales_df, series, selected_steps_df, metrics, sold_only
    )
    windowed_df = _with_windows(timeline_df, series, average_days, average_end)
    steps_df = windowed_df.join(broadcast(selected_steps_df.drop("ends")), "step")
    previous_year_sql = _SAME_DAYS_LAST_YEAR if is_daily else "year_before"
    step_metrics_df = steps_df.withColumn("previous_year", expr(previous_year_sql))
    ratio_columns = {
        "mom_growth": growth_rate("total_sales", "sales_previous_month"),
        "yoy_growth": growth_rate("total_sales", "sales_previous_year"),
        "sales_moving_average": safe_divide("trailing_sales", "days_with_sales"),
    }
    return (
        _aggregate_by_period(step_metrics_df, selection.by, is_daily)
        .filter("total_sales IS NOT NULL" if sold_only else "true")
        .withColumns(ratio_columns)
        .withColumn("growth_color", growth_color("yoy_growth"))
        .select(*selection.by, *metrics)
    )


def get_required_date_range(
    selection: Selection,
    metrics: Iterable[str],
    average_days: int = MOVING_AVERAGE_DAYS,
    anchor: str = "row",
) -> tuple[date, date]:
    """Return the first and last sales date needed to compute the metrics."""
    first_day, last_day = selection.date_span
    lookback_days = _LOOKBACK_DAYS | dict.fromkeys(
        _MOVING_AVERAGE_METRICS, average_days
    )
    first_day -= timedelta(
        days=max((lookback_days[name] for name in metrics), default=0)
    )
    return first_day, last_day if anchor == "row" else selection.star.calendar.last_day


def _aggregate_step_sales(series: Selection, is_daily: bool) -> DataFrame:
    """Sum `sales` by group and `step` (a day or month start), omitting steps without sales."""
    step = expr(f"{_build_step_sql(is_daily)} AS step")
    sales_df = (
        series.lines().groupBy(*series.by, step).agg(expr("sum(line_total) AS sales"))
    )
    if series.by:
        # Expanding to periods can multiply the rows, so small partitions must not be coalesced.
        return sales_df.repartition(
            shuffle_partitions(sales_df.sparkSession), *series.by
        )
    # Add a placeholder row so that the grand total has a timeline even without order lines.
    return union_all([sales_df, sales_df.sparkSession.sql("SELECT date(NULL) AS step")])


def _build_timeline(
    sums: DataFrame,
    series: Sequence[str],
    selected_steps_df: DataFrame,
    metrics: Collection[str],
    sold_only: bool,
) -> DataFrame:
    """Fill in the missing steps that the period metrics are read from, with null sales.

    These are each period's first and last step (`ends`) and, for year-over-year metrics, the steps
    that had sales a year earlier.
    """
    if sold_only:
        joined_df = sums.join(
            broadcast(selected_steps_df.select("step", "ends")), "step", "left"
        )
        has_selected_sales = count("ends").over(Window.partitionBy(*series)) > 0
        bounds_df = joined_df.withColumn("is_shown", has_selected_sales).filter(
            "is_shown"
        )
    else:
        all_bounds = (
            selected_steps_df.selectExpr("explode(ends) AS end")
            .agg(collect_set("end"))
            .scalar()
        )
        is_first = row_number().over(Window.partitionBy(*series).orderBy("step")) == 1
        bounds_df = sums.withColumn("is_first", is_first).withColumn(
            "ends", when(col("is_first"), all_bounds)
        )
    step_exprs = ["step"]
    if _YOY_METRICS.intersection(metrics):
        # The second expression maps 28 February to the next year's leap day.
        step_exprs += ["add_months(step, 12)", "add_months(step + 1, 12) - 1"]
    steps_sql = f"array_union(array({', '.join(step_exprs)}), coalesce(ends, array()))"
    return (
        bounds_df.selectExpr(
            *series, "sales", "step AS sold", f"explode({steps_sql}) AS step"
        )
        .filter("step IS NOT NULL")
        .groupBy(*series, "step")
        .agg(expr("max(if(step = sold, sales, NULL)) AS sales"))
    )


def _build_step_sql(is_daily: bool) -> str:
    return DATE.key if is_daily else f"trunc({DATE.key}, 'month')"


def _with_windows(
    timeline: DataFrame,
    series: Sequence[str],
    average_days: int,
    average_end: date | None,
) -> DataFrame:
    """Add all window aggregates. The optimizer prunes those that no requested metric uses.

    `previous_day` and `next_day` are the days adjacent to `year_before`, needed for leap years.
    """
    month_index = "(year(step) * 12 + month(step))"
    day_slot = f"{month_index} * {_MONTH_SLOTS} + day(step)"

    def build_lag_window(order_by: str, offset: int) -> str:
        return _build_over_clause(
            series, order_by, f"RANGE BETWEEN {offset} PRECEDING AND {offset} PRECEDING"
        )

    sales_sql = "sales"
    frame = f"RANGE {average_days - 1} PRECEDING"
    if average_end:
        sales_sql = f"if(step > DATE '{average_end}' - {average_days}, sales, NULL)"
        frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    trailing_window = _build_over_clause(series, "unix_date(step)", frame)
    return timeline.selectExpr(
        "*",
        f"sum(sales) {_build_over_clause([*series, month_index], 'step')} AS month_to_date",
        f"sum(sales) {_build_over_clause([*series, 'year(step)'], 'step')} AS year_to_date",
        f"sum(sales) {build_lag_window(month_index, 1)} AS month_before",
        f"sum(sales) {build_lag_window(day_slot, _YEAR_SLOTS)} AS year_before",
        f"sum(sales) {build_lag_window(day_slot, _YEAR_SLOTS + 1)} AS previous_day",
        f"sum(sales) {build_lag_window(day_slot, _YEAR_SLOTS - 1)} AS next_day",
        f"sum({sales_sql}) {trailing_window} AS trailing_sales",
        f"int(count({sales_sql}) {trailing_window}) AS trailing_days",
    )


def _get_selected_steps(selection: Selection, is_daily: bool) -> DataFrame:
    """Return the steps matching the date filters, with their date grouping keys.

    There is at most one row per day. `ends` holds the period's first and last step, and `continues`
    is true if the period also includes the previous day.
    """
    period_keys = [name for name in selection.by if name in DATE.columns]
    steps_df = (
        selection.members(DATE)
        .selectExpr(f"{_build_step_sql(is_daily)} AS step", *period_keys)
        .distinct()
    )
    period_window = _build_over_clause(
        period_keys, "step", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return steps_df.selectExpr(
        "*",
        f"array(min(step) {period_window}, max(step) {period_window}) AS ends",
        f"lag(step) {_build_over_clause(period_keys, 'step')} <=> step - 1 AS continues",
    )


def _aggregate_by_period(
    steps: DataFrame, by: Sequence[str], is_daily: bool
) -> DataFrame:
    """Roll steps up to periods, skipping the aggregation if each period is a single step."""
    if (DATE.key if is_daily else "month_start") in by:
        return steps.withColumnsRenamed(
            {column: name for name, (column, _) in _STEP_AGGREGATIONS.items()}
        )
    agg_exprs = (
        f"{template.format(column)} AS {name}"
        for name, (column, template) in _STEP_AGGREGATIONS.items()
    )
    return steps.groupBy(*by).agg(*map(expr, agg_exprs))


def _build_over_clause(
    partition_keys: Sequence[str], order_by: str, frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    return f"OVER ({partition_by} ORDER BY {order_by} {frame})"


def report_title(selection: Selection) -> DataFrame:
    """Return a single row whose `report_title` shows the first and last selected date."""
    title_sql = f"concat('Sales Report: ', min({DATE.key}), ' to ', max({DATE.key})) AS report_title"
    return selection.members(DATE).selectExpr(title_sql)


def compute_order_book(selection: Selection) -> DataFrame:
    """Compute ordered sales, shipped sales and the end-of-day backlog for each selected day.

    An order line is open from its order date until it ships. It increases the backlog when ordered
    and decreases it when shipped, so a running sum over the calendar gives each day's balance.
    """
    if selection.by:
        raise ValueError(
            "The order book is by day alone; select with filters instead of groups"
        )
    backlog_sql = "if(ship_date_key <= order_date_key, 0, sales)"
    daily_changes_df = (
        selection.without(DATE.columns)
        .grouped_by("order_date_key", "ship_date_key")
        .aggregate(sales="sum(line_total)")
        .selectExpr(f"""stack(2, order_date_key, sales, NULL, {backlog_sql},
                         ship_date_key, NULL, sales, -{backlog_sql})
                AS (date_key, ordered, shipped, opened)""")
        .groupBy("date_key")
        .agg(
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("ordered", "shipped", "opened")
            )
        )
    )
    calendar_df = selection.star.dimension(DATE, ["date_key"]).join(
        daily_changes_df, "date_key", "left"
    )
    order_book_df = calendar_df.selectExpr(
        DATE.key,
        "coalesce(ordered, 0) AS ordered_sales",
        "coalesce(shipped, 0) AS shipped_sales",
        f"coalesce(sum(opened) {_build_over_clause([], DATE.key)}, 0) AS open_sales",
    )
    return order_book_df.join(selection.members(DATE), DATE.key, "left_semi")
