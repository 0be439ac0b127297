"""Transformations that build the star schema tables from silver."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidemart.functions.labels import customer_type_name
from tidemart.functions.times import date_key
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import CUSTOMERS, PRODUCTS, Dimension
from tidemart.operators.joins import join_lookup, join_unique
from tidemart.operators.membership import bitmap_semi_join
from tidemart.operators.ordering import with_surrogate_key
from tidemart.operators.scd2 import VERSION_ORDER, get_current_versions

MAIN_ADDRESS_TYPE = 2
ADDRESS_COLUMNS = ("city", "state_province_name", "country_region_name")
CATEGORY_COLUMNS = ("subcategory_name", "product_category_id", "category_name")

# Derives a row's merge action from its `old` and `new` state.
MERGE_ACTION_SQL = """
    CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
         WHEN old = new THEN 'unchanged' ELSE 'updated' END AS action"""


def build_calendar_predicate(column: str, calendar: Calendar) -> str:
    """Build a SQL predicate that checks whether a date column is within the calendar range."""
    return (
        f"({column} BETWEEN DATE '{calendar.first_day}' AND DATE '{calendar.last_day}')"
    )


def with_category(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Add subcategory and category, which are null where the subcategory is unknown."""
    return join_lookup(products, subcategories, "product_subcategory_id", "left")


def with_full_name(
    customers: DataFrame, persons: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add `full_name` as "<first> <last>", which is a single space if no person matches."""
    names = persons.withColumnRenamed("business_entity_id", "person_id")
    return join_lookup(customers, names, "person_id", "left", keys_from).selectExpr(
        "* EXCEPT (first_name, last_name)",
        "concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS full_name",
    )


def with_main_address(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the main address columns, or nulls if there is none. Expects one row per customer."""
    return join_unique(customers, main_addresses(addresses), "customer_id", "left")


def main_addresses(addresses: DataFrame) -> DataFrame:
    """Return each customer's main address with the lowest ID, so joins don't duplicate sales."""
    return (
        addresses.filter(f"address_type_id = {MAIN_ADDRESS_TYPE}")
        .groupBy("customer_id")
        .agg(expr(f"min(struct(address_id, {', '.join(ADDRESS_COLUMNS)})) AS address"))
        .selectExpr("customer_id", "address.*")
    )


def with_territory_name(customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Add the name of the customer's territory, or null if it is unknown."""
    names = territories.select("territory_id", "territory_name")
    return join_lookup(customers, names, "territory_id", "left")


def with_type_name(customers: DataFrame) -> DataFrame:
    """Replace the code in `customer_type` with its name."""
    return customers.withColumn("customer_type", customer_type_name("customer_type"))


def build_keyed_current(
    versions: DataFrame, dimension: Dimension, columns: list[str] | None = None
) -> DataFrame:
    """Return the current versions of a dimension, each with a surrogate key."""
    current_df = get_current_versions(versions, dimension.key, columns)
    return with_surrogate_key(current_df, f"{dimension.name}_key", [dimension.key])


def build_keyed_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return all versions of a dimension, each with its own surrogate key."""
    return with_surrogate_key(
        versions, f"{dimension.name}_key", [dimension.key, *VERSION_ORDER]
    )


def _current(versions: DataFrame, dimension: Dimension, with_keys: bool) -> DataFrame:
    if with_keys:
        return build_keyed_current(versions, dimension)
    return get_current_versions(versions, dimension.key)


def product_dimension(
    versions: DataFrame, subcategories: DataFrame, with_keys: bool = True
) -> DataFrame:
    """Build the product dimension from the current product versions."""
    return with_category(_current(versions, PRODUCTS, with_keys), subcategories)


def product_history_dimension(
    versions: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Build the product history dimension from all product versions."""
    return with_category(build_keyed_history(versions, PRODUCTS), subcategories)


def customer_dimension(
    versions: DataFrame,
    persons: DataFrame,
    addresses: DataFrame,
    territories: DataFrame,
    with_keys: bool = True,
) -> DataFrame:
    """Build the dimension of current customers, including those without a main address."""
    joined_df = with_main_address(_current(versions, CUSTOMERS, with_keys), addresses)
    return _enrich_customers(joined_df, versions, persons, territories)


def customer_history_dimension(
    versions: DataFrame,
    persons: DataFrame,
    addresses: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Build the customer history dimension, excluding customers without a main address."""
    joined_df = join_lookup(versions, main_addresses(addresses), "customer_id")
    return _enrich_customers(
        build_keyed_history(joined_df, CUSTOMERS), versions, persons, territories
    )


def _enrich_customers(
    customers: DataFrame,
    versions: DataFrame,
    persons: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    enriched_df = with_full_name(customers, persons, keys_from=versions)
    return with_type_name(with_territory_name(enriched_df, territories))


def territory_dimension(territories: DataFrame, with_keys: bool = True) -> DataFrame:
    """Build the territory dimension, including unused territories, with optional surrogate keys."""
    keyed_df = with_surrogate_key(territories, "territory_key", ["territory_id"])
    return keyed_df if with_keys else territories


def compare_members(
    target_df: DataFrame, source_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Full outer join a stored dimension to its new state and derive each member's merge `action`.

    Attributes come from `source_df`, while the surrogate key and `load_ts` come from `target_df`.
    """
    attributes = [
        name
        for name in target_df.columns
        if name not in (natural_key, surrogate_key, "load_ts")
    ]
    old_df = target_df.select(
        natural_key, surrogate_key, "load_ts", struct(*attributes).alias("old")
    )
    new_df = source_df.select(natural_key, struct(*attributes).alias("new"))
    return old_df.join(new_df, natural_key, "full").selectExpr(
        natural_key, surrogate_key, "load_ts", "new.*", MERGE_ACTION_SQL
    )


def date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per day, with English names. Weeks run from Sunday = 1 to Saturday = 7."""
    holidays = ", ".join(f"DATE '{day}'" for day in calendar.holidays)
    days = spark.range(calendar.day_count, numPartitions=1).selectExpr(
        f"date_add(DATE '{calendar.first_day}', int(id)) AS calendar_date"
    )
    return days.withColumn("date_key", date_key("calendar_date")).selectExpr(
        "date_key",
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "quarter(calendar_date) AS calendar_quarter",
        "concat('Q', quarter(calendar_date)) AS quarter_name",
        "month(calendar_date) AS calendar_month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "dayofweek(calendar_date) AS day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        "dayofweek(calendar_date) IN (1, 7) AS is_weekend",
        (
            f"calendar_date IN ({holidays}) AS is_holiday"
            if holidays
            else "false AS is_holiday"
        ),
    )


def filter_lines_with_date_keys(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter to lines ordered within the calendar range and add their order and ship date keys.

    The calendar has no gaps and its keys are derived from the dates, so a pushed-down filter
    replaces two joins. A ship date outside the calendar gets a null key.
    """
    ships_in_calendar = expr(build_calendar_predicate("ship_date", calendar))
    return fact.filter(build_calendar_predicate("order_date", calendar)).withColumns(
        {
            "order_date_key": date_key("order_date"),
            "ship_date_key": when(ships_in_calendar, date_key("ship_date")),
        }
    )


def resolve_dimension_keys(
    fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    territories: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Look up the dimension surrogate keys for each fact line, without assigning fact keys.

    Each dimension must have one keyed row per natural key. A line is dropped if its product,
    customer or order date isn't in its dimension. An unknown territory becomes null.
    """
    keyed_df = filter_lines_with_date_keys(fact, calendar)
    for name, dimension in (("product", products), ("customer", customers)):
        natural_key = f"{name}_id"
        surrogate_key = f"{name}_key"
        keyed_df = join_lookup(
            keyed_df,
            dimension.select(natural_key, surrogate_key),
            natural_key,
            keys_from=fact,
        )
    territory_keys = territories.select("territory_id", "territory_key")
    return join_lookup(
        keyed_df, territory_keys, "territory_id", "left", keys_from=fact
    ).selectExpr(
        "* EXCEPT (territory_id, order_qty)",
        "if(territory_key IS NULL, NULL, territory_id) AS territory_id",
        "int(order_qty) AS order_qty",
    )


def filter_matched_lines(
    fact: DataFrame, products: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the same lines as `resolve_dimension_keys`, without looking up surrogate keys.

    This rarely requires a shuffle.
    """
    matched_df = bitmap_semi_join(
        filter_lines_with_date_keys(fact, calendar),
        products,
        "product_id",
        keys_from=fact,
    )
    return bitmap_semi_join(matched_df, customers, "customer_id", keys_from=fact)


def bucket_within_month(
    counts_by_month: Mapping[date, int], num_buckets: int
) -> Column:
    """Assign each line a hash bucket within its `order_month`.

    There are about `num_buckets` similarly sized buckets across all months.
    """
    total = sum(counts_by_month.values())
    buckets_by_month = {
        month: math.ceil(num_buckets * count / total)
        for month, count in counts_by_month.items()
    }
    bucket_count_map = create_map(
        *map(lit, chain.from_iterable(buckets_by_month.items()))
    ).cast("map<date, int>")
    return pmod(xxhash64("sales_order_detail_id"), bucket_count_map[col("order_month")])
