"""CDC feed definitions, one per source table, and the SCD Type 2 dimensions they maintain."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql.types import StructType

from tidemart.model import schemas

# The `cdc_op` codes and their staging labels.
DELETE, INSERT, UPDATE_BEFORE, UPDATE = 1, 2, 3, 4
OPERATION_LABELS = {
    DELETE: "DELETE",
    INSERT: "INSERT",
    UPDATE_BEFORE: "UPDATE_BEFORE",
    UPDATE: "UPDATE_AFTER",
}

# The operations that modify a source row, and the subset that carries its new values.
EFFECTIVE_OPERATIONS = (DELETE, INSERT, UPDATE)
UPSERT_OPERATIONS = (INSERT, UPDATE)

# The columns that sort a key's changes in source transaction log order.
LOG_ORDER = tuple(schemas.LOG_POSITION.names)


@dataclass(frozen=True)
class Feed:
    """The CDC feed of one source table. Feeds are compared by name only.

    Attributes:
        name: The feed name, also used for its directories in the warehouse.
        capture_instance: The table's CDC capture instance in the source database.
        payload: The schema of the source row, with the key column first.
        required: Columns that must not be null in silver.
        widths: The maximum lengths of string columns, in code points.
        hashed: The columns that staging includes in `row_hash`, in order.
        source_names: A mapping from warehouse to source column names, where they differ.
    """

    name: str
    capture_instance: str = field(compare=False)
    payload: StructType = field(compare=False)
    required: tuple[str, ...] = field(compare=False)
    widths: Mapping[str, int] = field(default_factory=dict, compare=False)
    hashed: tuple[str, ...] = field(default=(), compare=False)
    source_names: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def key(self) -> str:
        return self.payload.names[0]

    @property
    def values(self) -> list[str]:
        """The non-key payload columns."""
        return self.payload.names[1:]

    @property
    def schema(self) -> StructType:
        return schemas.columns(self.payload, schemas.LOG_POSITION)

    def source_name(self, column: str) -> str:
        return self.source_names.get(column, column)


@dataclass(frozen=True, eq=False)
class Dimension:
    """An SCD Type 2 dimension, in which a change to a `tracked` column creates a new version."""

    name: str
    feed: Feed
    tracked: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.feed.key

    @property
    def table(self) -> str:
        return f"silver_{self.name}"


PRODUCT_FEED = Feed(
    name="product_cdc",
    capture_instance="product_v1",
    payload=schemas.PRODUCT,
    required=(
        "product_name",
        "product_number",
        "standard_cost",
        "list_price",
        "sell_start_date",
    ),
    widths={"product_name": 50, "product_number": 25, "color": 15},
    hashed=("product_name", "list_price", "standard_cost", "color"),
)
CUSTOMER_FEED = Feed(
    name="customer_cdc",
    capture_instance="customer_v1",
    payload=schemas.CUSTOMER,
    required=("account_number", "customer_type"),
    widths={"account_number": 10, "customer_type": 1},
    hashed=("customer_type", "territory_id"),
)
HEADER_FEED = Feed(
    name="order_header_cdc",
    capture_instance="order_header_v1",
    payload=schemas.ORDER_HEADER,
    required=("order_date", "due_date", "customer_id"),
)
DETAIL_FEED = Feed(
    name="order_detail_cdc",
    capture_instance="order_detail_v1",
    payload=schemas.ORDER_DETAIL,
    required=(
        "sales_order_id",
        "order_qty",
        "product_id",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ),
)
FEEDS = (PRODUCT_FEED, CUSTOMER_FEED, HEADER_FEED, DETAIL_FEED)

PRODUCTS = Dimension(
    name="product",
    feed=PRODUCT_FEED,
    tracked=(
        "product_name",
        "list_price",
        "standard_cost",
        "color",
        "product_subcategory_id",
    ),
)
CUSTOMERS = Dimension(
    name="customer",
    feed=CUSTOMER_FEED,
    tracked=("territory_id", "customer_type", "account_number"),
)
DIMENSIONS = (PRODUCTS, CUSTOMERS)

FACT_TABLE = "silver_fact"
SILVER_TABLES = (PRODUCTS.table, CUSTOMERS.table, FACT_TABLE)

# The silver table that each feed is loaded into.
TARGET_TABLES = {
    PRODUCT_FEED: PRODUCTS.table,
    CUSTOMER_FEED: CUSTOMERS.table,
    HEADER_FEED: FACT_TABLE,
    DETAIL_FEED: FACT_TABLE,
}


def get_source_feeds(table: str) -> list[Feed]:
    """Return the feeds that a silver table is loaded from."""
    return [feed for feed, target in TARGET_TABLES.items() if target == table]


def build_feed_from_config(config: Mapping[str, Any]) -> Feed:
    """Build a feed from a JSON-compatible config.

    To map the columns of one of the `FEEDS`, only `name` and `source_names` are needed. Any other
    table also needs its `key` and SQL column `types`, and may list `tracked` and `required` columns.
    """
    name = config["name"]
    source_names = config.get("source_names", {})
    if builtin_feed := next((feed for feed in FEEDS if feed.name == name), None):
        feed = replace(builtin_feed, source_names=source_names)
    else:
        types = {config["key"]: config["types"][config["key"]], **config["types"]}
        feed = Feed(
            name,
            config.get("capture_instance", name),
            StructType.fromDDL(
                ", ".join(f"`{column}` {dtype}" for column, dtype in types.items())
            ),
            required=tuple(config.get("required", ())),
            hashed=tuple(config.get("tracked", ())),
            source_names=source_names,
        )
    if invalid_names := [
        ident for ident in (name, *feed.payload.names) if not ident.isidentifier()
    ]:
        raise ValueError(
            f"Use plain names in the warehouse, not {invalid_names}; see `source_names`"
        )
    if unknown := {*source_names, *feed.hashed, *feed.required} - set(
        feed.schema.names
    ):
        raise ValueError(f"{name} has no columns {sorted(unknown)}")
    return feed
