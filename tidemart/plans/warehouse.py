"""Access to a warehouse's root folder, tables and load settings."""

from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.model import schemas
from tidemart.model.calendar import Calendar
from tidemart.model.feeds import (
    DETAIL_FEED,
    FEEDS,
    HEADER_FEED,
    LOG_ORDER,
    SILVER_TABLES,
    Feed,
    build_feed_from_config,
)
from tidemart.model.schemas import TEXT, columns
from tidemart.operators import facts
from tidemart.operators.scd2 import DEFAULT_OPTIONS, MergeOptions
from tidemart.plans.audit import AuditTrail
from tidemart.sources.bronze import BronzeFeed
from tidemart.sources.location import Location
from tidemart.sources.published import PublishedTable

_KNOWN_HEADER_COLUMNS = [HEADER_FEED.key, *LOG_ORDER, *facts.HEADER_COLUMNS]

# Schemas of the core pipeline tables. Table `<layer>_<name>` is stored under `<layer>/<name>`.
TABLE_SCHEMAS = {
    "control_watermarks": schemas.WATERMARK,
    **{f"staging_{f.name}": columns(f.schema, schemas.STAGING_METADATA) for f in FEEDS},
    **{
        f"quarantine_{f.name}": columns(f.schema, schemas.QUARANTINE_METADATA)
        for f in FEEDS
    },
    "silver_product": columns(schemas.SILVER_PRODUCT, merge_action=TEXT),
    "silver_customer": columns(schemas.SILVER_CUSTOMER, merge_action=TEXT),
    "silver_fact": schemas.SILVER_FACT,
    "silver_known_headers": StructType(
        [HEADER_FEED.schema[name] for name in _KNOWN_HEADER_COLUMNS]
    ),
    "silver_waiting_lines": DETAIL_FEED.schema,
    "gold_dim_product": schemas.GOLD_PRODUCT,
    "gold_dim_customer": schemas.GOLD_CUSTOMER,
    "gold_dim_territory": schemas.GOLD_TERRITORY,
    "gold_dim_date": schemas.GOLD_DATE,
    "gold_fact_sales": schemas.GOLD_SALES,
}


def get_settings_table(folder: Location) -> PublishedTable:
    """Return the metadata-only table whose `notes` hold a warehouse's `rules` and configured `feeds`."""
    return PublishedTable("control_settings", folder / "control/settings", StructType())


@dataclass(frozen=True)
class Warehouse:
    """A handle to a warehouse folder. `set_up` persists its settings there, and `open` loads them.

    Attributes:
        root: The root folder, which must be accessible from every executor.
        calendar: The date range covered by the gold layer.
        merge_options: Options for the SCD2 dimension merges.
        correction_days: Number of days after its order date that a line can still be corrected.
    """

    spark: SparkSession
    root: str
    calendar: Calendar
    merge_options: MergeOptions = DEFAULT_OPTIONS
    correction_days: int = facts.CORRECTION_DAYS

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing warehouse with its most recently saved settings."""
        rules = (
            get_settings_table(Location(spark, str(root))).latest().notes.get("rules")
        )
        if rules is None:
            raise FileNotFoundError(
                f"{root} has no stored rules; set it up with a calendar first"
            )
        first_day, last_day, *holidays = map(date.fromisoformat, rules["calendar"])
        calendar = Calendar(first_day, last_day, tuple(holidays))
        options = MergeOptions(**rules["merges"])
        return cls(spark, root, calendar, options, rules["correction_days"])

    def store_rules(self) -> None:
        calendar_dates = (
            self.calendar.first_day,
            self.calendar.last_day,
            *self.calendar.holidays,
        )
        rules = {
            "calendar": [day.isoformat() for day in calendar_dates],
            "merges": asdict(self.merge_options),
            "correction_days": self.correction_days,
        }
        get_settings_table(self.folder).publish([], rules=rules)

    def feeds(self) -> list[Feed]:
        """Return the four built-in sales feeds, with any configured overrides, plus custom feeds."""
        configs = get_settings_table(self.folder).latest().notes.get("feeds", {})
        configured_feeds = {
            name: build_feed_from_config(config) for name, config in configs.items()
        }
        return list(({feed.name: feed for feed in FEEDS} | configured_feeds).values())

    def cutoff(self, process_time: datetime) -> date:
        """Return the earliest order date whose lines can still be corrected."""
        return facts.get_correction_cutoff(process_time, self.correction_days)

    @cached_property
    def folder(self) -> Location:
        return Location(self.spark, str(self.root))

    @cached_property
    def audit(self) -> AuditTrail:
        return AuditTrail(self.folder / "control")

    def __getitem__(self, name: str) -> DataFrame:
        """Read the latest published snapshot of a core pipeline table."""
        return self.table(name).read()

    def table(self, name: str, schema: StructType | None = None) -> PublishedTable:
        """Return a core pipeline table or, given its `schema`, a table managed by another job."""
        folder = self.folder / name.replace("_", "/", 1)
        return PublishedTable(
            name, folder, TABLE_SCHEMAS[name] if schema is None else schema
        )

    def table_names(self) -> list[str]:
        """List the tables published by any job."""
        folders = self.folder.glob("*/*/editions")
        return [
            folder.removesuffix("/editions").replace("/", "_") for folder in folders
        ]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report or model table with `df` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def bronze(self, feed: Feed) -> BronzeFeed:
        compacted_table = self.table(
            f"compacted_{feed.name}", columns(feed.schema, copies=schemas.COUNT)
        )
        return BronzeFeed(self.folder / "bronze" / feed.name, feed, compacted_table)

    def staging(self, feed: Feed) -> PublishedTable:
        return self.table(
            f"staging_{feed.name}", columns(feed.schema, schemas.STAGING_METADATA)
        )

    def quarantine(self, feed: Feed) -> PublishedTable:
        """Return the table of changes rejected by the silver load, with their reasons and batch ID."""
        return self.table(
            f"quarantine_{feed.name}", columns(feed.schema, schemas.QUARANTINE_METADATA)
        )

    def next_batch_id(self, after: int | None = None) -> int:
        """Return a batch ID greater than `after` and every ID used so far, including by failed runs."""
        published_ids = (self.table(name).latest().batch_id for name in SILVER_TABLES)
        used_ids = [
            after,
            *published_ids,
            *self.audit.entries.batch_ids(),
            *self.audit.errors.batch_ids(),
        ]
        return (
            max((batch_id for batch_id in used_ids if batch_id is not None), default=0)
            + 1
        )
