"""Schemas and readers for the warehouse's input tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemart.model import schemas
from tidemart.model.feeds import DIMENSIONS, FEEDS, Feed
from tidemart.sources.frames import read_parquet
from tidemart.sources.location import Location

INPUT_SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "silver_product": schemas.SILVER_PRODUCT,
    "silver_customer": schemas.SILVER_CUSTOMER,
    "silver_fact": schemas.SILVER_FACT,
    "person": schemas.PERSON,
    "customer_address": schemas.CUSTOMER_ADDRESS,
    "product_subcategory": schemas.PRODUCT_SUBCATEGORY,
    "sales_territory": schemas.SALES_TERRITORY,
    "etl_run_log": schemas.RUN_LOG,
    **{
        f"{dimension.name}_quarantine": dimension.feed.schema
        for dimension in DIMENSIONS
    },
    "quarantine_fix": schemas.QUARANTINE_FIX,
}


@dataclass(frozen=True)
class InputTables:
    """A folder with one Parquet file or folder per table, named `<table>.parquet`.

    Only the tables that are actually read need to exist.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_parquet(
            self.spark, INPUT_SCHEMAS[table], [self.location(table).path]
        )

    def location(self, table: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{table}.parquet"

    def changes(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return a DataFrame for each feed, using the source system's column names."""

        def read_feed(feed: Feed) -> DataFrame:
            schema = schemas.columns(
                **{feed.source_name(c.name): c.dataType for c in feed.schema}
            )
            return read_parquet(self.spark, schema, [self.location(feed.name).path])

        return {feed: read_feed(feed) for feed in feeds}
