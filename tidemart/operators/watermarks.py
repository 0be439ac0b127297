"""Watermarks that track the LSN up to which each source table has been ingested."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.model.feeds import Feed
from tidemart.operators.joins import union_all

WATERMARK_KEY = ["table_name", "capture_instance"]


def upsert_watermarks(watermarks: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `watermarks`, even if an update moves a watermark backwards."""
    return watermarks.join(updates, WATERMARK_KEY, "left_anti").unionByName(updates)


def compute_daily_lsn_bounds(changes: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the `feeds` with changes and their maximum LSN as `bound` for each ingest date."""
    all_changes = union_all(
        df.selectExpr(f"'{feed.name}' AS feed", "ingest_date", "start_lsn")
        for feed, df in changes.items()
    )
    return all_changes.groupBy("ingest_date").agg(
        expr("collect_set(feed) AS feeds"), expr("max(start_lsn) AS bound")
    )
