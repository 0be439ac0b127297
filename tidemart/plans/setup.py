"""Initialize a warehouse, either empty or from existing silver tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tidemart.model.feeds import (
    FEEDS,
    SILVER_TABLES,
    TARGET_TABLES,
    Feed,
    build_feed_from_config,
)
from tidemart.operators.joins import union_all
from tidemart.operators.runs import get_max_batch_id
from tidemart.operators.star import date_dimension
from tidemart.operators.validation import build_required_checks, validate_changes
from tidemart.plans.bronze import set_watermarks
from tidemart.plans.warehouse import TABLE_SCHEMAS, Warehouse, get_settings_table
from tidemart.session import run_concurrently
from tidemart.sources.frames import create_empty_df
from tidemart.sources.inputs import InputTables


def set_up(warehouse: Warehouse, now: datetime) -> None:
    """Store the rules, create any missing tables, and seed the watermarks.

    Existing tables keep their data, so this can also be rerun to update the rules.
    """
    warehouse.store_rules()
    warehouse.audit.entries.folder.make_folder()
    warehouse.audit.errors.folder.make_folder()
    seed_watermarks(warehouse, now)
    run_concurrently(
        warehouse.spark,
        (partial(_create_table_if_missing, warehouse, name) for name in TABLE_SCHEMAS),
    )


def seed_watermarks(warehouse: Warehouse, now: datetime) -> None:
    """Set the four built-in feeds' watermarks to the start of their logs, unless already seeded."""
    if not warehouse.table("control_watermarks").latest().number:
        set_watermarks(warehouse, FEEDS, None, now)


def add_feed(warehouse: Warehouse, config: Mapping[str, Any], now: datetime) -> Feed:
    """Register a feed (see `build_feed_from_config`) for every refresh to ingest into bronze and stage.

    Ingestion resumes from the table's watermark, or from the start of its log if it has none.
    """
    feed = build_feed_from_config(config)
    settings = get_settings_table(warehouse.folder)
    settings.publish(
        [], feeds=settings.latest().notes.get("feeds", {}) | {feed.name: config}
    )
    if warehouse["control_watermarks"].filter(f"table_name = '{feed.name}'").isEmpty():
        set_watermarks(warehouse, [feed], None, now)
    return feed


def adopt_silver(
    warehouse: Warehouse,
    inputs: InputTables,
    tables: Iterable[str] = SILVER_TABLES,
    last_batch_id: int | None = None,
) -> None:
    """Bootstrap from external silver tables that were loaded up to batch `last_batch_id`.

    The external tables are never modified, and are read in place until a load writes the
    warehouse's own snapshot. Tables that the warehouse has already loaded are skipped.
    """
    for name in tables:
        table = warehouse.table(name)
        if table.latest().batch_id is None:
            source_path = inputs.location(name).absolute()
            table.publish([source_path], last_batch_id, adopted=source_path)


def import_quarantine(warehouse: Warehouse, feed: Feed, rejected_df: DataFrame) -> None:
    """Append externally rejected changes to a feed's quarantine table with a null batch id."""
    parent_table = warehouse.table(TARGET_TABLES[feed])
    quarantine = warehouse.quarantine(feed)
    validated_df = union_all(validate_changes(rejected_df, build_required_checks(feed)))
    snapshot = quarantine.companion_of(parent_table.latest())
    quarantine.append(
        snapshot,
        validated_df.selectExpr("*", "bigint(NULL) AS batch_id"),
        snapshot.batch_id,
    )
    parent_table.take_companion(quarantine)


def get_max_input_batch_id(
    inputs: InputTables, tables: Iterable[str] = SILVER_TABLES
) -> int | None:
    """Return the highest batch id in the externally loaded silver tables."""
    return get_max_batch_id(
        union_all(inputs[name].select("batch_id") for name in tables)
    )


def _create_table_if_missing(warehouse: Warehouse, name: str) -> None:
    table = warehouse.table(name)
    if not table.latest().number:
        table.replace(_create_initial_df(warehouse, name))


def _create_initial_df(warehouse: Warehouse, name: str) -> DataFrame:
    if name == "gold_dim_date":
        return date_dimension(warehouse.spark, warehouse.calendar)
    return create_empty_df(warehouse.spark, TABLE_SCHEMAS[name])
