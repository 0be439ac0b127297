"""Streaming silver loads from feeds that deliver complete days in date order.

Each day is one batch, and each feed must deliver it within a single micro-batch. Incoming rows are
buffered in an inbox table until all of the table's feeds have reached that day, because loading a
day's lines without its headers would lose their corrections. The inbox's `reached` note stores each
feed's watermark: the last day it delivered.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemart.model import schemas
from tidemart.model.feeds import Feed, get_source_feeds
from tidemart.plans.catch_up import get_last_loaded_day, load_day
from tidemart.plans.warehouse import Warehouse
from tidemart.sources.published import Snapshot, PublishedTable, parse_partition_value
from tidemart.streaming.running import multiplex_feeds, start_foreach_batch


def start_silver_load(
    warehouse: Warehouse,
    table: str,
    changes: Mapping[Feed, DataFrame],
    every: timedelta | None = None,
    set_aside_late: bool = False,
) -> StreamingQuery:
    """Load a silver table from its feed streams, one batch per delivered day.

    Days loaded before the stream first ran are skipped. Rows for a day their feed has already
    completed fail the query, since they can no longer be loaded in order. Restart with
    `set_aside_late` to quarantine them (see `get_late_arrivals_table`) and continue.
    """
    inbox = _get_inbox_table(warehouse, table)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        previous = inbox.before(micro_batch_id)
        if set_aside_late:
            completed_days = previous.notes.get("reached", {}).items()
            predicates = (
                f"feed = '{feed}' AND ingest_date <= DATE '{day}'"
                for feed, day in completed_days
            )
            is_late = " OR ".join(predicates) or "false"
            quarantine = get_late_arrivals_table(warehouse, table)
            quarantine.append(
                quarantine.before(micro_batch_id),
                batch_df.filter(is_late),
                micro_batch_id,
            )
            batch_df = batch_df.filter(f"NOT ({is_late})")
        pending = inbox.write(
            batch_df.selectExpr("*", "ingest_date AS day"), ["feed", "day"]
        )
        watermarks = _advance_feed_watermarks(
            previous.notes.get("reached", {}), pending.folders
        )
        buffered_folders = _filter_unloaded_folders(
            warehouse, table, [*previous.folders, *pending.folders]
        )
        _load_complete_days(
            warehouse,
            table,
            inbox.publish(buffered_folders, micro_batch_id, reached=watermarks),
        )

    return start_foreach_batch(
        multiplex_feeds(changes), process_batch, warehouse, table, every
    )


def get_late_arrivals_table(warehouse: Warehouse, table: str) -> PublishedTable:
    """Return the quarantine table for rows that arrived after their `feed` completed their day."""
    schema = schemas.columns(
        _get_inbox_table(warehouse, table).schema, feed=schemas.TEXT
    )
    return warehouse.table(f"quarantine_stragglers_{table}", schema)


def flush_buffered_days(warehouse: Warehouse, table: str) -> None:
    """Load buffered days that are waiting on a feed known to have no data for them.

    Call this while the stream is stopped, after it has processed all delivered data.
    """
    inbox = _get_inbox_table(warehouse, table)
    snapshot = inbox.latest()
    if _filter_unloaded_folders(warehouse, table, snapshot.folders):
        max_watermark = max(snapshot.notes["reached"].values())
        watermarks = {feed.name: max_watermark for feed in get_source_feeds(table)}
        updated_snapshot = inbox.publish(
            snapshot.folders, snapshot.batch_id, reached=watermarks
        )
        _load_complete_days(warehouse, table, updated_snapshot)


def _get_inbox_table(warehouse: Warehouse, table: str) -> PublishedTable:
    columns = {
        column.name: column
        for feed in get_source_feeds(table)
        for column in feed.schema
    }
    return warehouse.table(f"inbox_{table}", StructType(list(columns.values())))


def _load_complete_days(warehouse: Warehouse, table: str, snapshot: Snapshot) -> None:
    inbox = _get_inbox_table(warehouse, table)
    feeds = get_source_feeds(table)
    min_watermark = min(snapshot.notes["reached"].get(feed.name, "") for feed in feeds)
    ready_folders = [
        name
        for name in _filter_unloaded_folders(warehouse, table, snapshot.folders)
        if _parse_day(name) <= min_watermark
    ]
    for day in sorted(set(map(_parse_day, ready_folders))):
        day_folders = [name for name in ready_folders if _parse_day(name) == day]
        changes = {
            feed: inbox.read_folders(
                name for name in day_folders if _parse_feed_name(name) == feed.name
            )
            for feed in feeds
        }
        load_day(warehouse, table, changes, date.fromisoformat(day))


def _filter_unloaded_folders(
    warehouse: Warehouse, table: str, folders: Iterable[str]
) -> list[str]:
    last_loaded_day = get_last_loaded_day(warehouse, table).isoformat()
    return [folder for folder in folders if _parse_day(folder) > last_loaded_day]


def _advance_feed_watermarks(
    watermarks: Mapping[str, str], new_folders: Iterable[str]
) -> dict[str, str]:
    """Return each feed's last delivered day, updated with the inbox's `new_folders`."""
    updated_watermarks = dict(watermarks)
    for folder in sorted(new_folders, key=_parse_day):
        feed = _parse_feed_name(folder)
        day = _parse_day(folder)
        if day <= watermarks.get(feed, ""):
            raise ValueError(
                f"{feed} delivered rows for {day} after it had completed that day"
            )
        updated_watermarks[feed] = day
    return updated_watermarks


def _parse_feed_name(folder: str) -> str:
    return parse_partition_value(folder, "feed")


def _parse_day(folder: str) -> str:
    """Return an inbox folder's day as an ISO date string, which sorts chronologically."""
    return parse_partition_value(folder, "day")
