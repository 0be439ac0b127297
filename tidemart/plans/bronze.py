"""Bronze layer jobs that ingest new changes from the source and maintain the watermarks."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from tidemart.model import schemas
from tidemart.model.batch import Batch
from tidemart.model.feeds import Feed
from tidemart.operators.changes import CHANGE_KEY_COLUMNS, deduplicate_changes
from tidemart.operators.watermarks import upsert_watermarks
from tidemart.plans.change_sources import ChangeSource
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.frames import gathered, create_literal_df


def ingest(
    warehouse: Warehouse, source: ChangeSource, batch: Batch, to_lsn: bytes | None
) -> None:
    """Ingest the changes of each table in the watermark table, from its watermark up to `to_lsn`.

    `to_lsn` is shared by all tables and is usually the source's `end_of_log`; None ingests nothing.
    Tables are ingested concurrently. A watermark advances only if its table succeeded, so the next
    run retries exactly the tables that failed.
    """
    feeds = {feed.name: feed for feed in warehouse.feeds()}
    watermarks = warehouse["control_watermarks"].collect()
    if not watermarks:
        raise ValueError(
            f"{warehouse.root} has no watermarks; set the warehouse up first"
        )
    # Skip tables that this batch has fully ingested: a second write would overwrite the first.
    from_lsn_by_feed = {
        feeds[watermark.table_name]: watermark.last_lsn
        for watermark in watermarks
        if (watermark.last_lsn or b"") < (to_lsn or b"")
        and watermark.batch_id != batch.id
    }
    ingested_feeds = []

    def ingest_feed(feed: Feed) -> None:
        with warehouse.audit.step(batch.id, "bronze.copy", feed.name) as step:
            changes = source.read(feed, from_lsn_by_feed[feed], to_lsn)
            step.rows_inserted = warehouse.bronze(feed).land(changes, batch)
        ingested_feeds.append(feed)

    try:
        run_concurrently(
            warehouse.spark, (partial(ingest_feed, feed) for feed in from_lsn_by_feed)
        )
    finally:
        if ingested_feeds:
            set_watermarks(
                warehouse, ingested_feeds, to_lsn, batch.process_time, batch.id
            )


def set_watermarks(
    warehouse: Warehouse,
    feeds: Iterable[Feed],
    lsn: bytes | None,
    process_time: datetime,
    batch_id: int | None = None,
) -> None:
    """Upsert the watermarks of `feeds`, leaving the others unchanged."""
    table = warehouse.table("control_watermarks")
    rows = [
        (feed.name, feed.capture_instance, lsn, process_time, batch_id)
        for feed in feeds
    ]
    updates = create_literal_df(warehouse.spark, rows, schemas.WATERMARK)
    table.replace(upsert_watermarks(table.read(), updates), batch_id)


def compact_bronze(warehouse: Warehouse, feed: Feed) -> None:
    """Compact and deduplicate a feed's daily partitions, keeping each change on its earliest day.

    The result supersedes the raw files atomically, so an interrupted run loses no data. This is a
    no-op if there are no new files. Silver and streaming jobs keep reading the raw files, which
    they use to track their progress.
    """
    bronze = warehouse.bronze(feed)
    table = bronze.compacted
    raw_entries = list(bronze.raw_entries(bronze.days()))
    if set(raw_entries) <= set(table.latest().notes.get("replaces", ())):
        return
    with warehouse.audit.step(None, "bronze.compact", feed.name) as step:
        changes = deduplicate_changes(bronze.read_counted(raw_entries), feed)
        changes_with_day = changes.selectExpr("*", "ingest_date AS day")
        partitioned_df = gathered(
            changes_with_day, ["day"], [feed.key, *CHANGE_KEY_COLUMNS]
        )
        pending_write = table.write(
            partitioned_df, ["day"], deliveries="coalesce(sum(copies), 0)"
        )
        table.publish(pending_write.folders, replaces=raw_entries)
        step.rows_read, step.rows_inserted = (
            pending_write.metrics["deliveries"],
            pending_write.rows,
        )
