"""Load out-of-order changes without overwriting newer data.

Within a batch, the latest change per key takes precedence. Late, duplicate and replayed quarantine
changes are therefore loaded together with the latest changes previously received for their keys.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    DETAIL_FEED,
    HEADER_FEED,
    LOG_ORDER,
    SILVER_TABLES,
    TARGET_TABLES,
    Feed,
    get_source_feeds,
)
from tidemart.operators.changes import get_prior_changes, drop_superseded_changes
from tidemart.operators.joins import union_all
from tidemart.operators.membership import filter_by_keys
from tidemart.operators.ordering import get_last_per_key
from tidemart.operators.validation import with_supplied_values
from tidemart.plans.silver import load_table
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.scratch import materialize


def in_log_order(
    warehouse: Warehouse, feed: Feed, arrived: DataFrame, batch: Batch
) -> DataFrame:
    """Return the changes to load, given bronze records that may be out of order or duplicated."""
    if feed == HEADER_FEED:
        # The fact load already tracks the latest header for each order.
        return arrived
    bronze = warehouse.bronze(feed)
    target_df = warehouse[TARGET_TABLES[feed]]
    days = bronze.days()
    if feed == DETAIL_FEED:
        # Order lines before the cutoff are immutable.
        cutoff = warehouse.cutoff(batch.process_time)
        days = [day for day in days if day >= cutoff]
        target_df = target_df.filter(f"order_date >= DATE '{cutoff}'")
    prior_df = get_prior_changes(
        bronze.read_days(days, before_batch=batch.id), arrived, feed
    )
    return materialize(
        drop_superseded_changes(
            union_all([arrived, prior_df]), target_df, feed, arrived
        )
    )


def replay_quarantine(
    warehouse: Warehouse, supplied: DataFrame, process_time: datetime
) -> Batch:
    """Fill in quarantined changes with `supplied` values and load them as one audited batch.

    Completed changes are removed from quarantine, even if they are discarded because silver has a
    newer state for the key. Incomplete changes stay quarantined. Rerun if interrupted.

    Args:
        supplied: Corrections in the format expected by `with_supplied_values`.
    """
    batch = Batch(warehouse.next_batch_id(), process_time)
    with warehouse.audit.step(batch.id, "silver.replay"):
        replay_tasks = (
            partial(_replay_table, warehouse, n, supplied, batch) for n in SILVER_TABLES
        )
        run_concurrently(warehouse.spark, replay_tasks)
    return batch


def _replay_table(
    warehouse: Warehouse, name: str, supplied: DataFrame, batch: Batch
) -> None:
    table = warehouse.table(name)
    snapshot = table.latest()
    validated = {}
    changes = {}
    for feed in get_source_feeds(name):
        quarantine = warehouse.quarantine(feed)
        rejected_df = quarantine.read(quarantine.companion_of(snapshot))
        validated[feed] = materialize(with_supplied_values(rejected_df, supplied, feed))
        changes[feed] = completed_df = validated[feed].filter("is_complete")
        if feed == HEADER_FEED:
            continue
        keys_df = completed_df = materialize(
            drop_superseded_changes(completed_df, table.read(snapshot), feed)
        )
        if feed == DETAIL_FEED:
            # Lines unblocked by a completed header need the updates they missed while pending.
            pending_table = warehouse.table("silver_waiting_lines")
            pending_df = pending_table.read(pending_table.companion_of(snapshot))
            keys_df = union_all(
                [
                    keys_df,
                    filter_by_keys(pending_df, changes[HEADER_FEED], HEADER_FEED.key),
                ]
            )
        prior_df = get_prior_changes(warehouse.bronze(feed).read_all(), keys_df, feed)
        # On a tie, prefer changes ingested by this warehouse over imported ones, which have no batch id.
        candidates_df = union_all(
            [
                completed_df.selectExpr(
                    *feed.schema.names, "batch_id IS NOT NULL AS received"
                ),
                prior_df.selectExpr(*feed.schema.names, "true AS received"),
            ]
        )
        changes[feed] = materialize(
            get_last_per_key(candidates_df, [feed.key, *LOG_ORDER], ["received"])
        )

    load_table(
        warehouse,
        name,
        {f: df.select(*f.schema.names) for f, df in changes.items()},
        batch,
    )
    for feed, validated_df in validated.items():
        warehouse.quarantine(feed).replace(
            validated_df.filter("NOT is_complete"), batch.id
        )
        table.take_companion(warehouse.quarantine(feed))
