"""Staging layer: one table per feed, holding the batch currently being loaded."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tidemart.model.batch import Batch
from tidemart.model.feeds import (
    CUSTOMER_FEED,
    DETAIL_FEED,
    EFFECTIVE_OPERATIONS,
    FEEDS,
    INSERT,
    PRODUCT_FEED,
    UPSERT_OPERATIONS,
    Feed,
)
from tidemart.model.schemas import ID, TEXT, columns
from tidemart.operators.changes import stage
from tidemart.operators.validation import (
    build_all_checks,
    cast_text_columns,
    truncate_to_widths,
    validate_changes,
)
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.published import PublishedTable
from tidemart.sources.text import read_text_extract

# CDC operations to stage per feed: everything silver needs, or only new values for consumers
# that neither close dimension rows nor correct order lines.
SILVER_OPERATIONS = dict.fromkeys(FEEDS, EFFECTIVE_OPERATIONS)
NEW_VALUE_OPERATIONS = {
    PRODUCT_FEED: UPSERT_OPERATIONS,
    CUSTOMER_FEED: UPSERT_OPERATIONS,
    DETAIL_FEED: (INSERT,),
}


class StagedCounts(NamedTuple):
    """Row counts for one feed: rows read, and rows kept after filtering by CDC operation."""

    read: int
    kept: int


def stage_changes(
    warehouse: Warehouse,
    changes: Mapping[Feed, DataFrame],
    batch: Batch,
    operations: Mapping[Feed, Sequence[int]] = SILVER_OPERATIONS,
) -> dict[Feed, StagedCounts]:
    """Overwrite each feed's staging table with its labelled and hashed changes.

    If a feed is empty, its table is truncated and no data is written.
    """

    def stage_feed(feed: Feed) -> StagedCounts:
        table = warehouse.staging(feed)
        if changes[feed].isEmpty():
            table.clear(batch.id)
            return StagedCounts(0, 0)
        with warehouse.audit.step(batch.id, "staging.load", feed.name) as step:
            observation = Observation()
            observed_df = changes[feed].observe(observation, expr("count(*) AS rows"))
            staged_df = stage(observed_df, feed, batch.process_time, operations[feed])
            step.rows_inserted = table.replace(staged_df, batch.id)
            step.rows_read = observation.get["rows"]
        return StagedCounts(step.rows_read, step.rows_inserted)

    counts = run_concurrently(
        warehouse.spark, (partial(stage_feed, feed) for feed in changes)
    )
    return dict(zip(changes, counts, strict=True))


def truncate_staging(warehouse: Warehouse, batch: Batch) -> None:
    """Truncate all staging tables."""
    for feed in FEEDS:
        warehouse.staging(feed).clear(batch.id)


def get_validation_quarantine(warehouse: Warehouse, feed: Feed) -> PublishedTable:
    """Return the quarantine table for `stage_validated`: invalid changes and their `faults`."""
    return warehouse.table(
        f"quarantine_invalid_{feed.name}", warehouse.quarantine(feed).schema
    )


def stage_validated(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    batch: Batch,
    cut_text: bool = False,
) -> None:
    """Stage the changes that pass all validation checks and quarantine the rest.

    With `cut_text`, strings that exceed their declared width are truncated instead of rejected.
    """
    if cut_text:
        changes = truncate_to_widths(changes, feed)
    valid_df, invalid_df = validate_changes(changes, build_all_checks(feed))
    staged_df = stage(valid_df, feed, batch.process_time)
    _stage_or_quarantine(
        warehouse,
        feed,
        staged_df,
        invalid_df,
        get_validation_quarantine(warehouse, feed),
        batch,
    )


def get_conversion_quarantine(warehouse: Warehouse, feed: Feed) -> PublishedTable:
    """Return the quarantine table for `stage_text_extract`, with `bad_columns` and `original_text`."""
    schema = columns(feed.schema, bad_columns=TEXT, original_text=TEXT, batch_id=ID)
    return warehouse.table(f"quarantine_unconverted_{feed.name}", schema)


def stage_text_extract(
    warehouse: Warehouse,
    feed: Feed,
    path: str,
    batch: Batch,
    defaults: Mapping[str, Any] | None = None,
) -> None:
    """Stage the rows of a CSV extract that can be cast to the feed's schema and quarantine the rest.

    `defaults` provides values for schema columns that are missing from the files.
    """
    typed_df = cast_text_columns(
        read_text_extract(warehouse.spark, path), feed.schema, defaults
    )
    staged_df = stage(
        typed_df.filter("original_text IS NULL"), feed, batch.process_time
    )
    invalid_df = typed_df.filter("original_text IS NOT NULL")
    quarantine = get_conversion_quarantine(warehouse, feed)
    _stage_or_quarantine(warehouse, feed, staged_df, invalid_df, quarantine, batch)


def _stage_or_quarantine(
    warehouse: Warehouse,
    feed: Feed,
    staged_df: DataFrame,
    invalid_df: DataFrame,
    quarantine: PublishedTable,
    batch: Batch,
) -> None:
    with warehouse.audit.step(batch.id, "staging.check", feed.name) as step:
        quarantine_df = invalid_df.selectExpr("*", f"{batch.id}L AS batch_id")
        writes = [
            partial(warehouse.staging(feed).replace, staged_df, batch.id),
            partial(
                quarantine.append, quarantine.before(batch.id), quarantine_df, batch.id
            ),
        ]
        step.rows_inserted, step.rows_rejected = run_concurrently(
            warehouse.spark, writes
        )
        step.rows_read = step.rows_inserted + step.rows_rejected
