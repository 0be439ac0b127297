"""Filtering, staging and deduplication of CDC records."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tidemart.functions.changes import (
    has_operation,
    is_effective_between,
    operation_label,
    row_hash,
)
from tidemart.functions.times import timestamp_ntz_literal
from tidemart.model.feeds import (
    DELETE,
    EFFECTIVE_OPERATIONS,
    INSERT,
    LOG_ORDER,
    UPDATE,
    Feed,
)
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.membership import prefilter_by_keys, filter_by_keys
from tidemart.operators.ordering import get_last_per_key, with_dense_rank
from tidemart.operators.validation import filter_valid_changes

MIN_LSN = bytes(10)

# Together with the row key, these columns identify a change across duplicate deliveries.
CHANGE_KEY_COLUMNS = ("start_lsn", "seqval", "cdc_op")


def extract_range(
    changes: DataFrame, after_lsn: bytes | None, to_lsn: bytes
) -> DataFrame:
    """Return deletes, inserts and updates after `after_lsn` (if given) up to `to_lsn` inclusive."""
    return changes.filter(is_effective_between(after_lsn, to_lsn))


def get_max_lsn(feed_dfs: Iterable[DataFrame]) -> bytes | None:
    """Return the highest LSN in any feed. Extracting all feeds up to it keeps them consistent."""
    lsn_df = union_all(changes.select("start_lsn") for changes in feed_dfs)
    return lsn_df.agg(F.max("start_lsn")).first()[0]


def union_feeds(changes: Mapping[Feed, DataFrame], *columns: str) -> DataFrame:
    """Union the feeds, selecting `feed`, `row_key` and the SQL expressions in `columns`."""
    return union_all(
        df.selectExpr(f"'{feed.name}' AS feed", f"{feed.key} AS row_key", *columns)
        for feed, df in changes.items()
    )


def stage(
    changes: DataFrame,
    feed: Feed,
    process_time: datetime | None,
    operations: Iterable[int] | None = None,
) -> DataFrame:
    """Add the operation label, row hash and lineage columns, filtering to `operations` if given.

    If `process_time` is None, the current time is used, which in a stream is the micro-batch time.
    """
    if operations is not None:
        changes = changes.filter(has_operation(operations))
    source_file = "source_file" if "source_file" in changes.columns else "string(NULL)"
    now = expr("convert_timezone('UTC', localtimestamp())")
    metadata_columns = {
        "operation_type": operation_label(),
        "row_hash": row_hash(feed.hashed),
        "source_file": expr(source_file),
        "processing_date": (
            now if process_time is None else timestamp_ntz_literal(process_time)
        ),
    }
    return changes.withColumns(metadata_columns)


def get_latest_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest delete, insert or update per key; `has_insert` flags keys with an insert."""
    df = changes.filter(has_operation(EFFECTIVE_OPERATIONS))
    return get_last_per_key(
        df, [feed.key], LOG_ORDER, has_insert=f"bool_or(cdc_op = {INSERT})"
    )


def compute_net_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Collapse each key's changes into a single net change.

    Values come from the latest change, whose operation is `last_op`. `net_op` is a delete if the
    latest change is a delete, otherwise an insert if the first is an insert, otherwise an update.
    `change_count` is the number of changes to the key after deduplication.
    """
    effective_df = changes.filter(has_operation(EFFECTIVE_OPERATIONS)).select(
        *feed.schema.names
    )
    deduped_df = get_last_per_key(
        effective_df, [feed.key, *CHANGE_KEY_COLUMNS], ["ingest_date"]
    )
    first_op = f"min(struct({', '.join(CHANGE_KEY_COLUMNS)})).cdc_op"
    latest_df = get_last_per_key(
        deduped_df, [feed.key], LOG_ORDER, first_op=first_op, change_count="count(*)"
    )
    net_op = f"""CASE WHEN cdc_op = {DELETE} THEN {DELETE}
                      WHEN first_op = {INSERT} THEN {INSERT}
                      ELSE {UPDATE} END"""
    return latest_df.selectExpr(
        *feed.payload.names,
        "start_lsn",
        "cdc_op AS last_op",
        f"{net_op} AS net_op",
        "change_count",
    )


def deduplicate_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate changes, keeping the earliest delivery and counting deliveries in `copies`.

    Existing `copies` values are summed, so the operation is idempotent.
    """
    copies_sql = "coalesce(copies, 1)" if "copies" in changes.columns else "1"
    dedup_keys = [feed.key, *CHANGE_KEY_COLUMNS]
    earliest = expr(f"min(struct(ingest_date, {', '.join(feed.values)})) AS earliest")
    grouped_df = changes.groupBy(*dedup_keys).agg(
        earliest, expr(f"sum({copies_sql}) AS copies")
    )
    return grouped_df.selectExpr(*dedup_keys, "earliest.*", "copies")


def get_prior_changes(
    history_df: DataFrame, keys_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the latest valid delete, insert and update in `history_df` per key in `keys_df`."""
    valid_df = filter_valid_changes(
        history_df.filter(has_operation(EFFECTIVE_OPERATIONS)), feed
    )
    order_by = [name for name in LOG_ORDER if name != "cdc_op"]
    return get_last_per_key(
        filter_by_keys(valid_df, keys_df, feed.key), [feed.key, "cdc_op"], order_by
    )


def drop_superseded_changes(
    changes: DataFrame,
    target_df: DataFrame,
    feed: Feed,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Drop changes whose key already has a row with a higher LSN in the target silver table.

    Args:
        keys_from: A DataFrame with the same keys as `changes` that is cheaper to scan.
    """
    candidates_df = prefilter_by_keys(
        target_df, changes if keys_from is None else keys_from, feed.key
    )
    max_lsn_df = candidates_df.groupBy(feed.key).agg(F.max("load_lsn").alias("reached"))
    joined_df = join_lookup(changes, max_lsn_df, feed.key, "left", keys_from)
    return joined_df.filter("reached IS NULL OR reached <= start_lsn").drop("reached")


def filter_after_loaded_lsn(
    changes: DataFrame, target_df: DataFrame, default_lsn: bytes = b""
) -> DataFrame:
    """Return changes after a silver table's highest `load_lsn`, or `default_lsn` if it is empty."""
    watermark = target_df.agg(coalesce(F.max("load_lsn"), lit(default_lsn))).scalar()
    return changes.filter(col("start_lsn") > watermark)


def get_unprocessed_changes(
    changes: Mapping[Feed, DataFrame], targets: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return each feed's changes after its silver table's highest LSN, with operation labels.

    `lsn_position` numbers each feed's transactions in log order, starting at 1.
    """
    pending = {
        f: filter_after_loaded_lsn(df, targets[f], MIN_LSN) for f, df in changes.items()
    }
    combined_df = union_feeds(pending, *CHANGE_KEY_COLUMNS)
    ranked_df = with_dense_rank(
        combined_df, "lsn_position", col("start_lsn"), within=["feed"]
    )
    return ranked_df.withColumn("operation_type", operation_label())
