"""SCD Type 2 merge in four separate steps, without first reducing to one net change per key.

This reproduces warehouses that run one statement per step: log order is ignored, and two updates
to a key leave two current rows. Use these steps to match such a warehouse row for row during a
migration; otherwise use `scd2.merge`.

Each step returns the full dimension. Steps that query the dimension to determine their changes
materialize that result, so chaining them doesn't double the query plan each time.
"""

from pyspark.sql import DataFrame

from tidemart.functions.times import timestamp_ntz_sql
from tidemart.model.batch import Batch
from tidemart.model.feeds import DELETE, INSERT, UPDATE, Dimension
from tidemart.operators.joins import join_lookup
from tidemart.operators.membership import prefilter_by_keys
from tidemart.operators.scd2 import add_versions, find_changed_keys, close_versions
from tidemart.sources.scratch import materialize


def close_deleted(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Close the current rows of every key that has a delete."""
    deletes = changes.filter(f"cdc_op = {DELETE}")
    keys_to_close = deletes.selectExpr(
        dimension.key, "'deleted' AS closed_as"
    ).distinct()
    return close_versions(stored, keys_to_close, dimension, batch)


def insert_new(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Add a version for every insert whose key has no existing row, current or closed."""
    key = dimension.key
    inserts = changes.filter(f"cdc_op = {INSERT}").selectExpr(
        "*", "'created' AS merge_action"
    )
    existing_keys = prefilter_by_keys(stored, inserts, key).select(key).distinct()
    new_versions = materialize(join_lookup(inserts, existing_keys, key, "left_anti"))
    return add_versions(stored, new_versions, dimension, batch)


def close_changed(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Close all current rows of a key if an update differs from any of them in a tracked column."""
    changed_keys = find_changed_keys(stored.filter("is_current"), changes, dimension)
    keys_to_close = materialize(
        changed_keys.selectExpr(dimension.key, "'superseded' AS closed_as")
    )
    return close_versions(stored, keys_to_close, dimension, batch)


def insert_versions(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Add a version for every update whose key has a row closed at the batch's process time."""
    key = dimension.key
    updates = changes.filter(f"cdc_op = {UPDATE}").selectExpr(
        "*", "'changed' AS merge_action"
    )
    closed_keys = (
        stored.filter(f"valid_to = {timestamp_ntz_sql(batch.process_time)}")
        .select(key)
        .distinct()
    )
    new_versions = join_lookup(updates, closed_keys, key, "left_semi")
    return add_versions(stored, new_versions, dimension, batch)


def merge_stepwise(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Run the four steps in order, passing each step's output to the next."""
    for step in (close_deleted, insert_new, close_changed, insert_versions):
        stored = step(stored, changes, dimension, batch)
    return stored
