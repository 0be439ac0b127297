"""Merge CDC changes into an SCD Type 2 dimension, which stores one row per version of a key.

A merge has two phases. `determine_merge_actions` reduces the batch to one net change per key and
compares it with the key's current version; its result is no larger than the batch. `apply` then
closes and adds versions in a single pass over the dimension.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemart.functions.times import END_OF_TIME, timestamp_ntz_sql
from tidemart.model import schemas
from tidemart.model.batch import Batch
from tidemart.model.feeds import DELETE, UPDATE, Dimension
from tidemart.operators.changes import get_latest_changes
from tidemart.operators.joins import join_lookup, union_all
from tidemart.operators.membership import prefilter_by_keys
from tidemart.operators.ordering import get_last_per_key
from tidemart.sources.scratch import materialize

# Sort columns for the versions of a key.
VERSION_ORDER = ("valid_from", "load_lsn")

# Values substituted for null when comparing tracked columns, by data type.
NULL_SENTINELS = {schemas.TEXT: "''", schemas.MONEY: "0", schemas.ID: "-1"}

# The `merge_action` values for added and closed versions.
ADD_ACTIONS = ("created", "reopened", "changed")
CLOSE_REASONS = ("deleted", "superseded")


@dataclass(frozen=True)
class MergeOptions:
    """Options that override the default merge behavior.

    Attributes:
        reopen_deleted: Allow an insert to reopen a key that was deleted in an earlier batch.
        ignore_case_and_padding: Ignore case and trailing spaces when comparing text.
    """

    reopen_deleted: bool = False
    ignore_case_and_padding: bool = False


DEFAULT_OPTIONS = MergeOptions()


def get_current_versions(
    versions: DataFrame, key: str, columns: list[str] | None = None
) -> DataFrame:
    """Return the `is_current` row of each non-deleted key, or the latest if there are several.

    `columns` limits the result to the key and those columns, which reduces the shuffle size.
    """
    current = versions.filter("is_current")
    if columns is None:
        return get_last_per_key(current, [key], VERSION_ORDER)
    if not columns:
        return current.select(key).distinct()
    projected = current.select(key, *VERSION_ORDER, *columns)
    return get_last_per_key(projected, [key], VERSION_ORDER).drop(*VERSION_ORDER)


def determine_merge_actions(
    stored: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    options: MergeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the latest change and its `merge_action` for each key that the batch affects.

    A delete closes the current version (`deleted`). Any other change replaces it if a tracked
    column differs (`changed`). A new key requires an insert among its changes (`created`). A
    deleted key stays deleted unless it has an insert and `reopen_deleted` is set (`reopened`).
    """
    key = dimension.key
    tracked_sql = build_tracked_struct_sql(dimension, options)
    latest_changes = get_latest_changes(
        changes.select(*dimension.feed.schema.names), dimension.feed
    )
    latest_version_sql = f"max(struct(is_current, {', '.join(VERSION_ORDER)}, {tracked_sql} AS tracked)) AS stored"
    latest_versions = (
        prefilter_by_keys(stored, changes, key)
        .groupBy(key)
        .agg(expr(latest_version_sql))
    )
    action_sql = f"""
        CASE WHEN cdc_op = {DELETE} THEN if(stored.is_current, 'deleted', NULL)
             WHEN stored.is_current THEN if(stored.tracked != {tracked_sql}, 'changed', NULL)
             WHEN has_insert AND stored IS NULL THEN 'created'
             WHEN has_insert AND {options.reopen_deleted} THEN 'reopened'
        END"""
    actions = latest_changes.join(latest_versions, key, "left").withColumn(
        "merge_action", expr(action_sql)
    )
    return actions.filter("merge_action IS NOT NULL").drop("stored", "has_insert")


def apply(
    stored: DataFrame, actions: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Apply merge actions and return the full dimension.

    A new version starts exactly when the version it supersedes ends.
    """
    keys_to_close = actions.filter("merge_action IN ('deleted', 'changed')").selectExpr(
        dimension.key,
        "if(merge_action = 'deleted', 'deleted', 'superseded') AS closed_as",
    )
    closed = close_versions(stored, keys_to_close, dimension, batch)
    return add_versions(
        closed, actions.filter(f"merge_action IN {ADD_ACTIONS}"), dimension, batch
    )


def merge(
    stored: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    batch: Batch,
    options: MergeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Merge a batch of valid changes and return the full dimension. Duplicates have no effect."""
    actions = materialize(determine_merge_actions(stored, changes, dimension, options))
    return apply(stored, actions, dimension, batch)


def close_versions(
    stored: DataFrame, keys_to_close: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Close the `is_current` rows for `keys_to_close`, using its `closed_as` as the reason."""
    if "merge_action" not in stored.columns:
        stored = stored.withColumn("merge_action", expr("string(NULL)"))
    closed_values = {
        "valid_to": timestamp_ntz_sql(batch.process_time),
        "is_current": "false",
        "batch_id": f"{batch.id}L",
        "merge_action": "closed_as",
    }
    updates = {
        column: expr(f"if(is_current AND closed_as IS NOT NULL, {value}, {column})")
        for column, value in closed_values.items()
    }
    flagged = join_lookup(stored, keys_to_close, dimension.key, "left")
    return flagged.withColumns(updates).drop("closed_as")


def add_versions(
    stored: DataFrame, changes: DataFrame, dimension: Dimension, batch: Batch
) -> DataFrame:
    """Append each change as a current version, keeping its `merge_action` as the reason."""
    process_time_sql = timestamp_ntz_sql(batch.process_time)
    new_versions = changes.selectExpr(
        *dimension.feed.payload.names,
        f"{process_time_sql} AS valid_from",
        f"{timestamp_ntz_sql(END_OF_TIME)} AS valid_to",
        "true AS is_current",
        "start_lsn AS load_lsn",
        f"{process_time_sql} AS load_ts",
        f"{batch.id}L AS batch_id",
        "merge_action",
    )
    return union_all([stored, new_versions])


def find_changed_keys(
    current: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the keys for which any update differs from any `current` row in a tracked column.

    `changed_columns` lists those columns alphabetically, separated by commas. Two sets of values
    contain a mismatch unless their minimums and maximums are all equal, so comparing those avoids
    a many-to-many join between a key's updates and its versions.
    """
    key = dimension.key
    tracked_cols = sorted(dimension.tracked)
    normalized = {
        name: _normalize_for_comparison(dimension, name, DEFAULT_OPTIONS)
        for name in tracked_cols
    }
    min_max_sql = ", ".join(
        f"min({sql}) AS min_{name}, max({sql}) AS max_{name}"
        for name, sql in normalized.items()
    )
    updates = changes.filter(f"cdc_op = {UPDATE}")
    new_bounds = updates.groupBy(key).agg(expr(f"struct({min_max_sql}) AS new"))
    candidates = prefilter_by_keys(current, updates, key)
    old_bounds = candidates.groupBy(key).agg(expr(f"struct({min_max_sql}) AS old"))
    diff_sql = ", ".join(
        f"if(new.min_{name} != old.max_{name} OR new.max_{name} != old.min_{name}, '{name}', NULL)"
        for name in tracked_cols
    )
    compared = new_bounds.join(old_bounds, key).selectExpr(
        key, f"concat_ws(',', {diff_sql}) AS changed_columns"
    )
    return compared.filter("changed_columns != ''")


def compare_extract(
    stored: DataFrame,
    extract: DataFrame,
    dimension: Dimension,
    options: MergeOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Compare a full extract with the current versions of a dimension.

    Returns every key on either side, with the extract's values and the first matching `action`:
    `deleted` if it is absent from the extract, `rejected` if a required value is null, `inserted`
    if it has no current version, `changed` if a tracked column differs, and otherwise `unchanged`.
    """
    key = dimension.key
    tracked_sql = build_tracked_struct_sql(dimension, options)
    current = get_current_versions(stored, key, list(dimension.tracked))
    is_incomplete = (
        " OR ".join(f"{name} IS NULL" for name in dimension.feed.required) or "false"
    )
    action_sql = f"""
        CASE WHEN is_extracted IS NULL THEN 'deleted' WHEN {is_incomplete} THEN 'rejected'
             WHEN stored IS NULL THEN 'inserted' WHEN stored != {tracked_sql} THEN 'changed'
             ELSE 'unchanged' END AS action"""
    payload_cols = dimension.feed.payload.names
    return (
        extract.selectExpr(*payload_cols, "true AS is_extracted")
        .join(current.selectExpr(key, f"{tracked_sql} AS stored"), key, "full")
        .selectExpr(*payload_cols, action_sql)
    )


def build_tracked_struct_sql(
    dimension: Dimension, options: MergeOptions = DEFAULT_OPTIONS
) -> str:
    """Build SQL for a struct of normalized tracked columns, used to detect version changes."""
    fields = (
        f"{_normalize_for_comparison(dimension, name, options)} AS {name}"
        for name in dimension.tracked
    )
    return f"struct({', '.join(fields)})"


def _normalize_for_comparison(
    dimension: Dimension, column: str, options: MergeOptions
) -> str:
    data_type = dimension.feed.payload[column].dataType
    if data_type not in NULL_SENTINELS:
        return f"struct({column})"
    value_sql = f"coalesce({column}, {NULL_SENTINELS[data_type]})"
    normalize_text = data_type == schemas.TEXT and options.ignore_case_and_padding
    return f"rtrim(lower({value_sql}))" if normalize_text else value_sql
