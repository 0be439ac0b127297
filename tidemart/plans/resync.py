"""Resynchronize dimensions from full extracts to recover from lost CDC records."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tidemart.model.batch import Batch
from tidemart.model.feeds import DELETE, INSERT, Dimension
from tidemart.operators import scd2
from tidemart.operators.joins import join_unique
from tidemart.plans.silver import load_table
from tidemart.plans.warehouse import Warehouse
from tidemart.session import run_concurrently
from tidemart.sources.scratch import materialize


def resync(
    warehouse: Warehouse,
    extracts: Mapping[Dimension, DataFrame],
    lsn: bytes,
    process_time: datetime,
) -> dict[Dimension, DataFrame]:
    """Reconcile dimensions with full source extracts taken at log position `lsn`.

    Each extract has its feed's payload columns and one row per key. Missing keys are closed, new
    and reappearing keys get an open version, and rows missing a required value are quarantined.
    Returns the `scd2.compare_extract` result per dimension. Reapplying the same extracts is a no-op.
    """
    batch = Batch(warehouse.next_batch_id(), process_time)
    options = replace(warehouse.merge_options, reopen_deleted=True)
    resync_warehouse = replace(warehouse, merge_options=options)
    with warehouse.audit.step(batch.id, "silver.resync"):
        load_tasks = (
            partial(_resync_dimension, resync_warehouse, *entry, lsn, batch)
            for entry in extracts.items()
        )
        return dict(
            zip(extracts, run_concurrently(warehouse.spark, load_tasks), strict=True)
        )


def _resync_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    extract: DataFrame,
    lsn: bytes,
    batch: Batch,
) -> DataFrame:
    table = warehouse.table(dimension.table)
    quarantine = warehouse.quarantine(dimension.feed)
    comparison_df = scd2.compare_extract(
        table.read(), extract, dimension, warehouse.merge_options
    )
    diff_df = materialize(comparison_df)
    cdc_columns = {
        "start_lsn": lit(lsn),
        "seqval": lit(0),
        "cdc_op": expr(f"if(action = 'deleted', {DELETE}, {INSERT})"),
        "ingest_date": lit(batch.process_time.date()),
    }
    changes_df = (
        diff_df.filter("action != 'unchanged'").withColumns(cdc_columns).drop("action")
    )

    rejected_df = quarantine.read(quarantine.companion_of(table.latest()))
    is_from_extract = (col("start_lsn") == lsn) & expr(
        f"seqval = 0 AND cdc_op = {INSERT}"
    )
    quarantined_keys_df = rejected_df.filter(is_from_extract).select(dimension.key)
    new_changes_df = join_unique(
        changes_df, quarantined_keys_df, dimension.key, "left_anti"
    )
    load_table(warehouse, dimension.table, {dimension.feed: new_changes_df}, batch)
    return diff_df
