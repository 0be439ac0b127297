"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemart.sources.frames import read_parquet, write_parquet
from tidemart.sources.location import Location
from tidemart.sources.own_folders import create_owned_folder, remove_if_owned

# Stored as a Spark local property so that threads started by `run_concurrently` inherit it.
_SCOPE_KEY = "tidemart.scratch.scope"


def get_application_folder(spark: SparkSession) -> Location:
    """This application's part of the shared folder that `spark.checkpoint.dir` names."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / f"tidemart-{spark.sparkContext.applicationId}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new folder under the active `scratch_scope`, or else the application folder."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return create_owned_folder(
        Location(spark, scope) if scope else get_application_folder(spark), f"{prefix}-"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit. DataFrames that read it must not be used later."""
    context = spark.sparkContext
    folder = create_scratch_folder(spark, "scope")
    parent_scope = context.getLocalProperty(_SCOPE_KEY)
    context.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_KEY, parent_scope)
        remove_if_owned(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch and read them back to truncate lineage and expose size statistics."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics collected by `write_parquet`."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows").path
    write_metrics = write_parquet(rows, folder, **metrics)
    return read_parquet(spark, rows.schema, [folder]), write_metrics


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the scratch data used to build it."""
    folder = create_scratch_folder(spark, "rows").path
    with scratch_scope(spark):
        df = build_df()
        write_parquet(df, folder)
    return read_parquet(spark, df.schema, [folder])


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidemart-"))
    return context.getCheckpointDir()
