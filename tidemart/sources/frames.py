"""Helpers for Parquet I/O and for creating small in-memory DataFrames."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WRITERS_PER_PARTITION = 8


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT cast(NULL AS {schema.simpleString()}) AS r) LIMIT 0"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few control rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet from `paths`, or return an empty DataFrame if no paths are given."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def gathered(
    rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Rebalance rows so each partition is written as a few files instead of one per task.

    Salting with a hash of `keys` spreads each partition across several tasks, and adaptive query
    execution splits any that are still too large.
    """
    salt_expr = f"pmod(hash({', '.join(keys)}), {WRITERS_PER_PARTITION}) AS _share"
    return (
        rows.selectExpr("*", salt_expr)
        .hint("rebalance", *partition_by, "_share")
        .drop("_share")
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: str
) -> dict[str, Any]:
    """Write Parquet to a new folder, collecting metrics during the write to avoid a second scan.

    Returns the row count under `rows`, plus the value of each SQL aggregate in `metrics`.
    """
    observation = Observation()
    aggregates = {"rows": "count(*)", **metrics}
    observed_df = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get
