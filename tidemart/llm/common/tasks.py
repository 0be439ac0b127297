"""Utilities for running NumPy code inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tidemart
from tidemart.llm.common.arrays import to_numpy, lengths_to_offsets
from tidemart.llm.common.memory import release_memory
from tidemart.sources.own_folders import create_owned_folder
from tidemart.sources.scratch import get_application_folder

# Bytes of text processed at a time. Working memory is a small multiple of this, or of the longest
# single text, regardless of Spark's Arrow batch size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LIBRARY_ARCHIVE = "tidemart-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()

ComputedColumns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., ComputedColumns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` receives one Arrow array per input, sliced by the byte size of the first. Only the
    inputs are serialized to Python; all other columns stay in the JVM.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def to_struct_array(columns: ComputedColumns) -> pa.Array:
        arrays = [_to_arrow(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch.field(0), slice_bytes):
                yield to_struct_array(compute(*batch[row_slice].flatten()))
        release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a later filter.
    compute_udf = arrow_udf(compute_batches, return_type).asNondeterministic()
    temp_col = make_unique_column_name(df, "_computed")
    computed_df = df.withColumn(temp_col, compute_udf(struct(*inputs)))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in return_type.names}
    ).drop(temp_col)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each covering at most `max_bytes`.

    A value larger than the limit gets its own slice.
    """
    offsets = lengths_to_offsets(to_numpy(pc.binary_length(values).fill_null(0)))
    start = 0
    while start < len(values):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors once.

    If the package isn't a directory, it was imported from an archive that is already distributed.
    """
    sc = spark.sparkContext
    package_dir = Path(tidemart.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        create_owned_folder(get_application_folder(spark), "library-") / LIBRARY_ARCHIVE
    )
    archive_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(archive_path.absolute())


def _to_arrow(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
