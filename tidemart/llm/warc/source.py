"""The `warc` format: a Python data source that reads and writes web archives.

The reader splits large files into byte ranges and packs them, with the small files, into
partitions. Filters on `file` prune files before splitting. Filters on the record type or any other
header column are evaluated as soon as a record's headers are parsed; its block is decoded only if
the record matches and the schema includes a block column. Each write task creates its own hidden
files, which become visible only when the whole job commits.
"""

import io
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from tidemart.llm.common.files import make_attempt_file_name, resolve_filesystem
from tidemart.llm.common.tasks import prepare_workers
from tidemart.llm.warc import columns
from tidemart.llm.warc.records import CorruptArchiveError, Record, gzip_member, scan
from tidemart.sources.location import Location

SUFFIXES = (".warc", ".warc.gz")
MAX_PARTITION_BYTES = 128 << 20
MIN_SPLIT_BYTES = 4 << 20
MAX_FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
FILE_BUFFER_BYTES = 1 << 18
# Estimated overhead per row (on top of its payload) and per file (on top of its content).
ROW_OVERHEAD_BYTES = 1 << 10
OPEN_COST_BYTES = 1 << 16

COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python sources."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves formats through the thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = columns.SCHEMA,
    where: Column | str = "true",
    **options: Any,
) -> DataFrame:
    """Read records from an archive, or from all `.warc` and `.warc.gz` files under a directory.

    Spark doesn't prune columns for Python sources, so list only the required ones in `schema`. It
    may include a string or long column for any header; see `columns`. Missing headers and invalid
    numeric values are read as null. A directory without archives returns no rows.

    `where` is pushed down, but later filters on the result are not. Spark 4.1 keeps one set of
    pushed filters per loaded source, so two queries on one DataFrame would otherwise get each
    other's rows. When using `format("warc")` directly, reload the source for each filter.

    Options:
        maxPartitionBytes: Maximum partition size, which only an unsplit file may exceed.
        minPartitions: Target partition count, if the files allow. Defaults to the number of cores.
        splitFiles: Whether to split a file's gzip members across tasks. Enabled by default.
        ignoreCorruptFiles: Keep the records before the corruption in a file instead of failing.
            Disables splitting, so that the result doesn't depend on split boundaries.
    """
    register(spark)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    reader = spark.read.format("warc").schema(schema).options(**options)
    filtered_df = reader.load(Location(spark, path).absolute()).where(where)
    # Block further pushdown: the optimizer never moves a filter past a nondeterministic one.
    return filtered_df.where(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, output_dir: str, **options: Any) -> None:
    """Append one WARC record per row to a directory of archives, never overwriting existing files.

    Options:
        compression: `gzip` (one member per record) or `none`.
        compressionLevel: From 1 to 9.
        maxFileBytes: The size at which a task rolls over to a new file.
    """
    register(records_df.sparkSession)
    output_path = Location(records_df.sparkSession, output_dir).absolute()
    records_df.write.format("warc").mode("append").options(**options).save(output_path)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return columns.SCHEMA

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return WarcReader(schema, self.options)

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or choose a new folder"
            )
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    path: str
    start: int
    stop: int


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema, self.options = schema, options
        self.tolerant = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self.may_split = (
            options.get("splitFiles", "true").lower() == "true" and not self.tolerant
        )
        self.filters: list[datasource.Filter] = []
        self.file_filters: list[datasource.Filter] = []
        self.needs_block = any(name in columns.BLOCK_COLUMNS for name in schema.names)
        self.header_columns: dict[str, tuple[str, Callable[[str], Any]]] = {}
        for field in (field for field in schema if columns.is_header(field.name)):
            if field.dataType not in (StringType(), LongType()):
                raise TypeError(
                    f"The header column {field.name} must be a string or a long"
                )
            convert = _parse_long if field.dataType == LongType() else str
            self.header_columns[field.name] = (
                columns.header_name(field.name).lower(),
                convert,
            )

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            f for f in filters if _get_filter_column(f) in self.header_columns
        ]
        self.file_filters = [f for f in filters if _get_filter_column(f) == "file"]
        return [f for f in filters if f not in self.filters + self.file_filters]

    def partitions(self) -> list[datasource.InputPartition]:
        """Pack byte ranges into partitions of the target size, in file path order."""
        file_sizes = {
            file.path: file.size
            for file in _list_archives(self.options["path"])
            if all(
                _evaluate_filter(condition, {"file": file.path})
                for condition in self.file_filters
            )
        }
        total_bytes = sum(file_sizes.values()) + len(file_sizes) * OPEN_COST_BYTES
        target_bytes = total_bytes / int(self.options.get("minPartitions", 1))
        max_bytes = int(self.options.get("maxPartitionBytes", MAX_PARTITION_BYTES))
        partition_ranges, current_bytes = [[]], 0
        for split in self._ranges(
            file_sizes, min(max(target_bytes, MIN_SPLIT_BYTES), max_bytes)
        ):
            split_bytes = split.stop - split.start + OPEN_COST_BYTES
            if partition_ranges[-1] and current_bytes + split_bytes > min(
                target_bytes, max_bytes
            ):
                partition_ranges.append([])
                current_bytes = 0
            partition_ranges[-1].append(split)
            current_bytes += split_bytes
        return [datasource.InputPartition(ranges) for ranges in partition_ranges]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ranges(
        self, file_sizes: dict[str, int], max_split_bytes: float
    ) -> Iterator[FileRange]:
        """Split large gzipped files into equal byte ranges.

        Uncompressed files stay whole, as their record boundaries can't be told from payload bytes.
        """
        for path, size in sorted(file_sizes.items()):
            should_split = (
                self.may_split and size > max_split_bytes and path.endswith(".gz")
            )
            num_splits = ceil(size / max_split_bytes) if should_split else 1
            boundaries = (size * i // num_splits for i in range(num_splits + 1))
            yield from (
                FileRange(path, start, stop) for start, stop in pairwise(boundaries)
            )

    def _rows(self, split: FileRange) -> Iterator[dict[str, Any]]:
        (filesystem, _), path = resolve_filesystem(self.options["path"]), split.path
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), FILE_BUFFER_BYTES
            ) as file:
                for record in scan(file, split.start, split.stop):
                    row = self._header_values(record)
                    if not all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        continue
                    if self.needs_block:
                        content_type = record.headers.get("content-type", "")
                        row |= columns.parse_block_columns(
                            content_type, record.read_block()
                        )
                    yield row | {
                        "headers": record.headers,
                        "file": path,
                        "offset": record.offset,
                    }
        except CorruptArchiveError as error:
            if not self.tolerant:
                raise CorruptArchiveError(f"{path}: {error}") from error

    def _header_values(self, record: Record) -> dict[str, Any]:
        return {
            column: (
                convert(record.headers[header]) if header in record.headers else None
            )
            for column, (header, convert) in self.header_columns.items()
        }


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.compressed = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]
        self.level = int(options.get("compressionLevel", 3))
        self.max_file_bytes = int(options.get("maxFileBytes", MAX_FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        (filesystem, output_dir), attempt_name, file_names = (
            resolve_filesystem(self.folder),
            make_attempt_file_name(),
            [],
        )
        filesystem.create_dir(output_dir)
        records = map(
            self._stored, chain.from_iterable(batch.to_pylist() for batch in iterator)
        )
        for first_record in records:
            file_names.append(
                f"{attempt_name}-{len(file_names):04}{SUFFIXES[self.compressed]}"
            )
            staging_path = f"{output_dir}/_{file_names[-1]}"
            with filesystem.open_output_stream(
                staging_path, None, FILE_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.max_file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self.folder)
        filesystem.create_dir(output_dir)
        for name in _get_written_file_names(messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def _stored(self, row: dict[str, Any]) -> bytes:
        record = columns.serialize_row(row)
        return gzip_member(record, self.level) if self.compressed else record


def _get_written_file_names(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _list_archives(location: str) -> list[fs.FileInfo]:
    """List the file at `location`, or all archives under it, skipping hidden paths."""
    filesystem, path = resolve_filesystem(location)
    if (info := filesystem.get_file_info(path)).is_file:
        return [info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    files = {
        file.path.removeprefix(path.rstrip("/")): file
        for file in entries
        if file.is_file
    }
    return [
        file
        for rel_path, file in files.items()
        if rel_path.endswith(SUFFIXES) and "/_" not in rel_path and "/." not in rel_path
    ]


def _parse_long(value: str) -> int | None:
    is_integer = len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _get_filter_column(condition: datasource.Filter) -> str:
    if isinstance(condition, datasource.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _evaluate_filter(condition: datasource.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    value = row[_get_filter_column(condition)]
    match condition:
        case datasource.Not(child):
            return (
                None if (result := _evaluate_filter(child, row)) is None else not result
            )
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe(_, literal):
            return value == literal
        case _ if value is None or condition.value is None:
            return None
        case datasource.In(_, literals):
            return value in literals or (None if None in literals else False)
    return COMPARISONS[type(condition)](value, condition.value)
