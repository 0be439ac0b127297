"""Corpus storage as binary files of Re-Pair compressed token ids, for full scans or random access.

A directory holds the files under `data/` and a Parquet `manifest` with one row per shard. Each task
attempt writes its own file, and Spark commits only the manifest rows of successful attempts. A lost
executor can therefore leave an orphaned file behind, but readers never see it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemart.llm.common.arrays import to_binary_array, from_binary_array
from tidemart.llm.common.files import make_attempt_file_name, resolve_filesystem
from tidemart.llm.common.tasks import prepare_workers, slice_by_bytes, sanitize_utf8
from tidemart.llm.common.texts import TextBatch
from tidemart.llm.tokens.fragments import TOKEN_SLICE_BYTES, library_encoder
from tidemart.llm.tokens.grammar import compress
from tidemart.llm.tokens.pretokens import Pretokens
from tidemart.llm.tokens.shard_format import Shard
from tidemart.llm.tokens.vocabulary import (
    TOKEN_ID_DTYPE,
    TokenizerDefinition,
    broadcast_tokenizer,
)
from tidemart.operators.ordering import with_running_totals
from tidemart.session import shuffle_partitions
from tidemart.sources.location import Location
from tidemart.sources.scratch import materialize

SHARD_TOKENS = 1 << 20
SHARD_METADATA_SCHEMA = """
    file string, byte_offset long, n_bytes long, n_documents long, n_tokens long, n_rules long,
    first_key long, last_key long
"""


@dataclass(frozen=True)
class TokenShards:
    """Reads and writes token shards in a directory accessible to both Spark and `pyarrow.fs`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_file: str,
        eos_token_id: int = 0,
        max_shard_tokens: int = SHARD_TOKENS,
        key: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Write each text's token ids followed by `eos_token_id`, sorted by the integer `key`.

        Null text is treated as empty. Null keys sort first, rows with duplicate keys are all
        written in a deterministic order, and other columns are ignored. A document longer than
        `max_shard_tokens` gets its own shard. Empty input produces an empty manifest. An existing
        manifest is never overwritten.
        """
        if (self._location / "manifest").exists():
            raise FileExistsError(f"{self.folder} holds token shards already")
        prepare_workers(self.spark)
        definition = broadcast_tokenizer(self.spark, tokenizer_file)
        data_dir = (self._location / "data").absolute()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            alphabet_size = max(len(definition.value.vocabulary), eos_token_id + 1)
            groups = _rebatch_by_tokens(
                _tokenize_batches(batches, definition.value, eos_token_id),
                max_shard_tokens,
            )
            return _write_file(
                data_dir, (_compress_shard(group, alphabet_size) for group in groups)
            )

        input_df = docs_df.select(
            col(key).cast("long").alias("key"), sanitize_utf8(text).alias("text")
        )
        # Spark samples the sort key, so keep the full text out of it. The source partition id lets
        # the sort spread even a large group of identical rows across partitions.
        tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        sorted_df = (
            input_df.withColumns(tiebreakers)
            .orderBy("key", *tiebreakers)
            .drop(*tiebreakers)
        )
        shards_df = materialize(
            sorted_df.mapInArrow(write_partition, SHARD_METADATA_SCHEMA)
        )
        totals_df = with_running_totals(
            shards_df, ["file", "byte_offset"], {"stop": "n_tokens"}
        )
        manifest_df = totals_df.withColumn("start", expr("stop - n_tokens"))
        manifest_df.write.parquet((self._location / "manifest").path)

    def manifest(self) -> DataFrame:
        """Return each shard's location, statistics, and global `start` and `stop` token offsets."""
        return self.spark.read.parquet((self._location / "manifest").path)

    def documents(self, key_range: tuple[int, int] | None = None) -> DataFrame:
        """Read each document's `key`, `start`, `n_tokens` and packed `token_ids` from the shards.

        `key_range` is inclusive at both ends. If given, only the shards that overlap it are opened.
        """

        def read_documents(shard: Shard, shard_start: int) -> dict:
            ids = shard.grammar.tokens(0, shard.bounds[-1]).astype(
                TOKEN_ID_DTYPE, copy=False
            )
            return {
                "key": shard.keys,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "token_ids": to_binary_array(ids, shard.bounds),
            }

        schema = "key long, start long, n_tokens long, token_ids binary"
        if key_range is None:
            return self._read(self.manifest(), read_documents, schema)
        overlaps_range = (col("last_key") >= key_range[0]) & (
            col("first_key") <= key_range[1]
        )
        docs_df = self._read(
            self.manifest().where(overlaps_range), read_documents, schema
        )
        return docs_df.where(col("key").between(*key_range))

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Read the ids in `[start, stop)`, as one row of `start` and `token_ids` per shard.

        Only the rules that overlap the range are expanded.
        """

        def read_token_range(shard: Shard, shard_start: int) -> dict:
            local_start, local_stop = np.clip(
                [start - shard_start, stop - shard_start], 0, shard.bounds[-1]
            )
            ids = shard.grammar.tokens(local_start, local_stop).astype(TOKEN_ID_DTYPE)
            return {"start": [shard_start + local_start], "token_ids": [ids.tobytes()]}

        overlaps_range = greatest("start", lit(start)) < least("stop", lit(stop))
        return self._read(
            self.manifest().where(overlaps_range),
            read_token_range,
            "start long, token_ids binary",
        )

    def _read(
        self,
        manifest_df: DataFrame,
        read_shard: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        prepare_workers(self.spark)
        data_dir = (self._location / "data").absolute()
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = resolve_filesystem(data_dir)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
                    shard = Shard.from_bytes(
                        file.read_at(entry["n_bytes"], entry["byte_offset"])
                    )
                yield pa.record_batch(read_shard(shard, entry["start"])).cast(
                    arrow_schema
                )

        partitioned_df = manifest_df.repartitionByRange(
            shuffle_partitions(self.spark), "start"
        )
        return partitioned_df.sortWithinPartitions("start").mapInArrow(
            read_partition, schema
        )

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.folder)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: TokenizerDefinition,
    eos_token_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = definition.built(library_encoder)
    added_tokens = definition.vocabulary.added
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], TOKEN_SLICE_BYTES):
            texts = TextBatch(batch["text"][row_slice])
            ids, offsets = encoder.encode(
                texts, Pretokens(texts, added_tokens).cuts, texts.bounds
            )
            ids_with_eos = to_binary_array(
                np.insert(ids, offsets[1:], eos_token_id),
                offsets + np.arange(len(offsets)),
            )
            yield pa.record_batch({"key": batch["key"][row_slice], "ids": ids_with_eos})


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], max_shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into the largest batches that `max_shard_tokens` allows."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_bytes(
            combined["ids"], max_shard_tokens * TOKEN_ID_DTYPE.itemsize
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = [combined[last_slice]]
    yield from pending


def _compress_shard(documents: pa.RecordBatch, alphabet_size: int) -> Shard:
    ids, offsets = from_binary_array(documents["ids"], TOKEN_ID_DTYPE)
    return Shard(documents["key"], offsets, compress(ids, alphabet_size))


def _write_file(data_dir: str, shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
    """Write the shards, if any, to a single new file and yield their manifest entries."""
    if (first_shard := next(shards, None)) is None:
        return
    (fs, base_path), file_name, entries = (
        resolve_filesystem(data_dir),
        f"{make_attempt_file_name()}.repair",
        [],
    )
    fs.create_dir(base_path)
    with fs.open_output_stream(f"{base_path}/{file_name}") as file:
        for shard in chain([first_shard], shards):
            content, key_stats = shard.to_bytes(), pc.min_max(shard.keys)
            entry = {
                "file": file_name,
                "byte_offset": file.tell(),
                "n_bytes": len(content),
                "n_documents": len(shard.keys),
                "n_tokens": shard.bounds[-1],
                "n_rules": len(shard.grammar.rules),
                "first_key": key_stats["min"],
                "last_key": key_stats["max"],
            }
            entries.append(entry)
            file.write(content)
    yield pa.RecordBatch.from_pylist(entries)
