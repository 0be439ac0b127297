"""Tests for reading and writing WARC files, using synthetic pages and corrupt archives."""

import gzip
import io
import random
from datetime import datetime
from functools import partial
from itertools import accumulate, pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_statement
from tests.support.compare import values
from tidemart.llm.queries import table, warc_round_trip
from tidemart.llm.warc.pages import page_inventory, build_page_records
from tidemart.llm.warc.records import (
    CorruptArchiveError,
    gzip_member,
    serialize_record,
    scan,
)
from tidemart.llm.warc.source import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5)
HEADERS_SCHEMA = "record_type string, target_uri string, content_length long"

# Mimic other tools' output: an older WARC version, folded headers and mixed-case header names.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 4\r\n\r\n"
    b"info\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.com/a\r\n"
    b"Content-Type: application/http\r\ncontent-length: 42\r\n\r\n"
    b"HTTP/1.1 404 Gone\r\nA: b\r\n\r\n\r\nWARC/1.0\r\n\r\n!\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]


def test_reads_plain_and_gzipped_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "_unfinished.warc").write_bytes(b"WARC/1.0\r\n")
    records = read_warc(spark, str(tmp_path))
    assert values(records, "record_type", "headers.note", "http_status", "payload") == [
        *[("request", None, None, b"")] * 3,
        *[("response", None, 404, b"\r\nWARC/1.0\r\n\r\n!")] * 3,
        *[("warcinfo", "one two", None, b"info")] * 3,
    ]
    partition_id = spark_partition_id()
    assert records.select(partition_id).distinct().count() >= 2
    assert (
        read_warc(spark, str(tmp_path), minPartitions=1)
        .select(partition_id)
        .distinct()
        .count()
        == 1
    )


def test_pushdown_and_post_scan_filters_match_spark_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records = read_warc(spark, str(tmp_path / "a.warc"), HEADERS_SCHEMA)
    baseline_df = spark.createDataFrame(records.toArrow())
    for condition in (
        "record_type IN ('request', 'response') AND content_length > 0",
        "target_uri != 'http://example.org/'",
        "NOT target_uri LIKE '%.com%'",
        "NOT target_uri IN ('x', NULL)",
        "target_uri IS NULL",
        "target_uri LIKE 'http://example.c%' OR content_length <= 4",
    ):
        pushdown_df = read_warc(spark, str(tmp_path), HEADERS_SCHEMA, where=condition)
        assert values(pushdown_df) == values(baseline_df.filter(condition)), condition
    union_df = records.filter("target_uri IS NULL").union(
        records.filter("target_uri IS NOT NULL")
    )
    assert values(union_df) == values(records) == values(baseline_df)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    large_record = serialize_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000)
    )
    corrupt_member = bytearray(gzip_member(large_record, 6))
    corrupt_member[60_000] ^= 1
    valid_member = gzip_member(serialize_record({"WARC-Type": "metadata"}, b"fine"), 6)
    (tmp_path / "a.warc.gz").write_bytes(valid_member + corrupt_member + valid_member)

    metadata_df = read_warc(spark, str(tmp_path), where="record_type = 'metadata'")
    assert values(metadata_df, "payload") == [b"fine"] * 2
    assert read_warc(spark, str(tmp_path), HEADERS_SCHEMA).count() == 3
    with pytest.raises(PySparkException, match="a.warc.gz: A gzip member is damaged"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_df = read_warc(spark, str(tmp_path), ignoreCorruptFiles=True)
    assert values(permissive_df, "payload") == [b"fine"]


def resource(block):
    return serialize_record({"WARC-Type": "resource"}, block)


def read_blocks_by_split(archive, split_offsets):
    """Split the archive at the given offsets, scan each split separately and return all blocks."""
    return [
        record.read_block()
        for start, stop in pairwise(sorted({0, *split_offsets, len(archive)}))
        for record in scan(io.BufferedReader(io.BytesIO(archive)), start, stop)
    ]


@pytest.mark.parametrize("pack", [gzip.compress, gzip_member])
@pytest.mark.parametrize("level", [0, 6])
def test_arbitrary_splits_read_each_record_once_with_nested_archives(pack, level):
    rng = random.Random(level)
    nested_members = [
        pack(resource(rng.randbytes(size)), 6) for size in [900] * 90 + [70_000]
    ]
    blocks = [
        b"",
        nested_members[0],
        b"\x1f\x8b\x08" * 9,
        b"".join(nested_members),
        b"text " * 999,
        nested_members[1],
    ]
    members = [pack(resource(block), level) for block in blocks]
    archive = b"".join(members)
    boundaries = list(accumulate(map(len, members[:-1])))
    assert level or nested_members[0] in archive
    for shift in (-1, 0, 1):
        assert (
            read_blocks_by_split(archive, [offset + shift for offset in boundaries])
            == blocks
        )
    for count in (1, 2, 5, 50):
        assert (
            read_blocks_by_split(archive, rng.sample(range(len(archive)), count))
            == blocks
        )


@pytest.mark.parametrize("pack", [bytes, partial(gzip.compress, compresslevel=0)])
def test_first_split_reads_entire_unsplittable_file(pack):
    blocks = [resource(b"nested"), b"last"]
    assert (
        read_blocks_by_split(pack(b"".join(map(resource, blocks))), range(0, 150, 7))
        == blocks
    )


def test_corruption_near_split_boundary_raises():
    valid_member = gzip.compress(resource(b"fine"))
    corrupt_member = valid_member[:-8] + bytes(8)
    with pytest.raises(CorruptArchiveError):
        read_blocks_by_split(
            valid_member + valid_member + corrupt_member + valid_member, [5]
        )


def test_splits_large_file_and_prunes_filtered_files(spark, tmp_path):
    blocks = sorted(random.Random(seed).randbytes(2_000) for seed in range(200))
    (tmp_path / "large.warc.gz").write_bytes(
        b"".join(gzip.compress(resource(b)) for b in blocks)
    )
    (tmp_path / "broken.warc").write_bytes(b"no archive")
    options = {"where": "file LIKE '%/large.warc.gz'", "maxPartitionBytes": 110_000}
    for split_files, expected_partitions in ((True, 4), (False, 1)):
        records = read_warc(spark, str(tmp_path), splitFiles=split_files, **options)
        rows = values(
            records.withColumn("task", spark_partition_id()), "payload", "task"
        )
        assert [payload for payload, _ in rows] == blocks
        assert len({partition_id for _, partition_id in rows}) == expected_partitions


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_edge_case_and_duplicate_pages_round_trip(
    spark, tmp_path, compression, as_if_large
):
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", *["<p>same</p>"] * 300]
    urls = [None, "http://example.com/é\r\nWARC-Type: forged"]
    pages = spark.createDataFrame(
        [(9 - n, urls[n % 2], b) for n, b in enumerate(bodies)], PAGES_SCHEMA
    )
    records = build_page_records(
        pages.selectExpr("*", "1 AS payload", "2 AS original"), CAPTURED_AT
    )
    write_warc(records, str(tmp_path), compression=compression, maxFileBytes=20_000)
    assert_matches_statement(
        page_inventory(spark, str(tmp_path)), "page_inventory", pages=pages
    )

    decompress = gzip.decompress if compression == "gzip" else bytes
    content = b"".join(decompress(file.read_bytes()) for file in tmp_path.iterdir())
    assert content.count(b"<p>same</p>") == 1
    assert content.count(b"\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n") == len(bodies)


def test_deduplication_handles_small_payloads_null_keys_and_duplicate_rows(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (None, "u", "abc")]
    rows += [(3, "u", "abc"), (4, "u", "abc")] * 2
    records = build_page_records(
        spark.createDataFrame(rows, PAGES_SCHEMA), CAPTURED_AT, min_revisit_bytes=3
    )
    assert records.count() == len(rows)
    assert values(records.filter("record_type = 'revisit'"), "page_id") == [4, 4]


def test_empty_input_and_failed_write_leave_no_records(spark, tmp_path):
    write_warc(
        build_page_records(spark.createDataFrame([], PAGES_SCHEMA), CAPTURED_AT),
        str(tmp_path / "new"),
    )
    record_id_expr = "string(nullif(id, 19)) AS record_id"
    invalid_df = spark.range(20).selectExpr(
        "'x' AS record_type", record_id_expr, "'d' AS date"
    )
    with pytest.raises(PySparkException, match="needs record_id"):
        write_warc(invalid_df, str(tmp_path / "new"))
    assert page_inventory(spark, str(tmp_path / "new")).isEmpty()


def test_sample_pages_round_trip(spark, sample_dir):
    pages = table(spark, sample_dir, "pages")
    assert_matches_statement(
        warc_round_trip(spark, sample_dir), "page_inventory", pages=pages
    )
