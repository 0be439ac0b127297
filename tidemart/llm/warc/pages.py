"""Archive web pages as WARC records with deduplicated payloads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    expr,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tidemart.llm.warc.source import read_warc
from tidemart.operators.joins import join_lookup
from tidemart.sources.scratch import materialize

# Values defined by the WARC standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build one record per page for `write_warc`, storing the integer `key` in a custom header.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest key
    becomes a response record, and the others become revisits that refer to it and have no payload.

    Null HTML becomes an empty payload and a null URL becomes `about:blank`. A page with a null key
    is always a response. Duplicate rows produce duplicate records, and extra columns are ignored.
    Payloads are never truncated, and empty input produces empty output.
    """
    payload = coalesce(col(html).cast("string"), lit("")).cast("binary")
    df = pages.select(
        col(key).cast("long").alias("page_id"),
        coalesce(col(url).cast("string"), lit("about:blank")).alias("target_uri"),
        payload.alias("payload"),
    )
    duplicates = _find_duplicate_payloads(
        df.filter(length("payload") >= min_revisit_bytes)
    )
    # Include the digest in the join key to distinguish different pages that share a page id.
    hashed = df.withColumn("sha1", F.sha1("payload"))
    keyed = hashed.withColumn("page", struct("page_id", "sha1"))
    is_revisit = isnotnull("original")
    http_headers = create_map(
        lit("Content-Type"),
        lit("text/html; charset=utf-8"),
        lit("Content-Length"),
        length("payload").cast("string"),
    )
    page_key = coalesce(col("page_id").cast("string"), "target_uri")
    return join_lookup(keyed, duplicates, "page", "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_key).alias("record_id"),
        lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        "target_uri",
        "page_id",
        concat(lit("sha1:"), base32(col("sha1"))).alias("payload_digest"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("profile"),
        lit(HTTP_RESPONSE).alias("content_type"),
        lit(200).alias("http_status"),
        http_headers.alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def page_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per record stored in archives written from `build_page_records`.

    `payload_bytes` and the base32 SHA-1 `payload_digest` are computed from the stored payload. For
    a revisit, they come from the page it `refers_to`, and are null if that page is missing.
    """

    def read_records(record_type: str, columns: str) -> DataFrame:
        schema = f"record_type string, page_id long, {columns}"
        return read_warc(
            spark, archive_dir, schema, where=col("record_type") == record_type
        )

    payloads = read_records("response", "record_id string, payload binary")
    hashed = payloads.withColumn("sha1", F.sha1("payload"))
    responses = materialize(
        hashed.select(
            "record_id",
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            base32(col("sha1")).alias("payload_digest"),
            "record_type",
        )
    )
    revisits = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_lookup(materialize(revisits), originals, "record_id", "left")
    records = responses.unionByName(resolved, allowMissingColumns=True)
    return records.drop("record_id")


def base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base32, 40 bits at a time."""
    groups = (
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)
    )
    return translate(concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def _find_duplicate_payloads(df: DataFrame) -> DataFrame:
    """Map each duplicate `page` to its `original`, the smallest page id with the same payload.

    Originals are excluded. Payloads are compared by SHA-256 because SHA-1 collisions can be forged.
    """
    page = struct("page_id", F.sha1("payload").alias("sha1")).alias("page")
    digests = materialize(df.select(page, unhex(sha2("payload", 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        expr("min(page.page_id) AS original"), expr("max(page.page_id) AS last")
    )
    duplicate_groups = materialize(groups.filter("original < last").drop("last"))
    duplicates = join_lookup(digests, duplicate_groups, "digest").filter(
        "page.page_id != original"
    )
    return materialize(
        duplicates.groupBy("page").agg(F.min("original").alias("original"))
    )


def _record_id(page_key: Column) -> Column:
    """Derive a deterministic UUID from the page key and payload, stable across task retries."""
    digest = md5(concat_ws(" ", page_key, "sha1"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
