from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import values
from tests.support.outage import SimulatedFailure, outage_at_publishing
from tests.support.rows import NOW, make_change, customer, lsn, product
from tidemart.model.batch import Batch
from tidemart.model.feeds import CUSTOMER_FEED, PRODUCT_FEED
from tidemart.plans.bronze import compact_bronze, ingest, set_watermarks
from tidemart.plans.change_sources import FrameSource
from tidemart.plans.setup import seed_watermarks

FIRST = date(2024, 11, 30)
SECOND = date(2024, 12, 1)


@pytest.fixture
def inputs(given):
    products = [
        make_change(2, 1, product(1), FIRST),
        make_change(2, 5, product(2), SECOND),
    ]
    return given(product_cdc=products, customer_cdc=[make_change(2, 3, customer(1))])


def get_watermarks(warehouse):
    return dict(values(warehouse["control_watermarks"], "table_name", "last_lsn"))


def get_bronze_keys(warehouse, feed):
    return values(warehouse.bronze(feed).read_all(), feed.key)


def test_read_days_prunes_partitions_and_fails_on_corrupt_file(inputs, warehouse):
    bronze = warehouse.bronze(PRODUCT_FEED)
    bronze.land_by_day(inputs[PRODUCT_FEED.name])
    # Simulate a corrupt file.
    Path(bronze.folder.path, "2024/12/01/broken.parquet").write_text("not Parquet")

    first_day_df = bronze.read_days([FIRST, date(2024, 1, 1)])
    ((ingest_date, source_file),) = values(first_day_df, "ingest_date", "source_file")
    assert ingest_date == FIRST
    assert Path(source_file).parent.match("2024/11/30")
    assert "ingest_date" not in pq.read_schema(source_file.removeprefix("file:")).names
    assert bronze.read_days([date(2024, 1, 1)]).isEmpty()
    with pytest.raises(Exception, match="broken.parquet"):
        bronze.read_days([SECOND]).collect()


def test_failed_feed_blocks_only_its_own_watermark(inputs, warehouse):
    seed_watermarks(warehouse, NOW)
    source = FrameSource(inputs.changes())
    failing_df = inputs[CUSTOMER_FEED.name].withColumn(
        "store_id", raise_error("outage").cast("long")
    )
    failing_source = FrameSource(source.changes | {CUSTOMER_FEED: failing_df})
    with pytest.raises(Exception, match="outage"):
        ingest(warehouse, failing_source, Batch(1, NOW), lsn(3))
    assert get_watermarks(warehouse)[PRODUCT_FEED.name] == lsn(3)
    assert get_watermarks(warehouse)[CUSTOMER_FEED.name] is None
    assert get_bronze_keys(warehouse, CUSTOMER_FEED) == []

    ingest(warehouse, source, Batch(1, NOW), lsn(5))
    assert (
        get_bronze_keys(warehouse, PRODUCT_FEED),
        get_bronze_keys(warehouse, CUSTOMER_FEED),
    ) == ([1], [1])
    ingest(warehouse, source, Batch(2, NOW), lsn(5))
    assert (
        get_bronze_keys(warehouse, PRODUCT_FEED),
        get_bronze_keys(warehouse, CUSTOMER_FEED),
    ) == ([1, 2], [1])


def test_landing_a_batch_is_idempotent(inputs, warehouse):
    for _ in range(2):
        warehouse.bronze(PRODUCT_FEED).land(inputs[PRODUCT_FEED.name], Batch(1, NOW))
    assert get_bronze_keys(warehouse, PRODUCT_FEED) == [1, 2]


def test_ingests_only_tables_with_a_watermark(inputs, warehouse):
    with pytest.raises(ValueError, match="no watermarks"):
        ingest(warehouse, FrameSource(inputs.changes()), Batch(1, NOW), lsn(5))
    for _ in range(2):
        set_watermarks(warehouse, [PRODUCT_FEED], lsn(1), NOW)
    ingest(warehouse, FrameSource(inputs.changes()), Batch(1, NOW), lsn(5))
    assert get_watermarks(warehouse) == {PRODUCT_FEED.name: lsn(5)}
    assert (
        get_bronze_keys(warehouse, PRODUCT_FEED),
        get_bronze_keys(warehouse, CUSTOMER_FEED),
    ) == ([2], [])


def test_compaction_deduplicates_changes(inputs, warehouse):
    changes_df = inputs[PRODUCT_FEED.name]
    bronze = warehouse.bronze(PRODUCT_FEED)
    bronze.land_by_day(changes_df)
    bronze.land_by_day(changes_df.withColumn("ingest_date", lit(SECOND)))
    with pytest.raises(SimulatedFailure), outage_at_publishing(bronze.compacted.name):
        compact_bronze(warehouse, PRODUCT_FEED)
    assert get_bronze_keys(warehouse, PRODUCT_FEED) == [1, 1, 2, 2]
    for _ in range(2):
        compact_bronze(warehouse, PRODUCT_FEED)
        assert values(bronze.read_all(), "product_id", "ingest_date") == [
            (1, FIRST),
            (2, SECOND),
        ]
        assert values(bronze.compacted.read(), "copies") == [2, 2]
    assert values(bronze.read_days([SECOND]), "product_id") == [2]

    bronze.land_by_day(changes_df.filter("product_id = 1"))
    bronze.land(changes_df, Batch(1, NOW))
    assert get_bronze_keys(warehouse, PRODUCT_FEED) == [1, 1, 1, 2, 2]
    compact_bronze(warehouse, PRODUCT_FEED)
    assert get_bronze_keys(warehouse, PRODUCT_FEED) == [1, 2]
    assert values(bronze.compacted.read(), "product_id", "copies") == [(1, 4), (2, 3)]
