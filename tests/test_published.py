from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import values
from tidemart.model.schemas import ID, columns
from tidemart.plans.maintenance import expire_editions, find_unreferenced_folders
from tidemart.plans.upsert import (
    MAX_SORTED_RUNS,
    AppendedTable,
    KeyedTable,
    make_sum_combiner,
)
from tidemart.sources.location import Location
from tidemart.sources.scratch import create_scratch_folder


@pytest.fixture
def table(warehouse):
    return warehouse.table("test_some numbers", columns(id=ID))


def test_readers_do_not_see_uncommitted_or_failed_writes(spark, table):
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    table.write(spark.range(5))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    with pytest.raises(TypeError, match="declared bigint, not string"):
        table.replace(spark.sql("SELECT 'one' AS id"))
    assert values(table.read(), "id") == [0, 1]


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert values(table.read(), "id") == [10, 11]
    assert values(snapshot_df, "id") == [0, 1]


def test_retried_append_replaces_previous_attempt(spark, table):
    for batch_id, id_range in ((1, (0, 1)), (2, (10, 13)), (2, (20, 21))):
        table.append(table.before(batch_id), spark.range(*id_range), batch_id)
    assert values(table.read(), "id") == [0, 20]


def test_latest_edition_is_resolved_and_inherits_metadata(table):
    table.publish([], first="kept")
    for number in range(2, 19):
        table.publish([], number, last=number)
        assert table.latest().number == number
    assert table.latest().notes == {"first": "kept", "last": 18}


def test_unreferenced_folders_exclude_retained_editions_and_companions(
    spark, warehouse, table
):
    table.replace(spark.range(1))
    warehouse.table("test_owner", table.schema).take_companion(table)
    table.replace(spark.range(2))
    table.publish(
        table.write(spark.range(3).selectExpr("id", "id AS part"), ["part"]).folders[:1]
    )
    table.replace(spark.range(4))
    unreferenced = find_unreferenced_folders(warehouse, keep_editions=2)
    assert sorted(values(spark.read.parquet(path), "id") for path in unreferenced) == [
        [0, 1],
        [1],
        [2],
    ]


def test_expiry_deletes_only_unreferenced_folders_written_by_this_process(
    spark, warehouse, table
):
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    other_process_dir = Path(table.folder.path, "data/of-another-process")
    other_process_dir.mkdir()
    for _ in range(2):
        assert expire_editions(warehouse, keep_editions=1) == [str(other_process_dir)]
    assert other_process_dir.exists() and len(table.written_folders()) == 2
    assert values(table.read(), "id") == [0, 1]


def test_scattered_keys_are_appended_without_rewriting_table(spark, warehouse):
    totals = warehouse.table("test_totals", columns(id=ID, total=ID))
    appended_table = AppendedTable(totals, "id", make_sum_combiner(["id"], "total"))
    appended_table.append(
        totals.latest(), spark.range(10_000).withColumn("total", lit(1)), 0
    )
    (base_folder,), deltas_df = totals.latest().folders, totals.read().filter(
        "id % 2500 = 0"
    )
    for batch_id in range(1, MAX_SORTED_RUNS + 1):
        appended_table.append(totals.latest(), deltas_df, batch_id)
    result = appended_table.upsert(totals.latest(), deltas_df, MAX_SORTED_RUNS + 1)
    assert values(result.before, "total") == [MAX_SORTED_RUNS + 1] * 4
    assert values(appended_table.read().filter("total > 1")) == values(result.after)
    assert result.edition.folders[0] == base_folder
    assert list(result.edition.notes["runs"].values()) == [10_000, 4, 4]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "note"
    file.write_text("första")
    with pytest.raises(FileExistsError):
        file.write_text("second")
    assert file.read_text() == "första"


def test_upsert_rewrites_only_affected_buckets_and_drops_empty_groups(spark, warehouse):
    totals = warehouse.table("test_totals", columns(id=ID, total=ID))
    keyed_table = KeyedTable(
        totals,
        ["id"],
        "id DIV 2",
        make_sum_combiner(["id"], "total"),
        keep="total != 0",
    )
    base_edition = keyed_table.upsert(
        totals.latest(), spark.range(6).withColumn("total", lit(1)), 1
    ).edition
    deltas_df = spark.sql("VALUES (0, 5), (4, -1), (5, -1), (9, 2) AS t(id, total)")
    for _ in range(2):
        result = keyed_table.upsert(base_edition, deltas_df, 2)
        assert values(totals.read()) == [(0, 6), (1, 1), (2, 1), (3, 1), (9, 2)]
    assert values(result.before) == [(0, 1), (4, 1), (5, 1)]
    assert values(result.after) == [(0, 6), (9, 2)]
    unchanged_folders = set(base_edition.folders) & set(result.edition.folders)
    assert [Path(folder).name for folder in unchanged_folders] == ["bucket=1"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    path = create_scratch_folder(spark, "test").path
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)
    assert path != create_scratch_folder(spark, "test").path
