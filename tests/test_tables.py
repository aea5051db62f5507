"""Table writes are atomic, and scratch data is stored in the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, lit

from channelmill.sources import scratch
from channelmill.sources.tables import ParquetTable
from channelmill.streaming.summaries import UpsertTable
from tests.support import (
    Stop,
    collect_sorted_rows,
    settings,
    stopping_before_publishing,
)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), "id bigint, note string")


def test_reading_missing_table_raises_unless_missing_ok(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(missing_ok=True).dtypes == [("id", "bigint"), ("note", "string")]


def test_append_adds_rows_and_replace_overwrites(spark, table):
    table.create()
    table.append(spark.range(2))
    table.append_new(spark.range(3).withColumn("note", lit("new")), ["id"])
    table.create()
    snapshot_df = table.read()
    table.replace(snapshot_df.where("id > 0"))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "new")]
    assert snapshot_df.count() == 3


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(1))
    failing_df = spark.range(0, 80, 1, 8).selectExpr(
        "id", "string(assert_true(id < 79)) AS note"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    with stopping_before_publishing("table"), pytest.raises(Stop):
        write(table, spark.range(5))
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0, None), (1, None)]


def test_consolidate_preserves_rows_and_retains_obsolete_folders(spark, table):
    for start in range(3):
        table.append(spark.range(start, start + 1))
    rows_before = collect_sorted_rows(table.read())
    folders_before = table.folders()
    table.consolidate()
    assert (
        collect_sorted_rows(table.read()) == rows_before and len(table.folders()) == 1
    )
    assert table.obsolete_folders() == folders_before


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "batch bigint, id bigint", ["batch"])
    table.create()
    for start in (0, 4):
        table.append(
            spark.range(start, start + 4).withColumn("batch", floor(col("id") / 3))
        )
    for pruned_file in tmp_path.glob("*/batch=[02]/*.parquet"):
        # Corrupt the file so that the test fails if its partition is scanned.
        pruned_file.write_text("not Parquet")
    assert collect_sorted_rows(table.read().where("batch = 1")) == [
        (1, 3),
        (1, 4),
        (1, 5),
    ]


def test_plain_parquet_is_read_only(spark, messy):
    videos = messy.table("videos")
    with pytest.raises(ValueError, match="read-only"):
        videos.append(videos.read())


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.upsert(spark.range(2).withColumn("note", lit("old")), 0)
    table.upsert(spark.range(1, 3).withColumn("note", lit("new")), 1)
    table.compact()
    table.upsert(spark.range(1, 3).withColumn("note", lit("new")), 1)
    assert collect_sorted_rows(table.read()) == [(0, "old"), (1, "new"), (2, "new")]


def test_materialize_writes_to_shared_folder(spark):
    written_files = scratch.materialize(spark.range(3), "test").inputFiles()
    shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
    assert written_files and all(
        f"{Path(shared_folder)}/" in file for file in written_files
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.test.shared.folder")
    with pytest.raises(ValueError, match="all executors"):
        scratch.get_shared_folder(spark)
    with settings(spark, {"spark.test.shared.folder": "hdfs:///shared/"}):
        assert scratch.get_shared_folder(spark) == "hdfs:///shared"
