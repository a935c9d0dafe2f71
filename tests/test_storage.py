from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Binarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from retail_marts.models.registry import load_model, save_model
from retail_marts.session import run_concurrently, default_settings
from retail_marts.sources.sinks import publish
from retail_marts.sources.snapshots import SnapshotTable
from retail_marts.sources.storage import (
    Folder,
    discarding_scratch,
    scratch_table,
    get_shared_folder,
    working_folder,
)
from tests.support import SimulatedCrash, assert_rows_equal, make_df, rows, stop


@pytest.fixture
def stock(spark):
    return lambda *values: make_df(spark, "shelf, units int", values)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, stock, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.replace(stock(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("units", col("units") + 1))

    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])
    assert rows(spark.read.parquet(*table.unused_folders())) == [("a", 1)]


def test_update_rewrites_only_affected_partitions(spark, stock, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), col("shelf"))
    table.update(stock(("a", 1), ("b", 2)), DataFrame.union)
    before = table.latest().folders
    table.update(stock(("b", 3), ("c", 4)), DataFrame.union)
    after = table.latest().folders

    assert after["a"] == before["a"] and after["b"] != before["b"]
    assert table.unused_folders() == [f"{tmp_path}/{before['b']}"]
    reader = SnapshotTable(spark, str(tmp_path))
    assert_rows_equal(reader.read(), [("a", 1), ("b", 2), ("b", 3), ("c", 4)])


def test_update_skips_replayed_batch_and_rejects_older_batch(spark, stock, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.update(stock(("a", batch_id)), DataFrame.union, batch_id)

    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="progress"):
        table.update(stock(("a", 0)), DataFrame.union, 0)


def test_replayed_append_returns_originally_committed_rows(spark, stock, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(stock(("a", 1)), 0)
    table.append(stock(("b", 2)), 1)

    assert rows(table.append(stock(), 1)) == [("b", 2)]
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("partitioned", [False, True])
def test_compaction_merges_folders_and_keeps_last_batch_replayable(
    spark, stock, tmp_path, monkeypatch, partitioned
):
    monkeypatch.setattr("retail_marts.sources.snapshots.FOLDERS_PER_MERGE", 2)
    table = SnapshotTable(spark, str(tmp_path), col("shelf") if partitioned else None)
    appended_rows = [("ab"[batch_id % 3 == 0], batch_id) for batch_id in range(11)]
    for batch_id, row in enumerate(appended_rows):
        table.append(stock(row), batch_id)
        table.compact()

    assert len(table.latest().folders) <= 6
    assert rows(table.append(stock(), 10)) == [appended_rows[10]]
    assert_rows_equal(table.read(), appended_rows)


def test_table_keeps_original_bucket_count(spark, stock, tmp_path):
    shelves = [(shelf, 1) for shelf in "abcdefgh"]
    SnapshotTable.bucketed(spark, str(tmp_path), col("shelf"), 3).replace(
        stock(*shelves)
    )
    table = SnapshotTable.bucketed(spark, str(tmp_path), col("shelf"), 64)
    table.update(
        stock(*shelves),
        lambda target_df, updates_df: target_df.union(updates_df).distinct(),
    )

    assert_rows_equal(table.read(), shelves)


def test_second_commit_fails_on_write_conflict(spark, stock, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(stock(("a", 1)))

    def merge_with_concurrent_write(target_df, updates_df):
        table.replace(stock(("rival", 1)))
        return target_df.union(updates_df)

    with pytest.raises(FileExistsError):
        table.update(stock(("b", 2)), merge_with_concurrent_write)
    assert rows(table.read()) == [("rival", 1)]


@pytest.mark.parametrize("target", ["raw", "raw/products.csv"])
def test_publish_refuses_to_overwrite_unrelated_files(stock, tmp_path, target):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/products.csv").write_text("StockCode")

    with pytest.raises(FileExistsError):
        publish(stock(("a", 1)), str(tmp_path / target))
    assert (tmp_path / "raw/products.csv").read_text() == "StockCode"


def test_load_model_returns_latest_version(spark, zones):
    with pytest.raises(FileNotFoundError):
        load_model(zones, "cutter")
    for threshold in (1.0, 2.0):
        save_model(PipelineModel([Binarizer(threshold=threshold)]), zones, "cutter")

    assert load_model(zones, "cutter").stages[0].getThreshold() == 2.0


def test_scratch_cleanup_removes_only_folders_created_in_context(spark, stock):
    shared_folder = Folder(spark, get_shared_folder(spark))
    existing_df = scratch_table(stock(("a", 1)))
    before = set(shared_folder.names())

    with pytest.raises(SimulatedCrash), discarding_scratch(spark), working_folder(
        spark
    ) as folder:
        scratch_table(existing_df)
        assert Path(folder).is_dir() and len(shared_folder.names()) == len(before) + 2
        stop()

    assert set(shared_folder.names()) == before
    assert rows(existing_df) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "marts.example": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("marts.example") == "1"
    assert spark.conf.get("marts.example", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
