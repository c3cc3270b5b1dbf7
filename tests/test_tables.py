"""Tests for output tables and scratch space."""

import shutil
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termtide.operators.ranking import sum_per_key
from termtide.sources import scratch
from termtide.sources.folders import Folder, OwnFolder
from termtide.sources.scratch import SHARED_FOLDER, ScratchFolder
from termtide.sources.tables import (
    LogTable,
    MergedTable,
    PublishedTable,
    SnapshotTable,
    write_table,
)
from tests.support import collect_rows


def test_log_table_writes_are_idempotent_and_readable_as_parquet(spark, tmp_path):
    table = LogTable(spark, f"{tmp_path}/a b,c", "id BIGINT")
    assert collect_rows(table.read()) == []
    table.write(spark.range(2), "z")
    table.write(spark.range(5, 9), "z")
    table.write(None, "empty")
    table.write(spark.range(2, 3), "a")

    assert table.deliveries() == ["z", "empty", "a"]
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(table.path), "id")
        == [(0,), (1,), (2,)]
    )
    assert (
        collect_rows(table.read(before="a"))
        == collect_rows(table.read_delivery("z"))
        == [(0,), (1,)]
    )


def test_failed_write_leaves_no_partial_output_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    table.write(spark.range(1), "old")
    with pytest.raises(PySparkException, match="lost"):
        table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            "new",
        )
    assert collect_rows(table.read()) == [(0,)]
    assert len(list(tmp_path.iterdir())) == 1

    table.write(spark.range(7, 8), "new")
    assert collect_rows(table.read()) == [(7,)]


def test_merged_table_compaction_preserves_rows(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), "id BIGINT, n BIGINT", partial(sum_per_key, keys=["id"])
    )
    table.fold = 2
    for i in range(1, 10):
        table.write(
            spark.range(0, i, numPartitions=1).withColumn("n", F.lit(1).cast("long")),
            f"d{i}",
        )
        assert len(table.folders()) == i.bit_count()
        assert collect_rows(table.read()) == [(key, i - key) for key in range(i)]

    assert collect_rows(table.read(before="d8", keys=spark.range(2))) == [
        (0, 7),
        (1, 6),
    ]
    assert [path[-2:] for path in table.superseded_folders()] == [
        f"d{i}" for i in range(1, 8)
    ]


def test_merged_table_works_after_superseded_directories_are_removed(
    spark, tmp_path, monkeypatch
):
    def open_counter_table(name):
        return MergedTable(
            spark, f"{tmp_path}/{name}", "id BIGINT", partial(sum_per_key, keys=[])
        )

    monkeypatch.setattr(MergedTable, "fold", 2)
    full_table = open_counter_table("whole")
    for i in range(1, 6):
        full_table.write(spark.range(1, 2), f"d{i}")
    superseded_dirs = [Path(path).name for path in full_table.superseded_folders()]
    shutil.copytree(
        full_table.path,
        tmp_path / "trimmed",
        ignore=shutil.ignore_patterns(*superseded_dirs),
    )
    shutil.copytree(
        full_table.path, tmp_path / "broken", ignore=shutil.ignore_patterns("*-d4")
    )

    open_counter_table("trimmed").write(spark.range(1, 2), "d6")
    assert open_counter_table("trimmed").deliveries() == ["d4", "d5", "d6"]
    assert collect_rows(open_counter_table("trimmed").read()) == [(6,)]
    with pytest.raises(FileNotFoundError, match="number 4"):
        open_counter_table("broken").read()


def test_key_lookup_scans_small_fraction_of_large_table(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(MergedTable, "buckets", 4096)
    monkeypatch.setattr(MergedTable, "row_group_bytes", 4096)
    table = MergedTable(spark, str(tmp_path), "id BIGINT", key=["id"])
    table.write(spark.range(200_000), "all")

    matched_df = table.read(keys=spark.range(10))
    assert sorted(matched_df.collect()) == list(zip(range(10)))
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 10 <= scan.metrics().apply("numOutputRows").value() < 20_000


def test_directory_listing_is_cached_until_another_writer_commits(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id BIGINT")
    table.write(None, "first")
    with mock.patch.object(Folder, "names", side_effect=AssertionError("listed")):
        for i in range(20):
            table.write(None, f"d{i}")
    LogTable(spark, str(tmp_path), "id BIGINT").write(spark.range(1), "foreign")
    assert table.deliveries() == ["first", *(f"d{i}" for i in range(20)), "foreign"]


@pytest.mark.parametrize(
    "stop", [ConnectionError, KeyboardInterrupt], ids=["fails", "is killed"]
)
def test_published_table_stays_readable_after_interrupted_publish(
    spark, tmp_path, stop
):
    table = PublishedTable(spark, f"{tmp_path}/table", "id BIGINT")
    table.publish(spark.range(2), "old")
    with mock.patch.object(OwnFolder, "move_to", side_effect=stop), pytest.raises(stop):
        table.publish(spark.range(7, 8), "new")
    assert collect_rows(table.read()) == [(0,), (1,)]
    table.publish(spark.range(7, 8), "new")
    assert collect_rows(spark.read.parquet(table.path)) == [(7,)]


def test_publish_does_not_replace_unmanaged_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(FileExistsError):
        PublishedTable(spark, str(tmp_path), "id BIGINT").publish(
            spark.range(1), "first"
        )


def test_write_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="delivery name"):
        LogTable(spark, str(tmp_path), "id BIGINT").write(spark.range(1), "../up")


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(PySparkException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_scratch_folder_uses_shared_directory_and_cleans_up_only_its_own_files(spark):
    other_df = ScratchFolder(spark).materialize(spark.range(3))
    with ScratchFolder(spark) as scratch_folder:
        scratch_folder.materialize(spark.range(1))
        scratch_path = Path(scratch_folder.path("").removeprefix("file:"))
        assert scratch_path.is_dir()

    shared_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.parent == Path(shared_dir.removeprefix("file:"))
    assert not scratch_path.exists()
    assert other_df.count() == 3


def test_scratch_folder_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER", "spark.termtide.unset")
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="every executor"):
        ScratchFolder(spark)
