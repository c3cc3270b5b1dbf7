"""Tests for the side effects of one-off maintenance jobs, beyond the rows they return."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from termtide.jobs.maintenance import (
    compact,
    plan_garbage_collection,
    repack,
    restore_values,
)
from termtide.jobs.messages import UnreadableObjectError
from termtide.sources.objects import FileStore
from termtide.sources.payloads import PayloadStore
from tests.support import read_files, collect_rows, write_files


@pytest.fixture
def envelopes(spark):
    return spark.createDataFrame(
        [
            (1, "texts", "a", None, "s3://p/only-old"),
            (2, "texts", "a", None, "s3://p/shared"),
            (3, "texts", "a", None, "s3://p/keyless"),
            (4, "texts", "a", b"inline", None),
            (5, "texts", "a", None, None),
            (6, "documents", "a", None, "s3://p/shared"),
            (7, "texts", None, None, "s3://p/keyless"),
        ],
        "seq BIGINT, topic STRING, doc_key STRING, payload BINARY, payload_uri STRING",
    )


@pytest.fixture
def store(tmp_path):
    return FileStore(
        write_files(tmp_path / "old", {"p/shared": b"a long value", "p/keyless": b"x"})
    )


def test_compaction_frees_only_unreferenced_payloads(spark, envelopes, tmp_path):
    compact(envelopes, f"{tmp_path}/once")
    compacted_df = spark.read.parquet(f"{tmp_path}/once").select(*envelopes.columns)
    assert collect_rows(compacted_df) == collect_rows(envelopes.filter("seq IN (4, 6)"))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/once-freed")) == [
        ("s3://p/only-old",)
    ]
    assert collect_rows(
        compact(compacted_df, f"{tmp_path}/twice"), "seq", "superseded"
    ) == [(4, 0), (6, 0)]


def test_repack_writes_payloads_by_topic_and_leaves_source_store_unchanged(
    spark, envelopes, store, tmp_path
):
    files_before = read_files(tmp_path / "old")
    repacked_df = repack(
        envelopes,
        f"{tmp_path}/out",
        store,
        PayloadStore(f"file://{tmp_path}/new", max_bytes=5),
    )

    assert collect_rows(repacked_df, "seq", "topic", "doc_key") == collect_rows(
        envelopes, "seq", "topic", "doc_key"
    )
    assert sorted(
        (key.split("/")[0], value)
        for key, value in read_files(tmp_path / "new").items()
    ) == [
        ("documents", b"a long value"),
        ("texts", b"a long value"),
        ("texts", b"inline"),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out-errors")) == [
        (1, "texts", "a", "s3://p/only-old", "missing")
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out"), "seq") == collect_rows(
        envelopes.filter("seq > 1"), "seq"
    )
    assert read_files(tmp_path / "old") == files_before


def test_strict_restore_fails_on_missing_payload(envelopes, store, tmp_path):
    with pytest.raises(UnreadableObjectError, match="s3://p/only-old"):
        restore_values(envelopes, f"{tmp_path}/out", store, strict=True)
    restored_df = restore_values(
        envelopes.filter("seq > 1"), f"{tmp_path}/out", store, strict=True
    )
    assert restored_df.columns == ["seq", "topic", "doc_key", "value", "status"]


def test_only_orphans_older_than_the_grace_period_are_listed_for_deletion(
    spark, envelopes, tmp_path
):
    blobs_df = spark.createDataFrame(
        [("s3://p/shared", 0), ("old", 39), ("recent", 40)],
        "payload_uri STRING, at INT",
    )
    blobs_df = blobs_df.withColumns(
        {"written_at": F.timestamp_seconds("at"), "n_bytes": F.lit(1)}
    )
    messages_df = envelopes.withColumn("sent_at", F.timestamp_seconds(F.lit(100)))
    orphans_df = plan_garbage_collection(
        messages_df, blobs_df, f"{tmp_path}/list", grace=timedelta(minutes=1)
    )
    assert collect_rows(orphans_df, "payload_uri", "reclaimable") == [
        ("old", True),
        ("recent", False),
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/list")) == [("old",)]
