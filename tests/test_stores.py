"""Tests for listing, fetching and offloading objects."""

import dataclasses
import gzip
import threading
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.discover import discover, discover_from_inventory, find_objects
from termtide.sources import file_tasks
from termtide.sources.dataset import read_table
from termtide.sources.file_tasks import S3Options
from termtide.sources.objects import FileStore, MirrorStore, TableStore, absolute
from termtide.sources.payloads import PayloadStore, resolve_envelopes
from tests.odd_rows import EDGE_CASE_OBJECT_KEYS
from tests.support import read_files, normalize_rows, collect_rows, write_files

FILE_TREE = {
    "bucket/docs/a.txt": b"a",
    "bucket/docs/deep/b c.txt": b"b",
    "bucket/docs/empty.txt": b"",
    "bucket/docs/_notes.txt": b"n",
    "bucket/docs/a.txt.bak": b"old",
    "bucket/docs/A.TXT": b"A",
    "bucket/docs-old/a.txt": b"older",
    "bucket/other/a.txt": b"o",
}
TEXT_FILES = ["docs/_notes.txt", "docs/a.txt", "docs/deep/b c.txt", "docs/empty.txt"]


@pytest.fixture
def store(tmp_path):
    return FileStore(write_files(tmp_path / "store", FILE_TREE))


def make_uris_df(spark, uris):
    return spark.createDataFrame(
        [(seq, "key", uri) for seq, uri in enumerate(uris)], schemas.URIS
    )


def test_discovery_finds_matching_keys_recursively(spark, store, tmp_path):
    manifest = discover(
        spark, store, "s3://bucket/docs/", f"{tmp_path}/uris", r"\.txt$"
    )
    uris = [f"s3://bucket/{key}" for key in TEXT_FILES]
    assert collect_rows(manifest.read()) == [
        (seq, uri, uri) for seq, uri in enumerate(uris, start=1)
    ]


@pytest.mark.parametrize(
    ("path", "key_filter", "count"),
    [
        ("s3://bucket", "", 8),
        ("s3://bucket/docs", "", 7),
        ("s3://bucket/docs/a.txt", "", 2),
        ("s3://bucket/docs/a.txt/", "", 0),
        ("s3://bucket/", "bucket|s3", 0),
        ("s3://bucket/", "^other", 1),
        ("s3://buck", "", 0),
        ("s3://bucket/../", "", 0),
    ],
)
def test_path_is_literal_prefix_and_filter_applies_only_to_key(
    spark, store, path, key_filter, count
):
    assert find_objects(spark, store, path, key_filter).count() == count


def test_file_store_lists_and_fetches_local_file_uris(spark, store, tmp_path):
    base_uri = f"file://{tmp_path}/store/bucket/"
    objects_df = find_objects(
        spark, FileStore(), f"{base_uri}docs/", r"\.txt$"
    ).withColumn("seq", F.lit(0))
    fetched_df = FileStore(mounted=[base_uri]).fetch(objects_df, "uri")
    contents = [(base_uri + key, FILE_TREE[f"bucket/{key}"]) for key in TEXT_FILES]
    assert collect_rows(fetched_df, "uri", "content", "size_bytes") == [
        (uri, data, len(data)) for uri, data in contents
    ]


@pytest.mark.parametrize(
    ("path", "key_filter"),
    [("bucket/docs", ""), ("s3:///docs", ""), ("s3://bucket/", "(")],
)
def test_discovery_rejects_malformed_path_or_filter(
    spark, store, tmp_path, path, key_filter
):
    with pytest.raises(ValueError, match="not a"):
        discover(spark, store, path, f"{tmp_path}/uris", key_filter)
    assert not (tmp_path / "uris").exists()


def test_discovery_is_incremental_unless_resend_is_set(spark, store, tmp_path):
    def run_discovery(**options):
        return collect_rows(
            discover(
                spark, store, "s3://bucket/other/", f"{tmp_path}/uris", **options
            ).read(),
            "seq",
            "uri",
        )

    old_uri = "s3://bucket/other/a.txt"
    new_uri = "s3://bucket/other/0.txt"
    assert run_discovery() == run_discovery() == [(1, old_uri)]
    write_files(tmp_path / "store", {"bucket/other/0.txt": b""})
    assert run_discovery() == [(1, old_uri), (2, new_uri)]
    assert run_discovery(resend=True) == [
        (1, old_uri),
        (2, new_uri),
        (3, new_uri),
        (4, old_uri),
    ]


def test_lists_wide_and_deep_tree_without_duplicates(spark, tmp_path):
    paths = [f"b/{i % 7}/{i % 50}/{i}" for i in range(400)] + ["b/" + "d/" * 40 + "end"]
    store = FileStore(write_files(tmp_path, dict.fromkeys(paths, b"")))
    assert collect_rows(store.list(spark, "s3://b/"), "uri") == sorted(
        (f"s3://{path}",) for path in paths
    )


def test_lists_large_flat_directory_across_tasks_without_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileStore, "files_per_task", 100)
    contents = {f"b/{i}": b"x" * (i % 7) for i in range(3000)}
    listing_df = FileStore(write_files(tmp_path, contents)).list(spark, "s3://b/")
    assert collect_rows(listing_df, "uri", "size_bytes") == sorted(
        (f"s3://{path}", len(data)) for path, data in contents.items()
    )
    # Each task writes the entries it stats to its own file, so rows per file equal rows per task.
    task_counts_df = (
        spark.read.parquet(*listing_df.inputFiles())
        .dropna()
        .groupBy(F.input_file_name())
        .count()
    )
    assert max(count for _, count in task_counts_df.collect()) < 500


def test_fetch_rejects_files_outside_mounted_directories(spark, tmp_path):
    write_files(tmp_path, {"open/a": b"a", "open-not/b": b"b"})
    uris = [
        f"file://{tmp_path}/{path}"
        for path in ("open/a", "open-not/b", "open/../open-not/b")
    ]
    uris_df = make_uris_df(spark, [*uris, f"{tmp_path}/open/a", "ftp://host/a"])
    for store, first_reason in (
        (FileStore(mounted=[f"{tmp_path}/open"]), None),
        (FileStore(), "missing"),
    ):
        reasons = [
            reason
            for _, reason in collect_rows(store.fetch(uris_df, "uri"), "seq", "reason")
        ]
        assert reasons == [first_reason, "missing", "missing", "malformed", "malformed"]


def test_remote_path_never_resolves_to_local_path(spark):
    assert absolute("/shared/x/") == "file:/shared/x"
    assert absolute("hdfs://cluster/x") == "hdfs://cluster/x"
    for path in ("viewfs://cluster/x", "wasbs://container@account/x"):
        with pytest.raises(ValueError, match="cannot reach"):
            PayloadStore(path)


def test_s3_options_are_passed_to_client(monkeypatch, tmp_path):
    # These are dummy credentials.
    options = S3Options(
        "http://store.example", "north", "some-user", "some-secret", path_style=True
    )
    client_factory = mock.Mock(
        return_value=fs.SubTreeFileSystem(
            write_files(tmp_path, {"b/k": b"x"}), fs.LocalFileSystem()
        )
    )
    monkeypatch.setattr(fs, "S3FileSystem", client_factory)
    (batch,) = file_tasks.read_files(
        [pa.record_batch({file_tasks.LOCATION: ["s3://b/k"]})], options
    )
    assert batch["content"].to_pylist() == [b"x"]
    assert list(client_factory.call_args.kwargs.values()) == [
        *dataclasses.astuple(options)[:-1],
        False,
    ]
    assert "some-secret" not in repr(options)


@pytest.mark.parametrize(
    "key", ["logs/object_state.txt", "permission denied", "AWS Error ACCESS_DENIED"]
)
def test_network_error_fails_task_regardless_of_object_key(monkeypatch, key):
    error = OSError(
        f"When reading key '{key}' in bucket 'b': AWS Error NETWORK_CONNECTION during HeadObject"
    )
    client = mock.Mock(
        **{"open_input_stream.side_effect": error, "get_file_info.side_effect": error}
    )
    monkeypatch.setattr(S3Options, "connect", lambda options: client)
    with pytest.raises(OSError, match="cannot read"):
        list(
            file_tasks.read_files(
                [pa.record_batch({file_tasks.LOCATION: [f"s3://b/{key}"]})], S3Options()
            )
        )


def test_file_store_reads_raw_bytes_and_rejects_paths_outside_root(spark, tmp_path):
    compressed = gzip.compress(b"foo")
    write_files(
        tmp_path,
        {
            "outside": b"not for the store",
            "root/b/a%20.gz": compressed,
            "root/b/folder/x": b"",
        },
    )
    uris = [
        "s3://b/a%20.gz",
        "s3://b/../../outside",
        "s3://../outside",
        f"file://{tmp_path}/outside",
        "s3://b/folder",
    ]
    fetched_df = FileStore(f"{tmp_path}/root").fetch(make_uris_df(spark, uris), "uri")
    assert [
        row[1:] for row in collect_rows(fetched_df, "seq", "content", "reason")
    ] == [
        (compressed, None),
        *[(None, "missing")] * 3,
        (None, "unreadable"),
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_mirror_and_table_stores_list_and_fetch_edge_case_keys(
    spark, tmp_path, no_broadcast, packed
):
    contents = {f"s3://b/{key}": key.encode() for key in EDGE_CASE_OBJECT_KEYS} | {
        "s3://b/corpus/locked": None
    }
    objects_df = spark.createDataFrame(
        list(contents.items()), "uri STRING, content BINARY"
    )
    if packed:
        store = TableStore(
            objects_df.withColumns(
                {"size_bytes": F.lit(0), "modified_at": F.current_timestamp()}
            )
        )
    else:
        store = MirrorStore(str(tmp_path))
        store.put(objects_df)

    for prefix in ("s3://b/", "s3://b/corpus/", "s3://b/corpus/" + "星" * 30):
        assert collect_rows(store.list(spark, prefix), "uri") == sorted(
            (uri,) for uri in contents if uri.startswith(prefix)
        )

    reasons = {
        None: "no_uri",
        "s3://b/": "malformed",
        "s3://b/gone": "missing",
        "s3://b/corpus/locked": "unreadable",
    }
    uris = [*contents, *reasons, *["s3://b/corpus"] * 100]
    fetched_df = store.fetch(make_uris_df(spark, uris), "uri")
    expected = normalize_rows(
        (uri, contents.get(uri), reasons.get(uri)) for uri in uris
    )
    assert collect_rows(fetched_df, "uri", "content", "reason") == expected


def test_network_error_fails_task_but_access_denied_marks_record_unreadable(
    monkeypatch,
):
    def read_with_error(error_message):
        monkeypatch.setattr(
            file_tasks.FileSystems,
            "split",
            mock.Mock(side_effect=OSError(error_message)),
        )
        (batch,) = file_tasks.read_files(
            [pa.record_batch({file_tasks.LOCATION: ["s3://b/k"]})]
        )
        return batch["reason"].to_pylist()

    assert read_with_error("AWS Error ACCESS_DENIED during HeadObject operation") == [
        "unreadable"
    ]
    with pytest.raises(OSError, match="s3://b/k"):
        read_with_error("AWS Error NETWORK_CONNECTION during HeadObject operation")


def test_many_large_objects_are_fetched_in_bounded_batches(spark, tmp_path):
    store = FileStore(
        write_files(tmp_path, {"b/0": b"a" * 3_000_000, "b/1": b"b" * 3_000_001})
    )
    fetched_df = store.fetch(
        make_uris_df(spark, [f"s3://b/{seq % 2}" for seq in range(200)]), "uri"
    )
    assert collect_rows(fetched_df.select("seq", F.length("content"))) == [
        (seq, 3_000_000 + seq % 2) for seq in range(200)
    ]


def test_offload_stores_only_oversized_values_and_deduplicates_them(spark, tmp_path):
    values = [b"", b"foo", b"food", b"food", "éé".encode(), None]
    payload_store = PayloadStore(f"file://{tmp_path}", max_bytes=3)
    values_df = spark.createDataFrame(
        list(enumerate(values)), "seq BIGINT, value BINARY"
    )
    envelopes_df = payload_store.offload(values_df, "texts")

    stored_files = read_files(tmp_path)
    assert sorted(stored_files.values()) == [b"food", "éé".encode()]
    assert {
        row[0]
        for row in envelopes_df.select(payload_store.key("payload_uri")).collect()
    } == {None, *stored_files}
    assert envelopes_df.filter(
        "payload IS NOT NULL AND payload_uri IS NOT NULL"
    ).isEmpty()

    statuses = ["inline", "inline", "fetched", "fetched", "fetched", "absent"]
    assert collect_rows(
        resolve_envelopes(envelopes_df, payload_store.objects), "seq", "value", "status"
    ) == list(zip(range(6), values, statuses))

    payload_store.offload(values_df, "texts")
    assert read_files(tmp_path) == stored_files


def test_inventory_discovery_reports_invalid_requests_and_writes_manifest_per_topic(
    spark, odd_dir, tmp_path
):
    objects_df = read_table(spark, odd_dir, "bucket_objects")
    requests_df = read_table(spark, odd_dir, "discovery_runs")
    discovered_df = discover_from_inventory(objects_df, requests_df, f"{tmp_path}/out")

    errors_df = spark.read.parquet(f"{tmp_path}/out-errors")
    assert collect_rows(errors_df, "run_id", "reason") == [
        (5, "malformed_filter"),
        (6, "malformed_path"),
        (7, "malformed_path"),
    ]
    manifest_df = spark.read.schema(schemas.URIS).parquet(f"{tmp_path}/out/topic=uris")
    assert collect_rows(manifest_df, "doc_key", "uri") == collect_rows(
        discovered_df.filter("output_topic = 'uris'"), "uri", "uri"
    )
    assert manifest_df.select("seq").distinct().count() == manifest_df.count()


@pytest.mark.parametrize(
    ("root", "patience", "in_turn"),
    [("file:", 60, 8), ("file:", -1, 1), ("s3://bucket", 60, 0)],
)
def test_thread_pool_is_used_only_for_high_latency_stores(
    monkeypatch, root, patience, in_turn
):
    locations = [f"{root}/{i}" for i in range(8)]
    reader_threads = []

    def fake_read(filesystems, location):
        reader_threads.append(threading.current_thread())
        return location.encode(), None

    monkeypatch.setattr(file_tasks, "_read", fake_read)
    monkeypatch.setattr(file_tasks, "_PROMPT_SECONDS", patience)
    (batch,) = file_tasks.read_files(
        [pa.record_batch({file_tasks.LOCATION: locations})]
    )
    assert batch["content"].to_pylist() == [location.encode() for location in locations]
    assert reader_threads.count(threading.current_thread()) == in_turn
