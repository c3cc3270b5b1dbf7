"""Tests for the load, score, measure and index jobs and the pipelines that chain them."""

import json
import math
import random
import string
from operator import attrgetter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.base import IncompleteBatchError
from termtide.jobs.chains import index_bucket, score_bucket, score_requests
from termtide.jobs.discover import discover, with_run_id
from termtide.jobs.index import IndexJob, export_index, write_inverted_index
from termtide.jobs.load import LoadJob
from termtide.jobs.measure import MeasureJob
from termtide.jobs.messages import MessageFormat, UnreadableObjectError
from termtide.jobs.score import ScoreJob, TermFrequencyJob, TermScoreJob
from termtide.operators.blocks import RangeBlocks
from termtide.operators.corpus import Corpus
from termtide.operators.joins import BROADCAST_BYTES_KEY
from termtide.operators.profiles import build_vocabulary
from termtide.sources.dataset import TABLES
from termtide.sources.objects import FileStore
from termtide.sources.payloads import PayloadStore
from termtide.sources.tables import LogTable
from tests.support import (
    failing_at,
    read_files,
    normalize_rows,
    collect_rows,
    reference_scores,
    shuffle_write_bytes,
    write_files,
)

THREE_TEXTS = [
    (1, "1", "foo bar"),
    (2, "2", "baz baz qux"),
    (3, "3", "foo foo foo bar bar quux"),
]
EXPECTED_SCORES = normalize_rows(
    [
        (1, "1", "bar", 0.0),
        (1, "1", "foo", 0.0),
        (2, "2", "baz", math.log(2)),
        (2, "2", "qux", math.log(2) / 2),
        (3, "3", "bar", math.log(3 / 2) * 2 / 3),
        (3, "3", "foo", math.log(3 / 2)),
        (3, "3", "quux", math.log(3) / 3),
    ]
)


def make_texts_df(spark, records):
    return spark.createDataFrame(records, schemas.TEXTS)


def collect_scores(job):
    return collect_rows(job.scores.read(), "seq", "doc_key", "term", "tf_idf")


@pytest.fixture
def store(tmp_path):
    return FileStore(write_files(tmp_path / "store", {"bucket/key": b"foo bar"}))


@pytest.mark.parametrize("offload", [False, True])
@pytest.mark.parametrize("as_document", [False, True])
def test_all_message_formats_load_and_score_identically(
    spark, store, tmp_path, as_document, offload
):
    payloads = (
        PayloadStore(f"file://{tmp_path}/payloads", max_bytes=0) if offload else None
    )
    load_job = LoadJob(spark, f"{tmp_path}/OUTPUT", store, as_document, payloads)
    load_job.apply(spark.createDataFrame([(1, "bar", "s3://bucket/key")], schemas.URIS))

    messages_df = load_job.messages.read()
    assert collect_rows(load_job.format.decode(messages_df), "doc_key", "text") == [
        ("bar", "foo bar")
    ]
    if offload:
        ((key, content),) = read_files(tmp_path / "payloads").items()
        assert key.startswith("OUTPUT/")
        assert content == (b'{"text":"foo bar"}' if as_document else b"foo bar")
    else:
        assert collect_rows(
            messages_df, "document.text" if as_document else "text"
        ) == [("foo bar",)]

    score_job = ScoreJob(spark, f"{tmp_path}/scores", load_job.format)
    score_job.catch_up(load_job.messages)
    assert collect_scores(score_job) == [(1, "bar", "bar", 0.0), (1, "bar", "foo", 0.0)]


def test_strict_load_reports_missing_object_and_succeeds_once_it_exists(
    spark, store, tmp_path
):
    manifest_df = spark.createDataFrame(
        [(1, None, "s3://bucket/key"), (2, "b", "s3://bucket/late")], schemas.URIS
    )
    job = LoadJob(spark, f"{tmp_path}/texts", store, strict=True)
    with pytest.raises(UnreadableObjectError, match="s3://bucket/late"):
        job.apply(manifest_df)
    assert job.messages.read().isEmpty()

    write_files(tmp_path / "store", {"bucket/late": b""})
    job.apply(manifest_df)
    assert collect_rows(job.messages.read().drop("origin")) == [
        (1, None, "foo bar"),
        (2, "b", ""),
    ]


def test_object_in_two_manifests_is_loaded_twice_and_latest_text_is_indexed(
    spark, store, tmp_path
):
    load_job = LoadJob(spark, f"{tmp_path}/texts", store)
    index_job = IndexJob(spark, f"{tmp_path}/index", MessageFormat())
    manifests = []
    for content in (b"first", b"edited"):
        write_files(tmp_path / "store", {"bucket/key": content})
        manifests.append(
            discover(spark, store, "s3://bucket/", f"{tmp_path}/{content.decode()}")
        )
        load_job.catch_up(*manifests)
        index_job.catch_up(load_job.messages)
    assert collect_rows(load_job.messages.read(), "seq", "text") == [
        (1, "edited"),
        (1, "first"),
    ]
    assert collect_rows(spark.read.parquet(index_job.output)) == [
        ("s3://bucket/key", 1, "edited")
    ]


def test_retry_loads_rejected_messages_exactly_once(spark, store, tmp_path):
    uris = ["s3://bucket/key", "s3://bucket/late", "s3://bucket/folder", "no uri"]
    job = LoadJob(spark, f"{tmp_path}/texts", store)
    job.apply(
        spark.createDataFrame(
            [(seq, None, uri) for seq, uri in enumerate(uris)], schemas.URIS
        )
    )
    write_files(
        tmp_path / "store", {"bucket/late": b"at last", "bucket/folder/inner": b""}
    )
    with failing_at(job._seen):
        job.retry()
    job.retry()
    assert collect_rows(job.messages.read(), "seq", "text") == [
        (0, "foo bar"),
        (1, "at last"),
    ]
    assert collect_rows(spark.read.parquet(job.errors.path), "seq", "reason") == [
        (2, "unreadable"),
        (3, "malformed"),
    ]

    files_before = read_files(tmp_path)
    job.retry()
    assert read_files(tmp_path) == files_before


def test_messages_are_deduplicated_by_seq_per_input(spark, tmp_path):
    left, right = (
        LogTable(spark, f"{tmp_path}/{name}", schemas.TEXTS)
        for name in ("left", "right")
    )
    for table, batch_id, text in (
        (left, "one", "alpha"),
        (right, "one", "beta"),
        (left, "again", "alpha"),
    ):
        table.write(make_texts_df(spark, [(1, "k", text)]), batch_id)
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.catch_up(left, right)
    assert collect_scores(job) == reference_scores(
        [(1, "k", "alpha"), (1, "k", "beta")]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out-most-important-term"), "term"
    ) == [("beta",)]


def test_term_score_job_handles_document_split_across_batches(spark, tmp_path):
    frequency_job = TermFrequencyJob(spark, f"{tmp_path}/out")
    score_job = TermScoreJob(spark, f"{tmp_path}/out")
    frequency_job.apply(make_texts_df(spark, THREE_TEXTS))
    frequencies_df = frequency_job.term_frequencies.read()
    in_first_batch = F.expr("seq < 3 OR term = 'bar'")
    score_job.apply(frequencies_df.filter(in_first_batch))
    score_job.apply(frequencies_df.filter(~in_first_batch))
    assert collect_scores(score_job) == EXPECTED_SCORES
    assert collect_rows(score_job.most_important_terms.read(), "doc_key", "term") == [
        ("1", "foo"),
        ("2", "baz"),
        ("3", "foo"),
    ]


@pytest.mark.parametrize("resent", [False, True])
def test_term_score_job_range_partitions_documents_not_term_records(
    spark, tmp_path, monkeypatch, resent
):
    records = [(seq, term, "k", 1.0, seq) for seq in (1, 2) for term in "abc"] + [
        (2, "b", "k", 1.0, 2)
    ] * resent
    row_counts, original_cut = [], RangeBlocks.cut

    def spy_cut(df, order):
        row_counts.append(df.count())
        return original_cut(df, order)

    monkeypatch.setattr(RangeBlocks, "cut", spy_cut)
    job = TermScoreJob(spark, f"{tmp_path}/out")
    job.apply(spark.createDataFrame(records, schemas.TERM_FREQUENCIES))
    assert row_counts == [2]
    expected_head = [
        (1, "a", 1, 1),
        (1, "b", 1, 1),
        (1, "c", 1, 1),
        (2, "a", 2, 2),
        (2, "b", 2, 2),
    ]
    expected_tail = [(2, "b", 3, 3), (2, "c", 2, 3)] if resent else [(2, "c", 2, 2)]
    assert (
        collect_rows(job.scores.read(), "seq", "term", "df", "document_count")
        == expected_head + expected_tail
    )


def test_documents_are_scored_incrementally_in_arrival_order(spark, tmp_path):
    output = f"{tmp_path}/out"
    for count, message in enumerate(THREE_TEXTS, start=1):
        job = ScoreJob(spark, output)
        job.apply(make_texts_df(spark, [message]))
        assert collect_scores(job) == [
            score for score in EXPECTED_SCORES if score[0] <= count
        ]
        assert collect_rows(job.state.corpus.read()) == [(count, count)]
        assert (
            collect_rows(job.top_terms.read(), "doc_key", "term")
            == [("1", "foo"), ("2", "baz"), ("3", "foo")][:count]
        )

    assert collect_rows(
        spark.read.parquet(f"{output}-document-counts"), "document_count"
    ) == [(1,), (2,), (3,)]
    frequencies_df = spark.read.parquet(f"{output}-term-frequencies").filter(
        "doc_key = '2'"
    )
    assert collect_rows(frequencies_df, "term", "tf", "document_count") == [
        ("baz", 1.0, 2),
        ("qux", 0.5, 2),
    ]
    assert spark.read.parquet(f"{output}-most-important-term").count() == 3


def test_corpus_counts_texts_without_terms_and_updates_but_not_null_keys_or_duplicates(
    spark, tmp_path
):
    job = ScoreJob(spark, f"{tmp_path}/out")
    messages = [(1, "a", "foo"), (2, "b", "..."), (4, "c", "baz"), (5, "c", "foo")]
    job.apply(make_texts_df(spark, [*messages, (3, None, "foo"), messages[0]]))

    assert collect_scores(job) == normalize_rows(
        [
            (1, "a", "foo", 0.0),
            (4, "c", "baz", math.log(3)),
            (5, "c", "foo", math.log(2)),
        ]
    )
    assert collect_rows(job.top_terms.read(), "doc_key", "term") == [
        ("a", "foo"),
        ("c", "baz"),
    ]
    assert collect_rows(job.errors.read(), "seq", "reason") == [(3, "no_key")]


def test_equal_scores_from_different_frequencies_tie(spark, tmp_path):
    # In the ninth text, "rare" scores ln(9) / 2 and "tide" scores ln(3).
    history = ["tide", "tide", *[""] * 6, "rare tide tide"]
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.apply(
        make_texts_df(
            spark, [(seq, str(seq), text) for seq, text in enumerate(history, start=1)]
        )
    )
    assert collect_rows(job.top_terms.read().filter("doc_key = '9'"), "term") == [
        ("tide",)
    ]


def test_incremental_batch_skips_duplicates_and_scores_late_data_in_arrival_order(
    spark, tmp_path
):
    first, second, third = THREE_TEXTS
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.apply(make_texts_df(spark, [first, third]))
    job.apply(make_texts_df(spark, THREE_TEXTS))
    assert collect_scores(job) == reference_scores([first, third, second])


def test_incremental_batch_shuffles_texts_once(spark, tmp_path):
    def get_total_shuffle_write():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # Random punctuation produces no terms and does not compress.
    rng = random.Random(0)
    padded_messages = [
        (seq, "k", "tide " + "".join(rng.choices(string.punctuation, k=100_000)))
        for seq in range(40)
    ]
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.deliver(make_texts_df(spark, THREE_TEXTS), "first")
    bytes_before = get_total_shuffle_write()
    job.deliver(make_texts_df(spark, padded_messages), "second")
    assert 3_000_000 < get_total_shuffle_write() - bytes_before < 5_000_000


def test_null_seq_fails_job(spark, tmp_path):
    with pytest.raises(PySparkException, match="no seq"):
        ScoreJob(spark, f"{tmp_path}/out").apply(
            make_texts_df(spark, [(None, "a", "foo")])
        )


@pytest.mark.parametrize("table", ["scores", "state.frequencies", "_seen"])
def test_partially_written_batch_completes_on_replay(spark, tmp_path, table):
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.apply(make_texts_df(spark, THREE_TEXTS[:1]), "first")
    with failing_at(attrgetter(table)(job)):
        job.apply(make_texts_df(spark, THREE_TEXTS[1:]), "second")
    with pytest.raises(IncompleteBatchError, match="second"):
        job.apply(make_texts_df(spark, []), "third")

    job.apply(make_texts_df(spark, THREE_TEXTS[1:]), "second")
    assert collect_scores(job) == EXPECTED_SCORES
    assert dict(collect_rows(job.state.frequencies.read())) == {
        "foo": 2,
        "bar": 2,
        "baz": 1,
        "qux": 1,
        "quux": 1,
    }

    files_before = read_files(tmp_path)
    job.apply(make_texts_df(spark, THREE_TEXTS[1:]), "second")
    job.apply(make_texts_df(spark, THREE_TEXTS), "under-another-name")
    assert read_files(tmp_path) == files_before


def test_scoring_resumes_from_restored_state(spark, tmp_path):
    job = ScoreJob(spark, f"{tmp_path}/out")
    history_df = make_texts_df(spark, THREE_TEXTS[:2])
    job.restore(history_df, build_vocabulary(history_df))
    job.apply(make_texts_df(spark, THREE_TEXTS))
    assert collect_scores(job) == [score for score in EXPECTED_SCORES if score[0] == 3]


def test_stale_document_counts_are_corrected_across_batches(spark, tmp_path):
    records = [
        (1, "a", 1.0, 1),
        (2, "a", 1.0, 1),
        (3, "b", 1.0, 1),
        (4, "c", 0.5, 4),
        (5, "a", 1.0, 2),
    ]
    frequencies_df = spark.createDataFrame(
        records, "seq BIGINT, term STRING, tf DOUBLE, document_count BIGINT"
    )
    job = TermScoreJob(spark, f"{tmp_path}/out")
    for batch_filter in ("seq <= 2", "seq IN (3, 4)", "seq = 5"):
        job.apply(
            frequencies_df.filter(batch_filter).withColumn("doc_key", F.lit("notice"))
        )

    assert collect_rows(
        job.scores.read(), "seq", "df", "document_count", "tf_idf"
    ) == normalize_rows(
        [
            (1, 1, 1, 0.0),
            (2, 2, 2, 0.0),
            (3, 1, 2, math.log(2)),
            (4, 1, 4, math.log(2)),
            (5, 3, 4, math.log(4 / 3)),
        ]
    )


def test_length_report_counts_code_points(spark, store, tmp_path):
    envelopes = [
        (1, "a", "éé🌙\r\n".encode(), None),
        (2, None, None, "s3://bucket/key"),
        (3, "c", None, None),
        (4, "d", None, "s3://bucket/gone"),
    ]
    job = MeasureJob(spark, f"{tmp_path}/report", MessageFormat(payloads=store))
    job.apply(spark.createDataFrame(envelopes, schemas.ENVELOPES))
    assert collect_rows(spark.read.text(job.output), "value") == [
        ("None has 7 characters",),
        ("a has 5 characters",),
    ]
    assert collect_rows(job.errors.read()) == [
        (3, "c", None, "no_value", ""),
        (4, "d", "s3://bucket/gone", "missing", ""),
    ]


def test_index_upsert_keeps_highest_seq_and_skips_invalid_messages(
    spark, store, tmp_path
):
    def apply_batch(batch_id, *envelopes):
        job.apply(
            spark.createDataFrame(
                [(*envelope, None) for envelope in envelopes], schemas.ENVELOPES
            ),
            batch_id,
        )

    def make_record(text):
        return json.dumps({"text": text}).encode()

    job = IndexJob(
        spark, f"{tmp_path}/index", MessageFormat(as_document=True, payloads=store)
    )
    apply_batch(
        "first",
        (5, "a", make_record("five")),
        (6, "b", make_record("six")),
        (7, "c", make_record("seven")),
    )
    apply_batch(
        "second",
        (1, "a", make_record("late")),
        (8, "b", make_record("")),
        (9, "c", None),
        (10, "c", b"{"),
        (11, None, make_record("keyless")),
        (12, "d", make_record("new")),
    )
    assert collect_rows(job.changes_since("second")) == [
        ("a", 5, "five", "kept"),
        ("b", 8, "", "updated"),
        ("c", 7, "seven", "kept"),
        ("d", 12, "new", "inserted"),
    ]
    assert collect_rows(spark.read.parquet(job.output)) == collect_rows(
        job.changes_since("second").drop("action")
    )
    assert collect_rows(job.documents.read_delivery("second"), "doc_key") == [
        ("b",),
        ("d",),
    ]
    assert collect_rows(job.errors.read(), "seq", "reason") == [
        (10, "invalid_record"),
        (11, "no_key"),
    ]


def test_export_overwrites_previous_export(spark, tmp_path):
    export_index(make_texts_df(spark, THREE_TEXTS), f"{tmp_path}/export")
    export_index(make_texts_df(spark, [(4, 'a"\n', "é\\\x00")]), f"{tmp_path}/export")
    lines = [
        json.loads(row.value) for row in spark.read.text(f"{tmp_path}/export").collect()
    ]
    assert lines == [{"id": 'a"\n', "version": 4, "text": "é\\\x00"}]


def test_inverted_index_splits_postings_into_ordered_blocks(spark, tmp_path):
    documents_df = make_texts_df(
        spark, [(seq, f"k{seq}", "w " * seq) for seq in range(20)]
    )
    postings_df = write_inverted_index(
        Corpus(documents_df), str(tmp_path), block_size=8
    )
    blocks = [list(range(1, 9)), list(range(9, 17)), list(range(17, 20))]
    assert collect_rows(postings_df) == [
        ("w", block_id, 19, block, block) for block_id, block in enumerate(blocks)
    ]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/documents")) == collect_rows(
        documents_df, "seq", "doc_key"
    )


@pytest.fixture
def chain(spark, tmp_path):
    """Return pipeline arguments for a bucket containing the first two texts."""
    root = write_files(
        tmp_path / "store",
        {f"b/{key}.txt": text.encode() for _, key, text in THREE_TEXTS[:2]},
    )
    return (
        spark,
        FileStore(root),
        "s3://b/",
        f"{tmp_path}/out",
        PayloadStore(f"file://{tmp_path}/payloads", 20),
    )


def test_score_bucket_resumes_and_processes_new_objects_without_double_counting(
    chain, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ScoreJob, "_write", lambda *args: 1 / 0)
        score_bucket(*chain)
    write_files(tmp_path / "store", {"b/3.txt": THREE_TEXTS[2][2].encode()})

    expected = [
        (seq, f"s3://b/{key}.txt", term, score)
        for seq, key, term, score in EXPECTED_SCORES
    ]
    assert collect_scores(score_bucket(*chain)) == expected
    assert collect_scores(score_bucket(*chain)) == expected


def test_object_is_scored_once_per_matching_request(spark, chain, tmp_path):
    requests = [
        (7, "s3://b/", None, "t"),
        (8, "nowhere", None, "t"),
        (9, "s3://b", "^1", "t"),
    ]
    for batch in (requests[:2], requests, requests):
        requests_df = spark.createDataFrame(batch, TABLES["discovery_runs"])
        manifest_df, score_job = score_requests(
            chain[1], requests_df, f"{tmp_path}/out"
        )
    messages = [
        (1, "s3://b/1.txt", "foo bar"),
        (2, "s3://b/2.txt", "baz baz qux"),
        (3, "s3://b/1.txt", "foo bar"),
    ]
    assert collect_scores(score_job) == reference_scores(messages)
    assert collect_rows(manifest_df, "run_id", "seq") == [(7, 1), (7, 2), (9, 3)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/uris-errors"), "run_id", "reason"
    ) == [(8, "malformed_path")]


def test_index_bucket_is_idempotent(chain):
    for _ in range(2):
        index_job, measure_job = index_bucket(*chain)
        assert collect_rows(index_job.index.read()) == [
            ("s3://b/1.txt", 1, "foo bar"),
            ("s3://b/2.txt", 2, "baz baz qux"),
        ]
        assert collect_rows(measure_job.lengths.read(), "n_chars") == [(7,), (11,)]


def test_with_run_id_avoids_shuffling_rows_for_large_manifest(spark, configure):
    configure(BROADCAST_BYTES_KEY, 20_000)
    manifest_df = spark.range(1, 50_000).selectExpr(
        "id AS seq", "bigint(log2(id)) AS run_id"
    )
    bytes_before = shuffle_write_bytes(spark)
    assert collect_rows(
        with_run_id(manifest_df.select("seq"), manifest_df)
    ) == collect_rows(manifest_df)
    assert shuffle_write_bytes(spark) - bytes_before < 50_000
