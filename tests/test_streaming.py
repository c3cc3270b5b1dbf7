"""Test that streaming results match batch results despite restarts, replays, redeliveries and late data."""

import itertools
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.measure import MeasureJob
from termtide.jobs.score import ScoreJob, TermScoreJob
from termtide.sources.objects import FileStore
from termtide.sources.payloads import PayloadStore
from termtide.sources.tables import LogTable, MergedTable, SnapshotTable
from termtide.streaming.monitors import (
    AlertJob,
    CorpusSizeJob,
    LatencyJob,
    TrafficJob,
    VocabularyJob,
)
from termtide.streaming.replay import replay
from termtide.streaming.runner import (
    drain,
    read_table_stream,
    read_stream,
    start_rate_limited_query,
)
from termtide.streaming.system import StreamingPipeline
from tests.support import failing_at, collect_rows, reference_scores, write_files

ARRIVALS = [
    (seq, f"k{seq % 4}", f"tide w{seq % 3} w{seq % 3} v{seq // 5}") for seq in range(20)
]


def make_texts_df(spark, records):
    return spark.createDataFrame(records, schemas.TEXTS)


def collect_scores(job):
    return collect_rows(job.scores.read(), "seq", "doc_key", "term", "tf_idf")


def test_stream_keeps_exactly_once_semantics_after_mid_batch_failure(spark, tmp_path):
    input_paths = [f"{tmp_path}/even", f"{tmp_path}/odd"]

    def append_records(records):
        for parity, path in enumerate(input_paths):
            make_texts_df(spark, records[parity::2]).write.mode("append").parquet(path)

    append_records(ARRIVALS[:8])
    job = ScoreJob(spark, f"{tmp_path}/out")
    stream_df = read_stream(spark, input_paths, schemas.TEXTS)
    with failing_at(job.top_terms, StreamingQueryException):
        drain(job, stream_df)
    append_records(ARRIVALS[6:])

    resumed_job = ScoreJob(spark, f"{tmp_path}/out")
    drain(resumed_job, stream_df)
    assert len(resumed_job.scores.deliveries()) == 2
    assert collect_scores(resumed_job) == reference_scores(ARRIVALS)


def test_stream_continues_batch_run_across_state_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergedTable, "fold", 2)
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.apply(make_texts_df(spark, ARRIVALS[:7]))
    replay(make_texts_df(spark, ARRIVALS[3:]), job, stretches=4)
    assert len(job.scores.deliveries()) == 5
    assert collect_scores(job) == reference_scores(ARRIVALS)


def test_redelivered_message_is_measured_once_even_with_null_key(spark, tmp_path):
    job = MeasureJob(spark, f"{tmp_path}/out")
    input_log = LogTable(spark, f"{tmp_path}/in", schemas.TEXTS)
    input_log.write(make_texts_df(spark, [(1, None, "a"), (3, "c", None)]), "first")
    input_log.write(
        make_texts_df(spark, [(1, None, "a"), (2, "b", "bb"), (3, "c", None)]), "second"
    )
    start_rate_limited_query(
        job, [input_log.path], schemas.TEXTS, max_deliveries=1
    ).awaitTermination()
    assert len(job.lengths.deliveries()) == 2
    assert collect_rows(job.lengths.read(), "seq", "n_chars") == [(1, 1), (2, 2)]
    assert collect_rows(job.errors.read(), "seq") == [(3,)]


def test_scores_do_not_depend_on_batch_limit(spark, tmp_path):
    input_log = LogTable(spark, f"{tmp_path}/in", schemas.TEXTS)
    late_records = ARRIVALS[::2]
    early_records = ARRIVALS[1::2]
    input_log.write(make_texts_df(spark, early_records).repartition(5), "early")
    input_log.write(make_texts_df(spark, late_records).repartition(5), "late")
    limited_job = ScoreJob(spark, f"{tmp_path}/bounded")
    unlimited_job = ScoreJob(spark, f"{tmp_path}/whole")
    start_rate_limited_query(
        limited_job, [input_log.path], schemas.TEXTS, max_deliveries=1
    ).awaitTermination()
    drain(unlimited_job, read_stream(spark, [input_log.path], schemas.TEXTS))

    assert [len(job.scores.deliveries()) for job in (limited_job, unlimited_job)] == [
        2,
        1,
    ]
    assert (
        collect_scores(limited_job)
        == collect_scores(unlimited_job)
        == reference_scores(early_records + late_records)
    )
    with pytest.raises(ValueError, match="no deliveries"):
        start_rate_limited_query(
            limited_job, input_log.folders()[:1], schemas.TEXTS, max_deliveries=1
        )


def test_job_without_deduplication_cannot_switch_to_rate_limited_source(
    spark, tmp_path
):
    job = TermScoreJob(spark, f"{tmp_path}/out")
    input_log = LogTable(spark, f"{tmp_path}/in", schemas.TERM_FREQUENCIES)
    drain(job, read_table_stream(input_log))
    with pytest.raises(ValueError, match="cannot switch"):
        start_rate_limited_query(
            job, [input_log.path], input_log.schema, max_deliveries=1
        )


def test_corpus_size_is_published_after_every_batch(spark, tmp_path):
    job = CorpusSizeJob(spark, f"{tmp_path}/out")
    published_sizes = []
    for batch in ([], ARRIVALS[5:], [(99, None, "keyless")], ARRIVALS[:5]):
        make_texts_df(spark, batch).write.mode("append").parquet(f"{tmp_path}/in")
        job.start(
            read_stream(spark, [f"{tmp_path}/in"], schemas.TEXTS)
        ).awaitTermination()
        published_sizes += collect_rows(job.current())
    assert published_sizes == [(0,), (15,), (15,), (20,)]


def test_corpus_size_recovers_from_failure_right_after_publish(
    spark, tmp_path, monkeypatch
):
    def process_batch(batch):
        make_texts_df(spark, batch).write.mode("append").parquet(f"{tmp_path}/in")
        job.start(
            read_stream(spark, [f"{tmp_path}/in"], schemas.TEXTS)
        ).awaitTermination()

    def write_then_fail(table, *args):
        LogTable.write(table, *args)
        raise ConnectionError("lost")

    job = CorpusSizeJob(spark, f"{tmp_path}/out")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(SnapshotTable, "write", write_then_fail)
        process_batch(ARRIVALS[:5])
    process_batch(ARRIVALS[5:])
    assert collect_rows(job.current()) == [(20,)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_new_document_version_retracts_old_terms_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(MergedTable, "fold", 2)
    batches = [
        [(1, "a", "old both"), (2, "b", "both")],
        [(3, "a", "both both")],
        [(4, "a", "new both"), (5, "b", None)],
    ]
    job = VocabularyJob(spark, f"{tmp_path}/out")
    for batch_index in (*order, 0):
        job.apply(make_texts_df(spark, batches[batch_index]))
    assert collect_rows(job.vocabulary.read()) == [("both", 2, 2), ("new", 1, 1)]


def test_alerts_are_not_duplicated_or_retracted(spark, tmp_path):
    searches_df = spark.createDataFrame(
        [(1, "Red, fox red"), (2, "...")], "search_id BIGINT, search_text STRING"
    )
    job = AlertJob(spark, f"{tmp_path}/out", searches_df)
    job.apply(
        make_texts_df(
            spark,
            [
                (1, "a", "red"),
                (1, "a", "red"),
                (2, "a", "fox so red"),
                (2, "a", "fox so red"),
            ],
        )
    )
    job.apply(
        make_texts_df(
            spark,
            [
                (3, "a", "red fox"),
                (4, "a", "gone"),
                (5, "b", "red fox"),
                (6, None, "red fox"),
            ],
        )
    )
    assert collect_rows(job.alerts.read()) == [(1, "a", 2), (1, "b", 5)]


def test_traffic_counts_late_envelopes_by_event_hour_and_ignores_duplicates(
    spark, tmp_path
):
    job = TrafficJob(spark, f"{tmp_path}/out")
    week_seconds = 7 * 86_400
    first = (1, "a", b"abc", None, 10)
    recent = (2, "a", None, None, week_seconds)
    late = (3, None, None, "s3://p/1", 3599)
    for batch in ([first, recent], [first, late]):
        envelopes_df = spark.createDataFrame(batch, f"{schemas.ENVELOPES}, at INT")
        job.apply(
            envelopes_df.withColumns(
                {"topic": F.lit("texts"), "sent_at": F.timestamp_seconds("at")}
            )
        )
    totals_df = job.totals.read().withColumn("hour_start", F.unix_seconds("hour_start"))
    assert collect_rows(totals_df) == [
        ("texts", 0, 2, 1, 1, 3),
        ("texts", week_seconds, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_latencies_do_not_depend_on_stream_interleaving(spark, tmp_path, order):
    def make_events_df(records):
        df = spark.createDataFrame(records, "seq BIGINT, doc_key STRING, at INT")
        return df.withColumn("sent_at", F.timestamp_seconds("at"))

    uri_events = [
        (1, "a", 590),
        (2, "a", 610),
        (3, "b", 100),
        (4, "c", 100),
        (5, None, 100),
    ]
    batches = [
        (uri_events, []),
        (
            [],
            [
                (8, "a", 700),
                (9, "a", 610),
                (10, "b", 700),
                (11, "c", 701),
                (12, "c", 99),
            ],
        ),
        (uri_events[:1], [(7, "a", 610), (9, "a", 610)]),
    ]
    job = LatencyJob(spark, f"{tmp_path}/out")
    for batch_index in order:
        job.apply(LatencyJob.events(*map(make_events_df, batches[batch_index])))
    expected = [
        (1, "a", 7, 20_000_000),
        (2, "a", 7, 0),
        (3, "b", 10, 600_000_000),
        (4, "c", None, None),
    ]
    assert collect_rows(job.latencies.read()) == expected


def test_running_pipeline_processes_new_uri_events(spark, tmp_path):
    store = FileStore(
        write_files(tmp_path / "store", {"b/1": b"ebb", "b/2": b"ebb and flow"})
    )
    pipeline = StreamingPipeline(
        spark, f"{tmp_path}/out", store, PayloadStore(f"file://{tmp_path}/payloads", 16)
    )
    (tmp_path / "in").mkdir()
    queries = pipeline.start(
        read_stream(spark, [f"{tmp_path}/in"], schemas.URIS), every="200 milliseconds"
    )
    try:
        uris_df = spark.createDataFrame(
            [(1, "a", "s3://b/1"), (2, "a", "s3://b/2")], schemas.URIS
        )
        uris_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        for query in queries:
            # Wait first: a trigger that started before the input was written would report no new data.
            time.sleep(0.5)
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(pipeline.overview().drop("tf_idf")) == [("a", 2, 2, 12, "flow")]
