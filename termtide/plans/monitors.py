"""Streaming queries for counts, alerts and service-level metrics. Each query returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.plans import inputs, sql
from termtide.sources.dataset import read_table
from termtide.streaming.monitors import (
    AlertJob,
    CorpusSizeJob,
    LatencyJob,
    TrafficJob,
    VocabularyJob,
)
from termtide.streaming.replay import LogReplayer, replay
from termtide.streaming.runner import drain


def stream_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corpus size after each micro-batch of texts."""
    job = CorpusSizeJob(spark, inputs.new_output_path(spark, "document-count"))
    replayer = LogReplayer(spark)
    texts = replayer.stream(
        read_table(spark, data_dir, "text_messages").select("seq", "doc_key")
    )
    for _ in replayer.releases():
        job.start(texts).awaitTermination()
    return job.current()


STREAM_DOCUMENT_COUNT_SQL = "SELECT count(doc_key) AS document_count FROM text_messages"


def stream_current_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep document frequencies in sync with the index, retracting the terms of superseded versions."""
    job = VocabularyJob(spark, inputs.new_output_path(spark, "vocabulary"))
    replay(read_table(spark, data_dir, "text_messages"), job)
    return job.vocabulary.read()


STREAM_CURRENT_VOCABULARY_SQL = f"""{sql.WEIGHTS}
SELECT term, count(*) AS df, sum(term_count)::BIGINT AS occurrences FROM postings GROUP BY term
"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert the first time a document contains all terms of a saved search."""
    job = AlertJob(
        spark,
        inputs.new_output_path(spark, "alerts"),
        read_table(spark, data_dir, "saved_searches"),
    )
    replay(read_table(spark, data_dir, "text_messages"), job)
    return job.alerts.read()


STREAM_SEARCH_ALERTS_SQL = f"""
SELECT search_id, doc_key, min(seq) AS seq
FROM (SELECT seq, doc_key, {sql.terms("text")} AS words FROM text_messages WHERE doc_key IS NOT NULL)
    JOIN (SELECT search_id, {sql.terms("search_text")} AS wanted FROM saved_searches) ON list_has_all(words, wanted)
WHERE len(wanted) > 0 GROUP BY ALL
"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the envelope stream into hourly message counts, pointer counts and inline bytes."""
    job = TrafficJob(spark, inputs.new_output_path(spark, "traffic"))
    replay(read_table(spark, data_dir, "envelope_messages"), job)
    return job.totals.read()


STREAM_HOURLY_TRAFFIC_SQL = """
SELECT topic, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_messages,
       count(payload) AS n_inline, count(payload_uri) FILTER (payload IS NULL) AS n_pointers,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS inline_bytes
FROM (SELECT DISTINCT * FROM envelope_messages) GROUP BY ALL
"""


def stream_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match URI messages to the text loader's output to measure load latency and detect overdue loads."""
    replayer = LogReplayer(spark)
    columns = ("seq", "doc_key", "sent_at")
    events = LatencyJob.events(
        replayer.stream(read_table(spark, data_dir, "uri_messages").select(*columns)),
        replayer.stream(
            inputs.read_topic_envelopes(spark, data_dir, inputs.TEXTS).select(*columns)
        ),
    )
    job = LatencyJob(spark, inputs.new_output_path(spark, "latency"))
    for _ in replayer.releases():
        drain(job, events)
    return job.latencies.read()


STREAM_LOAD_LATENCY_SQL = """
SELECT announced.seq, announced.doc_key, loaded.seq AS delivery_seq,
       epoch_us(loaded.sent_at) - epoch_us(announced.sent_at) AS latency_us
FROM uri_messages AS announced LEFT JOIN envelope_messages AS loaded
    ON loaded.topic = 'texts' AND loaded.doc_key = announced.doc_key
    AND loaded.sent_at BETWEEN announced.sent_at AND announced.sent_at + INTERVAL 10 MINUTES
WHERE announced.doc_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY announced.seq ORDER BY loaded.sent_at, loaded.seq) = 1
"""
