"""Batch and streaming queries for the text length and index jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.jobs.index import IndexJob, export_index
from termtide.jobs.measure import MeasureJob
from termtide.jobs.messages import MessageFormat
from termtide.operators.corpus import get_latest_documents
from termtide.plans import inputs, sql
from termtide.sources.dataset import read_table
from termtide.streaming.replay import replay


def compute_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each text, inline or offloaded, and report its length in characters."""
    job = _create_length_job(spark, data_dir)
    job.apply(inputs.read_topic_envelopes(spark, data_dir, inputs.TEXTS))
    return job.lengths.read().drop("origin")


MEASURE_TEXTS_SQL = f"""
SELECT seq, doc_key, n_chars, coalesce(doc_key, 'None') || ' has ' || n_chars || ' characters' AS line
FROM (
    SELECT seq, doc_key, length({sql.decode_utf8("value")}) AS n_chars
    FROM {sql.RESOLVED_ENVELOPES} WHERE topic = 'texts' AND value IS NOT NULL
)
"""


def stream_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incoming text's length exactly once, across redeliveries and restarts."""
    job = _create_length_job(spark, data_dir)
    replay(inputs.read_topic_envelopes(spark, data_dir, inputs.TEXTS), job)
    return job.lengths.read().drop("doc_key", "origin")


STREAM_MEASURE_TEXTS_SQL = f"SELECT seq, n_chars, line FROM ({MEASURE_TEXTS_SQL})"


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records from envelopes and upsert them, so that the index holds each key's latest version."""
    job = _create_index_job(spark, data_dir)
    job.apply(inputs.read_topic_envelopes(spark, data_dir, inputs.DOCUMENTS))
    return job.index.read()


INDEX_DOCUMENTS_SQL = f"""
SELECT doc_key, max(seq) AS seq, arg_max(text, seq) AS text
FROM {sql.PARSED_RECORDS} WHERE text IS NOT NULL GROUP BY doc_key
"""


def stream_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed documents, keeping the latest version per key across redeliveries and restarts."""
    job = _create_index_job(spark, data_dir)
    replay(inputs.read_topic_envelopes(spark, data_dir, inputs.DOCUMENTS), job)
    return job.index.read()


STREAM_INDEX_DOCUMENTS_SQL = INDEX_DOCUMENTS_SQL


def index_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's records into a snapshot, with a three-day overlap, and report the action per key."""
    records = read_table(spark, data_dir, "document_messages")
    job = IndexJob(spark, inputs.new_output_path(spark, "index"))
    job.apply(records.filter(F.col("sent_at") < inputs.LAST_WEEK), "snapshot")
    job.apply(
        records.filter(F.col("sent_at") >= inputs.LAST_WEEK - timedelta(days=3)),
        "update",
    )
    return job.changes_since("update")


INDEX_MERGE_UPDATES_SQL = f"""
SELECT doc_key, seq, text,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN seq > stored THEN 'updated' ELSE 'kept' END AS action
FROM (
    SELECT doc_key, max(seq) AS seq, arg_max(text, seq) AS text,
           max(seq) FILTER (sent_at < TIMESTAMPTZ '2024-03-25 00:00:00+00') AS stored
    FROM {sql.RECORDS} WHERE text IS NOT NULL GROUP BY doc_key
)
"""


def export_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest record per key as JSON Lines for a search engine, and read the files back."""
    records = read_table(spark, data_dir, "document_messages").withColumn(
        "text", F.col("document.text")
    )
    return export_index(
        get_latest_documents(records), inputs.new_output_path(spark, "export")
    ).read()


EXPORT_INDEX_FILES_SQL = f"""
SELECT doc_key AS id, max(seq) AS version, arg_max(text, seq) AS text
FROM {sql.RECORDS} WHERE text IS NOT NULL GROUP BY doc_key
"""


def _create_length_job(spark: SparkSession, data_dir: str) -> MeasureJob:
    message_format = MessageFormat(payloads=inputs.blob_store(spark, data_dir))
    return MeasureJob(spark, inputs.new_output_path(spark, "report"), message_format)


def _create_index_job(spark: SparkSession, data_dir: str) -> IndexJob:
    message_format = MessageFormat(
        as_document=True, payloads=inputs.blob_store(spark, data_dir)
    )
    return IndexJob(spark, inputs.new_output_path(spark, "index"), message_format)
