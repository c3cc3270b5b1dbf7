"""Schemas and reader for the tables in a dataset directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "bucket_objects": (
        "bucket STRING, object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP, content BINARY"
    ),
    "discovery_runs": "run_id BIGINT, source_path STRING, key_filter STRING, output_topic STRING",
    "uri_messages": "seq BIGINT, topic STRING, sent_at TIMESTAMP, doc_key STRING, uri STRING",
    "text_messages": (
        "seq BIGINT, topic STRING, sent_at TIMESTAMP, received_at TIMESTAMP, doc_key STRING, text STRING"
    ),
    "document_messages": "seq BIGINT, sent_at TIMESTAMP, doc_key STRING, document STRUCT<text: STRING>",
    "envelope_messages": (
        "seq BIGINT, topic STRING, sent_at TIMESTAMP, doc_key STRING, payload BINARY, payload_uri STRING"
    ),
    "payload_blobs": "payload_uri STRING, written_at TIMESTAMP, content BINARY",
    "term_messages": (
        "seq BIGINT, sent_at TIMESTAMP, term STRING, doc_key STRING, tf DOUBLE, document_count BIGINT"
    ),
    "count_messages": "seq BIGINT, published_at TIMESTAMP, document_count BIGINT",
    "subject_labels": "doc_key STRING, subject STRING",
    "saved_searches": "search_id BIGINT, search_text STRING",
    "documents": "doc_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
