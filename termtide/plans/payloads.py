"""Queries for payload offloading and resolution, and for log and payload store maintenance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.maintenance import (
    compact,
    offload_texts,
    plan_garbage_collection,
    repack,
    restore_values,
)
from termtide.operators.envelopes import compare_limits, value_sizes
from termtide.plans import inputs, sql
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table
from termtide.sources.kafka import RECORDS, from_kafka, to_kafka
from termtide.sources.payloads import resolve_envelopes

# (topic, table, schema, value column) for each log in the dataset.
_TOPICS = (
    ("uri", "uri_messages", schemas.URIS, "uri"),
    ("text", "text_messages", schemas.TEXTS, "text"),
    ("document", "document_messages", schemas.RECORDS, "document.text"),
    ("envelope", "envelope_messages", schemas.ENVELOPES, "payload"),
)


def offload_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offload large texts to a payload store and read each value back for verification."""
    texts = ensure_min_partitions(
        read_table(spark, data_dir, "text_messages").select("seq", "doc_key", "text")
    )
    payload_store = inputs.new_payload_store(spark)
    envelopes = offload_texts(
        texts, inputs.new_output_path(spark, inputs.TEXTS), payload_store
    )
    n_bytes, digest = _size_and_hash_columns()
    return resolve_envelopes(envelopes, payload_store.objects).select(
        "seq",
        "doc_key",
        n_bytes,
        F.col("payload_uri").isNotNull().alias("offloaded"),
        payload_store.key("payload_uri").alias("payload_key"),
        digest,
    )


OFFLOAD_PAYLOADS_SQL = """
SELECT seq, doc_key, strlen(text) AS n_bytes, coalesce(n_bytes > 4096, false) AS offloaded,
       if(offloaded, concat_ws('/', 'texts', sha256(text)[:2], sha256(text)), NULL) AS payload_key,
       sha256(text) AS value_sha256
FROM text_messages
"""


def resolve_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each envelope's value and flag dangling pointers."""
    envelopes = read_table(spark, data_dir, "envelope_messages")
    output_path = inputs.new_output_path(spark, "values")
    restored = restore_values(
        envelopes, output_path, inputs.blob_store(spark, data_dir)
    )
    return restored.select(
        "seq", "topic", "doc_key", "status", *_size_and_hash_columns()
    )


RESOLVE_PAYLOADS_SQL = f"""
SELECT seq, topic, doc_key,
       CASE WHEN payload IS NOT NULL THEN 'inline' WHEN payload_uri IS NULL THEN 'absent'
            WHEN value IS NOT NULL THEN 'fetched' ELSE 'missing' END AS status,
       octet_length(value) AS n_bytes, sha256(value) AS value_sha256
FROM {sql.RESOLVED_ENVELOPES}
"""


def repack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate envelopes to a new payload store with a 1024-byte inline limit and read each value back."""
    envelopes = read_table(spark, data_dir, "envelope_messages")
    output_path = inputs.new_output_path(spark, "envelopes")
    target_store = inputs.new_payload_store(spark, max_bytes=1024)
    repacked = repack(
        envelopes, output_path, inputs.blob_store(spark, data_dir), target_store
    )
    return resolve_envelopes(repacked, target_store.objects).select(
        "seq", "topic", "action", *_size_and_hash_columns()
    )


REPACK_ENVELOPES_SQL = f"""
SELECT seq, topic,
       CASE WHEN payload IS NOT NULL THEN if(octet_length(value) > 1024, 'offloaded', 'kept')
            WHEN payload_uri IS NULL THEN 'absent' WHEN value IS NULL THEN 'missing'
            ELSE if(octet_length(value) > 1024, 'moved', 'inlined') END AS action,
       octet_length(value) AS n_bytes, sha256(value) AS value_sha256
FROM {sql.RESOLVED_ENVELOPES}
"""


def compact_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the envelope log to the latest value per key without fetching any payload."""
    compacted = compact(
        read_table(spark, data_dir, "envelope_messages"),
        inputs.new_output_path(spark, "compacted"),
    )
    inline_bytes = F.octet_length("payload").cast("long").alias("inline_bytes")
    return compacted.select(
        "topic", "doc_key", "seq", "payload_uri", inline_bytes, "superseded"
    )


COMPACT_ENVELOPES_SQL = """
SELECT topic, doc_key, seq, payload_uri, octet_length(payload) AS inline_bytes,
       count(*) OVER (PARTITION BY topic, doc_key) - 1 AS superseded
FROM (SELECT DISTINCT * FROM envelope_messages)
WHERE doc_key IS NOT NULL AND (payload IS NOT NULL OR payload_uri IS NOT NULL)
QUALIFY seq = max(seq) OVER (PARTITION BY topic, doc_key)
"""


def unreferenced_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored payloads that no message references and flag those that are safe to delete."""
    envelopes = read_table(spark, data_dir, "envelope_messages")
    return plan_garbage_collection(
        envelopes,
        inputs.blob_sizes(spark, data_dir),
        inputs.new_output_path(spark, "deletion-list"),
    )


UNREFERENCED_PAYLOADS_SQL = """
SELECT payload_uri, octet_length(content) AS n_bytes,
       coalesce(written_at < (SELECT max(sent_at) FROM envelope_messages) - INTERVAL 24 HOURS, false) AS reclaimable
FROM payload_blobs ANTI JOIN envelope_messages USING (payload_uri)
"""


def offload_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages and bytes would be offloaded at each candidate size limit."""
    sizes = value_sizes(
        read_table(spark, data_dir, "envelope_messages"),
        inputs.blob_sizes(spark, data_dir),
    )
    return compare_limits(sizes, [0, 1024, 4096, 65536, 1_000_000])


OFFLOAD_LIMIT_REPORT_SQL = f"""
SELECT topic, max_bytes, count(*) AS n_values, count(*) FILTER (size > max_bytes) AS n_offloaded,
       sum(if(size > max_bytes, size, 0))::BIGINT AS offloaded_bytes,
       sum(if(size > max_bytes, 0, size))::BIGINT AS inline_bytes
FROM (
    SELECT topic, octet_length(value) AS size, unnest([0, 1024, 4096, 65536, 1000000])::BIGINT AS max_bytes
    FROM {sql.RESOLVED_ENVELOPES} WHERE value IS NOT NULL
)
GROUP BY ALL
"""


def broker_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each message type through Kafka records, one topic per type, and summarize the decoded values."""
    output_path = inputs.new_output_path(spark, "records")
    summaries = []
    for topic, table, schema, value_col in _TOPICS:
        to_kafka(read_table(spark, data_dir, table), schema).drop(
            "topic"
        ).write.parquet(f"{output_path}/topic={topic}")
        records = (
            spark.read.schema(RECORDS)
            .parquet(output_path)
            .filter(F.col("topic") == topic)
        )
        messages = from_kafka(records, [topic], schema).withColumn(
            "value", F.col(value_col).cast("binary")
        )
        pointer = (
            F.col("payload_uri")
            if schema == schemas.ENVELOPES
            else F.lit(None).alias("payload_uri")
        )
        columns = (
            F.col("topic").alias("source"),
            "seq",
            "doc_key",
            *_size_and_hash_columns(),
            pointer,
            "record_bytes",
        )
        summaries.append(messages.select(*columns))
    return reduce(DataFrame.union, summaries).distinct()


BROKER_ROUND_TRIP_SQL = """
SELECT DISTINCT source, seq, doc_key, octet_length(value) AS n_bytes, sha256(value) AS value_sha256, payload_uri,
       record_bytes
FROM (
    SELECT 'uri' AS source, seq, doc_key, encode(uri) AS value, NULL AS payload_uri, strlen(uri) AS record_bytes
    FROM uri_messages
    UNION ALL SELECT 'text', seq, doc_key, encode(text), NULL, strlen(text) FROM text_messages
    UNION ALL SELECT 'document', seq, doc_key, encode(document.text), NULL,
                     if(document.text IS NULL, NULL, strlen(to_json(document)::VARCHAR))
    FROM document_messages
    UNION ALL SELECT 'envelope', seq, doc_key, payload, if(payload IS NULL, payload_uri, NULL),
                     1 + coalesce(octet_length(payload), strlen(payload_uri))
    FROM envelope_messages
)
"""


def _size_and_hash_columns() -> tuple[Column, Column]:
    return F.octet_length("value").cast("long").alias("n_bytes"), F.sha2(
        "value", 256
    ).alias("value_sha256")
