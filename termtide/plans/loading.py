"""Queries that load objects from published URIs, in each of the four output formats and as a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.records import as_record
from termtide.functions.uris import object_uri
from termtide.jobs.load import LoadJob
from termtide.plans import inputs, sql
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table
from termtide.sources.payloads import PayloadStore
from termtide.streaming.replay import replay


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the object at each published URI as text."""
    return _load(spark, data_dir).messages.read().drop("origin")


LOAD_TEXTS_SQL = f"SELECT * FROM {sql.LOADED_TEXTS}"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the object at each published URI as a document record containing its text."""
    return _load(spark, data_dir, as_document=True).messages.read().drop("origin")


LOAD_DOCUMENTS_SQL = (
    f"SELECT seq, doc_key, struct_pack(text) AS document FROM {sql.LOADED_TEXTS}"
)


def load_texts_offloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load texts into envelopes, offloading large ones to the payload store, and read them back."""
    payloads = inputs.new_payload_store(spark)
    return _read_decoded_messages(_load(spark, data_dir, payloads=payloads)).select(
        "seq",
        "doc_key",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("uri").isNotNull().alias("offloaded"),
        payloads.key("uri").alias("payload_key"),
        "text",
    )


LOAD_TEXTS_OFFLOADED_SQL = f"""
SELECT seq, doc_key, strlen(text) AS n_bytes, n_bytes > 4096 AS offloaded,
       if(offloaded, concat_ws('/', 'texts', sha256(text)[:2], sha256(text)), NULL) AS payload_key, text
FROM {sql.LOADED_TEXTS}
"""


def load_documents_offloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records with an inline limit of 0 bytes, so that the log holds only pointers, and read them back."""
    payloads = inputs.new_payload_store(spark, max_bytes=0)
    decoded = _read_decoded_messages(
        _load(spark, data_dir, as_document=True, payloads=payloads)
    )
    return decoded.select(
        "seq",
        "doc_key",
        payloads.key("uri").alias("payload_key"),
        as_record(F.col("text")).alias("document"),
    )


def load_packed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load texts directly from the objects table, using a join instead of one request per object."""
    return _load_packed(spark, data_dir).messages.read().drop("origin")


LOAD_PACKED_TEXTS_SQL = LOAD_TEXTS_SQL


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loader's error output: each URI message that failed to load, with the reason."""
    return _load_packed(spark, data_dir).errors.read().drop("origin")


LOAD_REJECTIONS_SQL = f"""
SELECT seq, doc_key, uri,
       CASE WHEN uri IS NULL THEN 'no_uri'
            WHEN NOT regexp_matches(uri, '(?s)^(?:(?:s3a?|gs|hdfs|abfss?)://[^/]+|file:)/.') THEN 'malformed'
            WHEN bucket IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM uri_messages LEFT JOIN {sql.OBJECTS} USING (uri) WHERE content IS NULL
"""


def retry_rejected_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from a store missing the dataset's last two weeks of objects, then backfill it and retry failed loads."""
    objects = read_table(spark, data_dir, "bucket_objects").withColumn(
        "uri", object_uri()
    )
    is_before_cutoff = F.col("modified_at") < inputs.LAST_WEEK - timedelta(weeks=1)
    store = inputs.unpack_objects(objects.filter(is_before_cutoff))
    job = LoadJob(spark, inputs.new_output_path(spark, inputs.TEXTS), store)
    job.apply(read_table(spark, data_dir, "uri_messages"))
    store.put(ensure_min_partitions(objects.filter(~is_before_cutoff)))
    job.retry()

    results = job.errors.read().select("seq", "doc_key")
    for attempt, batch in enumerate(job.messages.deliveries(), start=1):
        loaded = job.messages.read_delivery(batch).select(
            "seq", "doc_key", F.lit(attempt).alias("attempt"), "text"
        )
        results = results.unionByName(loaded, allowMissingColumns=True)
    return results


RETRY_REJECTED_LOADS_SQL = f"""
SELECT seq, doc_key,
       CASE WHEN content IS NULL THEN NULL WHEN modified_at < TIMESTAMPTZ '2024-03-18 00:00:00+00' THEN 1
            ELSE 2 END AS attempt,
       {sql.decode_utf8("content")} AS text
FROM uri_messages LEFT JOIN {sql.OBJECTS} USING (uri)
"""


def stream_load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch objects as their URIs arrive, offloading large texts, with a restart between batches."""
    job = _create_load_job(spark, data_dir, payloads=inputs.new_payload_store(spark))
    replay(read_table(spark, data_dir, "uri_messages"), job)
    return _read_decoded_messages(job).select(
        "seq", "doc_key", F.col("uri").isNotNull().alias("offloaded"), "text"
    )


STREAM_LOAD_OBJECTS_SQL = f"SELECT seq, doc_key, strlen(text) > 4096 AS offloaded, text FROM {sql.LOADED_TEXTS}"


def _create_load_job(
    spark: SparkSession,
    data_dir: str,
    as_document: bool = False,
    payloads: PayloadStore | None = None,
) -> LoadJob:
    output_path = inputs.new_output_path(
        spark, inputs.DOCUMENTS if as_document else inputs.TEXTS
    )
    return LoadJob(
        spark, output_path, inputs.bucket_store(spark, data_dir), as_document, payloads
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    as_document: bool = False,
    payloads: PayloadStore | None = None,
) -> LoadJob:
    job = _create_load_job(spark, data_dir, as_document, payloads)
    job.apply(read_table(spark, data_dir, "uri_messages"))
    return job


def _load_packed(spark: SparkSession, data_dir: str) -> LoadJob:
    job = LoadJob(
        spark,
        inputs.new_output_path(spark, inputs.TEXTS),
        inputs.packed_store(spark, data_dir),
    )
    job.apply(read_table(spark, data_dir, "uri_messages"))
    return job


def _read_decoded_messages(job: LoadJob) -> DataFrame:
    return job.format.decode(job.messages.read())
