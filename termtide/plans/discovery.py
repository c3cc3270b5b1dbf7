"""Queries for object discovery and validation of published URIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.jobs.discover import Manifest, discover, discover_from_inventory
from termtide.operators.inventory import (
    find_changed_objects,
    check_announcements,
    folder_sizes,
    reconcile,
)
from termtide.plans import inputs, sql
from termtide.sources.dataset import read_table
from termtide.sources.scratch import materialize


def discover_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text files under the corpus path and write their URIs as a manifest."""
    store = inputs.bucket_store(spark, data_dir)
    output_path = inputs.new_output_path(spark, "uris")
    return (
        discover(spark, store, inputs.CORPUS_PATH, output_path, inputs.TEXT_FILES)
        .read()
        .select("doc_key", "uri")
    )


DISCOVER_OBJECTS_SQL = rf"""
SELECT uri AS doc_key, uri FROM {sql.OBJECTS}
WHERE bucket = 'library.example' AND starts_with(object_key, 'corpus/') AND regexp_matches(object_key, '\.txt$')
"""


def discover_many_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all discovery requests in one pass over the store, writing one manifest per output topic."""
    objects = read_table(spark, data_dir, "bucket_objects")
    requests = read_table(spark, data_dir, "discovery_runs")
    return discover_from_inventory(
        objects, requests, inputs.new_output_path(spark, "manifests")
    )


DISCOVER_MANY_PATHS_SQL = f"""
SELECT run_id, output_topic, uri
FROM discovery_runs JOIN {sql.OBJECTS} ON bucket = regexp_extract(source_path, '^s3://([^/]+)', 1)
WHERE starts_with(uri, source_path) AND try(regexp_matches(object_key, coalesce(key_filter, '')))
"""


def discover_changed_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish URIs only for text files that are new or were modified since they were last published."""
    objects = read_table(spark, data_dir, "bucket_objects")
    uri_messages = read_table(spark, data_dir, "uri_messages")
    changed = materialize(
        find_changed_objects(objects, uri_messages, inputs.TEXT_FILES)
    )
    Manifest(spark, inputs.new_output_path(spark, "uris")).announce(changed)
    return changed


DISCOVER_CHANGED_OBJECTS_SQL = rf"""
SELECT uri, if(count(seq) = 0, 'new', 'modified') AS reason, count(seq) AS announcements
FROM {sql.OBJECTS} LEFT JOIN uri_messages USING (uri)
WHERE regexp_matches(object_key, '\.txt$')
GROUP BY uri, modified_at HAVING count(seq) = 0 OR modified_at > max(sent_at)
"""


def validate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each published URI into bucket and key, and flag those that would make a strict loader fail."""
    objects = read_table(spark, data_dir, "bucket_objects").withColumn(
        "readable", F.col("content").isNotNull()
    )
    return check_announcements(read_table(spark, data_dir, "uri_messages"), objects)


VALIDATE_MANIFEST_SQL = """
WITH announced AS (
    SELECT seq, uri,
           nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 1), '') AS bucket,
           nullif(regexp_extract(uri, '(?s)^s3://([^/]+)/(.+)$', 2), '') AS object_key,
           uri IS NOT NULL AND seq > min(seq) OVER (PARTITION BY uri) AS repeated
    FROM uri_messages
)
SELECT seq, bucket, object_key,
       CASE WHEN uri IS NULL THEN 'no_uri' WHEN bucket IS NULL THEN 'malformed'
            WHEN size_bytes IS NULL THEN 'missing' WHEN content IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
       size_bytes, repeated
FROM announced LEFT JOIN bucket_objects USING (bucket, object_key)
"""


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the store before a load by counting objects, bytes and oversized objects under each folder."""
    return folder_sizes(
        read_table(spark, data_dir, "bucket_objects"), inputs.MAX_INLINE_BYTES
    )


FOLDER_INVENTORY_SQL = """
SELECT bucket, left(object_key, cut) AS folder, count(*) AS n_objects, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS max_bytes, count(*) FILTER (size_bytes > 4096) AS n_oversized
FROM (SELECT * EXCLUDE (content), unnest(range(length(object_key) + 1)) AS cut FROM bucket_objects)
WHERE cut = 0 OR object_key[cut] = '/'
GROUP BY ALL
"""


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile URI messages with both loaders' outputs to find undelivered or stale keys."""
    return reconcile(
        read_table(spark, data_dir, "uri_messages"),
        inputs.read_topic_envelopes(spark, data_dir, inputs.TEXTS),
        inputs.read_topic_envelopes(spark, data_dir, inputs.DOCUMENTS),
    )


RECONCILE_LOADS_SQL = """
WITH messages AS (
    SELECT doc_key, seq, sent_at, 'uris' AS topic FROM uri_messages
    UNION SELECT doc_key, seq, sent_at, topic FROM envelope_messages WHERE topic IN ('texts', 'documents')
)
SELECT doc_key, count(*) FILTER (topic = 'uris') AS announced, count(*) FILTER (topic = 'texts') AS n_texts,
       count(*) FILTER (topic = 'documents') AS n_documents,
       CASE WHEN announced = 0 THEN 'unannounced'
            WHEN n_texts = 0 AND n_documents = 0 THEN 'undelivered'
            WHEN n_texts = 0 OR n_documents = 0 THEN 'partial'
            WHEN max(sent_at) FILTER (topic = 'uris') > least(
                max(sent_at) FILTER (topic = 'texts'), max(sent_at) FILTER (topic = 'documents')) THEN 'behind'
            ELSE 'current' END AS status
FROM messages WHERE doc_key IS NOT NULL GROUP BY doc_key
"""
