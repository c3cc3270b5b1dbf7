"""End-to-end pipelines from a bucket or a stream of URIs to scores, text lengths and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.chains import index_bucket, score_bucket, score_requests
from termtide.jobs.discover import with_run_id
from termtide.plans import inputs, sql
from termtide.plans.discovery import DISCOVER_MANY_PATHS_SQL
from termtide.sources.dataset import read_table
from termtide.streaming.replay import LogReplayer
from termtide.streaming.system import StreamingPipeline

_TEXT_FILES = rf"""
    SELECT uri AS doc_key, {sql.decode_utf8("content")} AS text FROM {sql.OBJECTS}
    WHERE bucket = 'library.example' AND content IS NOT NULL AND regexp_matches(object_key, '\.txt$')
"""


def bucket_to_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the corpus, load it as offloaded records, score it and return each document's top term."""
    store = inputs.bucket_store(spark, data_dir)
    payloads = inputs.new_payload_store(spark)
    output_path = inputs.new_output_path(spark, "chain")
    scorer = score_bucket(
        spark, store, inputs.CORPUS_PATH, output_path, payloads, inputs.TEXT_FILES
    )
    return scorer.most_important_terms.read()


BUCKET_TO_TOP_TERMS_SQL = f"""
{sql.online_score_ctes(_TEXT_FILES + "AND starts_with(object_key, 'corpus/')", order="doc_key")}
SELECT doc_key, term, tf_idf FROM scores {sql.top_term_clause("doc_key")}
"""


def bucket_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover a bucket's text files, load them as texts and records, index them and report their lengths."""
    store = inputs.bucket_store(spark, data_dir)
    payloads = inputs.new_payload_store(spark)
    output_path = inputs.new_output_path(spark, "chain")
    index_job, length_job = index_bucket(
        spark, store, inputs.LIBRARY_PATH, output_path, payloads, inputs.TEXT_FILES
    )
    joined = index_job.index.read().join(length_job.lengths.read(), ["doc_key", "seq"])
    return joined.select("doc_key", "text", "n_chars")


BUCKET_TO_INDEX_SQL = (
    f"SELECT doc_key, text, length(text) AS n_chars FROM ({_TEXT_FILES})"
)


def discovery_runs_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all discovery requests through a shared loader and scorer, so a rediscovered object is counted again."""
    store = inputs.bucket_store(spark, data_dir)
    requests = read_table(spark, data_dir, "discovery_runs")
    uri_messages, scorer = score_requests(
        store, requests, inputs.new_output_path(spark, "chain")
    )
    scores = with_run_id(scorer.scores.read(), uri_messages)
    return scores.select("run_id", "doc_key", "term", "document_count", "tf_idf")


_DISCOVERED = f"""
    SELECT run_id, uri AS doc_key, {sql.decode_utf8("content")} AS text
    FROM ({DISCOVER_MANY_PATHS_SQL}) JOIN {sql.OBJECTS} USING (uri) WHERE content IS NOT NULL
"""
DISCOVERY_RUNS_TO_SCORES_SQL = f"""{sql.online_score_ctes(_DISCOVERED, order="run_id, doc_key")}
SELECT run_id, doc_key, term, document_count, tf_idf FROM scores
"""


def stream_uris_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of URIs once, fan out to the scoring, length and index jobs, and return a summary per key."""
    store = inputs.bucket_store(spark, data_dir)
    payloads = inputs.new_payload_store(spark)
    pipeline = StreamingPipeline(
        spark, inputs.new_output_path(spark, "system"), store, payloads
    )
    replayer = LogReplayer(spark)
    uri_stream = replayer.stream(read_table(spark, data_dir, "uri_messages"))
    for _ in replayer.releases():
        pipeline.drain(uri_stream)
    return pipeline.overview()


STREAM_URIS_TO_RESULTS_SQL = f"""{sql.online_score_ctes(f"SELECT * FROM {sql.LOADED_TEXTS} WHERE doc_key IS NOT NULL")}
SELECT * FROM (
    SELECT doc_key, count(*) AS arrivals, max(seq) AS last_seq, length(arg_max(text, seq)) AS n_chars
    FROM arrivals GROUP BY doc_key
) LEFT JOIN (SELECT doc_key, term, tf_idf FROM scores {sql.top_term_clause("doc_key")}) USING (doc_key)
"""
