"""Standalone queries for each stage of online TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.jobs.messages import deduplicate_messages
from termtide.operators.profiles import summarize_terms, term_occurrences
from termtide.operators.ranking import greatest_per_key
from termtide.operators.scoring import OnlineScorer, filter_keyed_messages
from termtide.operators.stale_counts import (
    RecordScorer,
    score_with_lag,
    with_published_count,
)
from termtide.plans import inputs, sql
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text into terms, preserving order and duplicates."""
    return term_occurrences(
        ensure_min_partitions(
            read_table(spark, data_dir, "text_messages").select("seq", "text")
        )
    )


EXTRACT_TERMS_SQL = f"""
SELECT seq, unnest(range(len(words))) AS term_index, unnest(words) AS term
FROM (SELECT seq, {sql.terms("text")} AS words FROM text_messages)
"""


def arrival_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, distinct and maximum term counts per text, including texts that are not scored."""
    return summarize_terms(
        ensure_min_partitions(
            read_table(spark, data_dir, "text_messages").select(
                "seq", "doc_key", "text"
            )
        )
    )


ARRIVAL_TERM_SUMMARY_SQL = f"""
SELECT seq, doc_key, len(words) AS n_terms, len(list_distinct(words)) AS n_distinct,
       coalesce(list_max(map_values(list_histogram(words))), 0)::BIGINT AS max_term_count
FROM (SELECT seq, doc_key, {sql.terms("text")} AS words FROM text_messages)
"""


def running_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running document count across all topics, as a changelog of the corpus size."""
    return (
        inputs.text_scorer(spark, data_dir)
        .document_counts()
        .select("seq", "doc_key", "document_count")
    )


RUNNING_DOCUMENT_COUNT_SQL = (
    f"{sql.TEXT_SCORES} SELECT seq, doc_key, document_count FROM arrivals"
)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term frequencies normalized by each text's maximum term count, with the corpus size on arrival."""
    frequencies = inputs.text_scorer(spark, data_dir).term_frequencies()
    return frequencies.select(
        "seq", "term", "doc_key", "term_count", "tf", "document_count"
    )


TERM_FREQUENCIES_SQL = f"{sql.TEXT_SCORES} SELECT seq, term, doc_key, term_count, tf, document_count FROM scores"


def running_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running document frequency and IDF of each text's terms as of its arrival."""
    return (
        inputs.text_scorer(spark, data_dir).scores().select("seq", "term", "df", "idf")
    )


RUNNING_DOCUMENT_FREQUENCY_SQL = f"{sql.TEXT_SCORES} SELECT seq, term, df, ln(document_count / df) AS idf FROM scores"


def most_important_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's top-scoring term across all versions, with the earliest ``seq`` that reached that score."""
    top_terms = (
        inputs.text_scorer(spark, data_dir)
        .best_terms()
        .select("doc_key", "term", "tf_idf", "seq")
    )
    with_tiebreaker = top_terms.withColumn("earliness", F.bitwise_not("seq"))
    return greatest_per_key(
        with_tiebreaker, ["doc_key"], ["tf_idf", "term", "earliness"]
    ).drop("earliness")


MOST_IMPORTANT_TERM_SQL = f"{sql.TEXT_SCORES} SELECT doc_key, term, tf_idf, seq FROM scores {sql.top_term_clause('doc_key')}"


def score_corpus_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a static corpus table in ID order and return each document's top-scoring term on arrival."""
    scorer = OnlineScorer(read_table(spark, data_dir, "documents"), order=["doc_id"])
    return scorer.best_terms().select("doc_id", "term", "tf_idf")


SCORE_CORPUS_TABLE_SQL = f"""{sql.online_score_ctes("SELECT doc_id, text FROM documents", order="doc_id")}
SELECT doc_id, term, tf_idf FROM scores {sql.top_term_clause("doc_id")}
"""


def score_merged_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the text and document logs as one corpus and return each message's top-scoring term."""
    texts = read_table(spark, data_dir, "text_messages").select(
        F.lit("text").alias("source"), "seq", "doc_key", "text"
    )
    records = deduplicate_messages(read_table(spark, data_dir, "document_messages"))
    merged = texts.union(
        records.select(F.lit("document"), "seq", "doc_key", "document.text")
    )
    top_terms = OnlineScorer(
        filter_keyed_messages(merged), order=["seq", "source"]
    ).best_terms(keep_termless=True)
    return top_terms.select(
        "source", "seq", "doc_key", "document_count", "term", "tf_idf"
    )


_MERGED = f"""
    SELECT 'text' AS source, seq, doc_key, text FROM text_messages WHERE doc_key IS NOT NULL
    UNION ALL SELECT 'document', seq, doc_key, text FROM {sql.RECORDS}
"""
SCORE_MERGED_INPUTS_SQL = f"""{sql.online_score_ctes(_MERGED, order="seq, source")}
SELECT source, seq, doc_key, document_count, term, tf_idf
FROM arrivals LEFT JOIN (SELECT document_count, term, tf_idf FROM scores {sql.top_term_clause("document_count")})
    USING (document_count)
"""


def attach_published_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each text to the latest published corpus size, adding one for the text itself."""
    texts = read_table(spark, data_dir, "text_messages").select(
        "seq", "doc_key", "received_at"
    )
    texts_with_counts = with_published_count(
        texts, read_table(spark, data_dir, "count_messages")
    )
    return texts_with_counts.select(
        "seq", "doc_key", "count_seq", F.col("seen_count").alias("document_count")
    )


ATTACH_PUBLISHED_COUNT_SQL = """
SELECT seq, doc_key, count_seq, coalesce(published, 0) + 1 AS document_count
FROM text_messages ASOF LEFT JOIN (
    SELECT published_at, max(seq) AS count_seq, arg_max(document_count, seq) AS published
    FROM count_messages GROUP BY ALL
) ON received_at >= published_at
"""


def repair_stale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score term-frequency records, correcting stale corpus sizes to prevent negative scores."""
    scores = RecordScorer(read_table(spark, data_dir, "term_messages")).scores()
    return scores.select("seq", "doc_key", "term", "df", "n_effective", "tf_idf")


REPAIR_STALE_COUNTS_SQL = """
SELECT seq, doc_key, term, df, max(greatest(document_count, df)) OVER (ORDER BY seq) AS n_effective,
       tf * ln(n_effective / df) AS tf_idf
FROM (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM term_messages)
"""


def score_with_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with both published and exact corpus sizes to measure the error caused by publication lag."""
    scores = score_with_lag(
        inputs.read_text_arrivals(spark, data_dir),
        read_table(spark, data_dir, "count_messages"),
    )
    return scores.select("seq", "term", "n_effective", "tf_idf", "exact_tf_idf")


SCORE_WITH_PUBLISHED_COUNTS_SQL = f"""{sql.TEXT_SCORES}
SELECT seq, term, max(greatest(seen.document_count, df)) OVER (ORDER BY seq, term) AS n_effective,
       tf * ln(n_effective / df) AS tf_idf, scores.tf_idf AS exact_tf_idf
FROM scores JOIN ({ATTACH_PUBLISHED_COUNT_SQL}) AS seen USING (seq)
"""
