"""Queries that build the inverted index and run saved searches against the current corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.jobs.index import write_inverted_index
from termtide.operators.search import find_phrases, rank_by_bm25, rank_by_cosine
from termtide.plans import inputs, sql
from termtide.sources.dataset import read_table

_SEARCH_TERMS = f"(SELECT search_id, unnest({sql.terms('search_text')}) AS term FROM saved_searches)"
_BEST_TEN = """
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_key) AS place,
       doc_key, score
FROM matches QUALIFY place <= 10
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index as ordered blocks of 128 postings."""
    return write_inverted_index(
        inputs.current_corpus(spark, data_dir),
        inputs.new_output_path(spark, "inverted-index"),
    )


INVERTED_INDEX_SQL = f"""{sql.WEIGHTS}
SELECT term, block_no, df, list(seq ORDER BY seq) AS seqs, list(term_count ORDER BY seq) AS term_counts
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY seq) - 1) // 128 AS block_no FROM weights)
GROUP BY ALL
"""


def search_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each saved search, ranked by TF-IDF cosine similarity."""
    return rank_by_cosine(
        inputs.current_corpus(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
        n=10,
    )


SEARCH_TFIDF_SQL = f"""{sql.WEIGHTS}, units AS (
    SELECT doc_key, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_key)) AS unit
    FROM weights WHERE weight > 0
), asked AS (
    SELECT search_id, term, sum(ln(size / df)) AS weight
    FROM {_SEARCH_TERMS} JOIN (SELECT DISTINCT term, size, df FROM weights WHERE df < size) USING (term) GROUP BY ALL
), matches AS (
    SELECT search_id, doc_key, sum(unit * weight / length) AS score
    FROM (SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY search_id)) AS length FROM asked)
        JOIN units USING (term)
    GROUP BY ALL
) {_BEST_TEN}"""


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each saved search, ranked by BM25."""
    return rank_by_bm25(
        inputs.current_corpus(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
        n=10,
    )


SEARCH_BM25_SQL = f"""{sql.WEIGHTS}, lengths AS (
    SELECT doc_key, len(words) / avg(len(words)) OVER () AS relative FROM corpus
), matches AS (
    SELECT search_id, doc_key,
           sum(ln(1 + (size - df + 0.5) / (df + 0.5))
               * 2.2 * term_count / (term_count + 1.2 * (0.25 + 0.75 * relative))) AS score
    FROM (SELECT DISTINCT * FROM {_SEARCH_TERMS}) JOIN weights USING (term) JOIN lengths USING (doc_key)
    GROUP BY ALL
) {_BEST_TEN}"""


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current documents that contain a saved search as a phrase."""
    return find_phrases(
        inputs.current_corpus(spark, data_dir),
        read_table(spark, data_dir, "saved_searches"),
    )


SEARCH_PHRASES_SQL = f"""{sql.WEIGHTS}, phrases AS (
    SELECT search_id, {sql.terms("search_text")} AS phrase FROM saved_searches
), starts AS (
    SELECT doc_key, index, list(term) OVER (
        PARTITION BY doc_key ORDER BY index
        ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(phrase)), 0) FROM phrases) FOLLOWING) AS following
    FROM (SELECT doc_key, unnest(range(len(words))) AS index, unnest(words) AS term FROM corpus)
)
SELECT search_id, doc_key, count(*) AS hits, min(index) AS first_index
FROM phrases JOIN starts ON phrase[1] = following[1] WHERE following[: len(phrase)] = phrase
GROUP BY ALL
"""
