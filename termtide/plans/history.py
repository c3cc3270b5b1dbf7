"""Reports on the text message log: changes between document versions and daily corpus trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide.operators.profiles import (
    daily_growth,
    daily_leading_terms,
    leading_documents,
    bucket_by_length,
)
from termtide.operators.scoring import top_terms
from termtide.operators.versions import (
    compare_versions,
    find_outdated_terms,
    top_term_changelog,
)
from termtide.plans import inputs, sql
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table


def top_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-term changelog: every message that set a new maximum ``(tf_idf, term)`` for its key."""
    return top_term_changelog(inputs.text_scorer(spark, data_dir).best_terms())


TOP_TERM_CHANGES_SQL = f"""{sql.TEXT_SCORES}, best AS (
    SELECT seq, doc_key, term, tf_idf FROM scores {sql.top_term_clause("seq")}
), raised AS (
    SELECT * FROM best
    QUALIFY coalesce(struct_pack(tf_idf, term) > max(struct_pack(tf_idf, term)) OVER (
        PARTITION BY doc_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT *, lag(term) OVER (PARTITION BY doc_key ORDER BY seq) AS previous_term FROM raised
"""


def outdated_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose top term no longer occurs in their latest text."""
    top_term_per_key = top_terms(inputs.text_scorer(spark, data_dir).best_terms())
    return find_outdated_terms(
        top_term_per_key, read_table(spark, data_dir, "text_messages")
    )


OUTDATED_TOP_TERMS_SQL = f"""{sql.TEXT_SCORES}
SELECT doc_key, term, tf_idf, latest_seq
FROM (SELECT * FROM scores {sql.top_term_clause("doc_key")}) JOIN (
    SELECT doc_key, max(seq) AS latest_seq, arg_max(text, seq) AS text
    FROM arrivals WHERE text IS NOT NULL GROUP BY doc_key
) USING (doc_key)
WHERE NOT list_contains({sql.terms("text")}, term)
"""


def online_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the messages whose top term would change if they were rescored against the current corpus."""
    return inputs.text_scorer(spark, data_dir).drift()


ONLINE_SCORE_DRIFT_SQL = f"""{sql.TEXT_SCORES}, rescored AS (
    SELECT *, tf * ln((SELECT count(*) FROM arrivals) / count(*) OVER (PARTITION BY term)) AS today FROM scores
)
SELECT seq, doc_key, arg_max(term, (tf_idf, term)) AS online_term, max(tf_idf) AS online_score,
       arg_max(term, (today, term)) AS final_term, max(today) AS final_score, online_term != final_term AS changed
FROM rescored GROUP BY seq, doc_key
"""


def resend_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent text with its previous version to distinguish edits from duplicates."""
    return compare_versions(read_table(spark, data_dir, "text_messages"))


RESEND_TERM_CHANGES_SQL = f"""
WITH versions AS (
    SELECT seq, doc_key, text, list_distinct({sql.terms("text")}) AS words
    FROM text_messages WHERE doc_key IS NOT NULL AND text IS NOT NULL
), pairs AS (
    SELECT *, lag(seq) OVER earlier AS previous_seq, len(lag(words) OVER earlier) AS previous_size,
           len(list_intersect(words, lag(words) OVER earlier)) AS kept, text = lag(text) OVER earlier AS identical
    FROM versions WINDOW earlier AS (PARTITION BY doc_key ORDER BY seq)
)
SELECT seq, doc_key, previous_seq, len(words) - kept AS added, previous_size - kept AS removed, kept, identical
FROM pairs WHERE previous_seq IS NOT NULL
"""


def top_documents_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring documents for each term."""
    top_documents = leading_documents(inputs.text_scorer(spark, data_dir).scores(), n=3)
    return top_documents.select("term", "place", "doc_key", "tf_idf")


TOP_DOCUMENTS_PER_TERM_SQL = f"""{sql.TEXT_SCORES}
SELECT term, row_number() OVER (PARTITION BY term ORDER BY round(tf_idf, 9) DESC, doc_key) AS place, doc_key, tf_idf
FROM (SELECT term, doc_key, max(tf_idf) AS tf_idf FROM scores GROUP BY ALL) QUALIFY place <= 3
"""


def daily_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per day by total online TF-IDF."""
    ranked_terms = daily_leading_terms(inputs.read_text_arrivals(spark, data_dir), n=20)
    return ranked_terms.select("sent_day", "place", "term", "total_score", "n_arrivals")


DAILY_TOP_TERMS_SQL = f"""{sql.TEXT_SCORES}, totals AS (
    SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_day, term, sum(tf_idf) AS total_score, count(*) AS n_arrivals
    FROM scores GROUP BY ALL
)
SELECT sent_day, row_number() OVER (PARTITION BY sent_day ORDER BY round(total_score, 6) DESC, term DESC) AS place,
       term, total_score, n_arrivals
FROM totals QUALIFY place <= 20
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily corpus and vocabulary growth, for sizing a scorer whose state never expires."""
    return daily_growth(
        ensure_min_partitions(inputs.read_text_arrivals(spark, data_dir))
    )


VOCABULARY_GROWTH_SQL = f"""{sql.TEXT_SCORES}, days AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, count(DISTINCT seq) AS n_arrivals,
           count(term) AS new_terms
    FROM arrivals LEFT JOIN (SELECT seq, term FROM scores WHERE df = 1) USING (seq) GROUP BY ALL
)
SELECT *, (sum(n_arrivals) OVER (ORDER BY received_day))::BIGINT AS corpus_size,
       (sum(new_terms) OVER (ORDER BY received_day))::BIGINT AS vocabulary_size
FROM days
"""


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count texts, characters and bytes by topic and length bucket."""
    return bucket_by_length(read_table(spark, data_dir, "text_messages"), "topic")


LENGTH_HISTOGRAM_SQL = """
SELECT topic,
       CASE WHEN text IS NULL THEN -1 WHEN text = '' THEN 0
            ELSE pow(2, floor(log2(length(text))))::BIGINT END AS min_chars,
       count(*) AS n_texts, coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
       coalesce(sum(strlen(text)), 0)::BIGINT AS total_bytes
FROM text_messages GROUP BY ALL
"""
