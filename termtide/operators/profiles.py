"""Data profiling for a log of texts: length distribution, term statistics and growth over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.text import term_counts, terms
from termtide.functions.times import utc_day
from termtide.operators.ranking import desc_rounded, sum_per_key, top_per_group
from termtide.operators.scoring import OnlineScorer, explode_term_counts, explode_terms


def term_occurrences(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``term`` occurrence, with a zero-based ``term_index``."""
    exploded = texts.select(
        "*", F.posexplode(terms("text")).alias("term_index", "term")
    ).drop("text")
    return exploded.withColumn("term_index", F.col("term_index").cast("long"))


def summarize_terms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``n_terms``, ``n_distinct`` and ``max_term_count``."""
    counts = F.col("counts")
    zero = F.lit(0).cast("long")
    summary = {
        "n_terms": F.aggregate(counts, zero, lambda total, count: total + count),
        "n_distinct": F.size(counts).cast("long"),
        "max_term_count": F.coalesce(F.array_max(counts), zero),
    }
    with_counts = texts.withColumn("counts", term_counts("text")["term_count"])
    return with_counts.withColumns(summary).drop("text", "counts")


def bucket_by_length(texts: DataFrame, *keys: str) -> DataFrame:
    """Count texts, characters and bytes per power-of-two length bucket (0 for empty texts, -1 for nulls)."""
    length = F.length("text").cast("long")
    power_of_two = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(length)) - 1
    )
    min_chars = F.when(length.isNull(), -1).when(length == 0, 0).otherwise(power_of_two)
    return texts.groupBy(*keys, min_chars.alias("min_chars")).agg(
        F.count("*").alias("n_texts"),
        F.coalesce(F.sum(length), F.lit(0)).alias("total_chars"),
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("total_bytes"),
    )


def build_vocabulary(arrivals: DataFrame) -> DataFrame:
    """Return each term's ``df``, total ``occurrences``, and the first and last ``seq`` containing it."""
    postings = explode_term_counts(arrivals.select("seq", "text"))
    return postings.groupBy("term").agg(
        F.count("*").alias("df"),
        F.sum("term_count").alias("occurrences"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def daily_growth(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and new terms per UTC day of ``received_at``, with running totals."""
    dated = arrivals.select("seq", utc_day("received_at").alias("received_day"), "text")
    first_seen = (
        explode_terms(dated)
        .groupBy("term")
        .agg(F.min_by("received_day", "seq").alias("received_day"))
    )
    events = dated.select(
        "received_day", F.lit(1).alias("n_arrivals"), F.lit(0).alias("new_terms")
    )
    daily_counts = sum_per_key(
        events.union(first_seen.select("received_day", F.lit(0), F.lit(1))),
        ["received_day"],
    )
    # An unpartitioned window is safe here because there is only one row per day.
    window = Window.orderBy("received_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_counts.withColumns(
        {
            "corpus_size": F.sum("n_arrivals").over(window),
            "vocabulary_size": F.sum("new_terms").over(window),
        }
    )


def daily_leading_terms(arrivals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` terms by total online TF-IDF for each UTC day of ``sent_at``."""
    scores = OnlineScorer(
        arrivals.select("seq", utc_day("sent_at").alias("sent_day"), "text")
    ).scores()
    totals = scores.groupBy("sent_day", "term")
    totals = totals.agg(
        F.sum("tf_idf").alias("total_score"), F.count("*").alias("n_arrivals")
    )
    return top_per_group(
        totals,
        ["sent_day"],
        [desc_rounded("total_score", decimals=6), F.desc("term")],
        n,
    )


def leading_documents(scores: DataFrame, n: int) -> DataFrame:
    """Return each term's top ``n`` document keys, ranked by maximum TF-IDF across all versions."""
    max_scores = scores.groupBy("term", "doc_key").agg(F.max("tf_idf").alias("tf_idf"))
    return top_per_group(
        max_scores, ["term"], [desc_rounded("tf_idf"), F.asc("doc_key")], n
    )
