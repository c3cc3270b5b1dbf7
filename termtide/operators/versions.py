"""Change tracking and deduplication for documents with multiple versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.text import distinct_terms, terms
from termtide.operators.blocks import with_preceding_max
from termtide.operators.corpus import get_latest_documents, filter_document_versions
from termtide.operators.ranking import latest_per_key
from termtide.session import get_parallelism
from termtide.sources.scratch import materialize


def top_term_changelog(best_terms: DataFrame) -> DataFrame:
    """Return the messages whose top term outranks all earlier ones for their key, with the ``previous_term``."""
    best_terms = materialize(best_terms.select("seq", "doc_key", "term", "tf_idf"))
    rank_key = F.struct("tf_idf", "term")
    history = with_preceding_max(best_terms, ["doc_key"], ["seq"], rank_key)
    changes = history.filter(
        F.col("preceding").isNull() | (rank_key > F.col("preceding"))
    )
    return changes.withColumn("previous_term", F.col("preceding.term")).drop(
        "preceding"
    )


def find_outdated_terms(top_terms: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the top terms missing from their key's latest text, with that text's ``latest_seq``."""
    latest = get_latest_documents(messages).withColumnRenamed("seq", "latest_seq")
    return (
        top_terms.join(latest, "doc_key")
        .filter(~F.array_contains(terms("text"), F.col("term")))
        .drop("text")
    )


def compare_versions(messages: DataFrame) -> DataFrame:
    """Count the distinct terms ``added``, ``removed`` and ``kept`` between consecutive versions of each document."""
    versions = filter_document_versions(messages)
    seq_pairs = with_preceding_max(
        versions.drop("text"), ["doc_key"], ["seq"], F.col("seq")
    )
    seq_pairs = seq_pairs.filter(F.col("preceding").isNotNull()).withColumnRenamed(
        "preceding", "previous_seq"
    )

    # Join texts on seq, which is unique, so the versions of a hot key are compared in parallel.
    texts = (
        versions.select("seq", "text")
        .repartition(get_parallelism(messages.sparkSession), "seq")
        .hint("merge")
    )
    pairs = seq_pairs.join(
        texts.toDF("previous_seq", "previous_text"), "previous_seq"
    ).join(texts, "seq")
    pairs = pairs.withColumns(
        {"new": distinct_terms("text"), "old": distinct_terms("previous_text")}
    )
    pairs = pairs.withColumn(
        "kept", F.size(F.array_intersect("new", "old")).cast("long")
    )
    return pairs.select(
        "seq",
        "doc_key",
        "previous_seq",
        (F.size("new") - F.col("kept")).alias("added"),
        (F.size("old") - F.col("kept")).alias("removed"),
        "kept",
        (F.col("text") == F.col("previous_text")).alias("identical"),
    )


def filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest incoming row per key, unless a row with an equal or higher ``seq`` is already stored."""
    stored_versions = stored.select("doc_key", F.col("seq").alias("stored_seq"))
    joined = latest_per_key(incoming).join(stored_versions, "doc_key", "left")
    return joined.filter("stored_seq IS NULL OR seq > stored_seq").drop("stored_seq")
