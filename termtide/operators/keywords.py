"""Keyword analysis: top terms per folder, co-occurrence and document clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.uris import parent_folder
from termtide.operators.corpus import DOCUMENT_KEY_COLUMNS, Corpus
from termtide.operators.graphs import connected_components
from termtide.operators.joins import fits_broadcast, join_skewed
from termtide.operators.ranking import desc_rounded, top_per_group
from termtide.operators.scoring import idf
from termtide.sources.scratch import materialize


def top_terms_per_folder(documents: DataFrame, n: int) -> DataFrame:
    """Return each folder's top ``n`` terms by positive weight, averaged over all its documents."""
    corpus = Corpus(documents.withColumn("folder", parent_folder("doc_key")))
    # IDF is constant per term, so term frequencies can be summed per folder before applying it.
    sums = (
        corpus.postings()
        .groupBy("folder", "term")
        .agg(F.sum("tf").alias("tf"), F.count("*").alias("df"))
    )
    sums = materialize(sums)
    frequencies = sums.groupBy("term").agg(F.sum("df").alias("df"))
    folder_counts = materialize(
        documents.groupBy(parent_folder("doc_key").alias("folder")).count()
    )

    weights = join_skewed(sums.drop("df"), frequencies, ["term"], spread_by=["folder"])
    weights = join_skewed(weights, folder_counts, ["folder"], spread_by=["term"])
    means = weights.select(
        "folder",
        "term",
        (F.col("tf") * idf(corpus.size) / F.col("count")).alias("mean_weight"),
    )
    positive = means.filter(F.col("mean_weight") > 0)
    return top_per_group(
        positive, ["folder"], [desc_rounded("mean_weight"), F.desc("term")], n
    )


def keyword_cooccurrence(
    corpus: Corpus, n_keywords: int, min_support: int
) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_support`` documents, with their ``lift``."""
    lists = (
        corpus.keywords(n_keywords)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    lists = materialize(lists.select("terms"))
    counts = lists.select(F.explode("terms").alias("term")).groupBy("term").count()
    counts = counts.filter(F.col("count") >= min_support)

    # The number of pairs per document is bounded, since each has at most n_keywords keywords.
    exploded = lists.select("terms", F.posexplode("terms").alias("at", "term_a"))
    pairs = exploded.select(
        "term_a",
        F.explode(F.slice("terms", F.col("at") + 2, n_keywords)).alias("term_b"),
    )
    pairs = pairs.groupBy("term_a", "term_b").agg(F.count("*").alias("together"))
    pairs = pairs.filter(F.col("together") >= min_support)

    can_broadcast = fits_broadcast(counts)
    pairs = join_skewed(
        pairs,
        counts.toDF("term_a", "count_a"),
        ["term_a"],
        ["term_b"],
        small=can_broadcast,
    )
    pairs = join_skewed(
        pairs,
        counts.toDF("term_b", "count_b"),
        ["term_b"],
        ["term_a"],
        small=can_broadcast,
    )
    lift = (
        F.col("together").cast("double")
        * corpus.size
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pairs.select("term_a", "term_b", "together", lift.alias("lift"))


def group_by_keywords(corpus: Corpus, n_keywords: int) -> DataFrame:
    """Group documents into connected components linked by shared keywords."""
    keywords = materialize(corpus.keywords(n_keywords).select("seq", "term"))
    # Linking each document to its keyword's first document gives the same components as linking all pairs.
    hubs = keywords.groupBy("term").agg(
        F.min("seq").alias("hub"), F.count("*").alias("documents")
    )
    hubs = hubs.filter(F.col("documents") > 1).drop("documents")
    edges = join_skewed(keywords, hubs, ["term"], spread_by=["seq"]).select(
        "seq", "hub"
    )

    members = corpus.documents.join(
        connected_components(edges).toDF("seq", "group"), "seq", "left"
    )
    members = materialize(
        members.select("doc_key", F.coalesce("group", "seq").alias("group"))
    )
    groups = members.groupBy("group").agg(
        F.min("doc_key").alias("group_key"), F.count("*").alias("group_size")
    )
    return join_skewed(members, groups, ["group"], spread_by=["doc_key"]).drop("group")
