"""Batch full-text search. Each search has a ``search_id`` and a ``search_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.text import distinct_terms, terms
from termtide.operators.blocks import BLOCK_COLUMN, with_total
from termtide.operators.corpus import DOCUMENT_KEY_COLUMNS, Corpus, l2_normalize
from termtide.operators.joins import join_skewed
from termtide.operators.ranking import desc_rounded, top_per_group
from termtide.operators.scoring import explode_term_counts, explode_terms, idf
from termtide.sources.scratch import materialize


def build_posting_blocks(corpus: Corpus, block_size: int) -> DataFrame:
    """Build each term's posting list in ``seq`` order, split into chunks of ``block_size`` to bound row size."""
    block_counts = with_total(
        corpus.blocks.tally(explode_terms(corpus.documents), "term"), "term", "df"
    )
    numbered = corpus.blocks.running_count(
        corpus.postings(), "term", block_counts, "position"
    )
    block_no = F.floor((F.col("position") - 1) / block_size).alias("block_no")
    blocks = numbered.groupBy("term", block_no, "df")
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct("seq", "term_count"))).alias("postings")
    )
    columns = {
        "seqs": F.col("postings.seq"),
        "term_counts": F.col("postings.term_count"),
    }
    return blocks.withColumns(columns).drop("postings")


def rank_by_cosine(corpus: Corpus, searches: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` documents for each search by TF-IDF cosine similarity."""
    frequencies = materialize(corpus.frequencies())
    queries = explode_term_counts(_as_texts(searches)).join(
        frequencies.drop(BLOCK_COLUMN).distinct(), "term"
    )
    queries = queries.select(
        "search_id", "term", (F.col("tf") * idf(corpus.size)).alias("weight")
    )
    queries = materialize(
        l2_normalize(queries, ["search_id"]).withColumnRenamed(
            "weight", "search_weight"
        )
    )
    matches = join_skewed(
        corpus.unit_weights(frequencies), queries, ["term"], spread_by=["seq"]
    )
    return _top_documents(matches, F.col("weight") * F.col("search_weight"), n)


def rank_by_bm25(
    corpus: Corpus, searches: DataFrame, n: int, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``n`` documents for each search by BM25 score."""
    vocabulary = (
        corpus.postings()
        .groupBy("term")
        .agg(F.count("*").alias("df"), F.sum("term_count").alias("total"))
    )
    vocabulary = materialize(vocabulary)
    mean_length = (vocabulary.agg(F.sum("total")).first()[0] or 1) / max(1, corpus.size)

    bm25_idf = F.log1p((corpus.size - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias(
        "rarity"
    )
    queries = (
        explode_terms(_as_texts(searches))
        .join(vocabulary, "term")
        .select("search_id", "term", bm25_idf)
    )
    matches = join_skewed(corpus.postings(), queries, ["term"], spread_by=["seq"])
    count = F.col("term_count")
    relative_length = F.col("n_terms") / mean_length
    saturated_tf = (k1 + 1) * count / (count + k1 * (1 - b + b * relative_length))
    return _top_documents(matches, F.col("rarity") * saturated_tf, n)


def find_phrases(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """Run each search as a phrase query, returning ``hits`` and ``first_index`` per matching document.

    Each occurrence of a search term implies a candidate start position for the phrase. A position is a hit
    if every term in the phrase matches at its offset from that position.
    """
    phrases = searches.select("search_id", terms("search_text").alias("terms"))
    queries = phrases.select(
        "search_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    occurrences = corpus.documents.select(
        *DOCUMENT_KEY_COLUMNS,
        "doc_key",
        F.posexplode(terms("text")).alias("index", "term"),
    )

    matches = join_skewed(occurrences, queries, ["term"], spread_by=["seq"])
    start = (F.col("index") - F.col("offset")).cast("long").alias("start")
    hits = (
        matches.groupBy(*DOCUMENT_KEY_COLUMNS, "doc_key", "search_id", "length", start)
        .count()
        .filter("count = length")
    )
    grouped = hits.groupBy(*DOCUMENT_KEY_COLUMNS, "search_id", "doc_key")
    return grouped.agg(
        F.count("*").alias("hits"), F.min("start").alias("first_index")
    ).drop(*DOCUMENT_KEY_COLUMNS)


def match_all_terms(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id``, ``doc_key`` and ``seq`` for each text that contains every term of a search."""
    queries = searches.select("search_id", distinct_terms("search_text").alias("terms"))
    queries = queries.select(
        "search_id", F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    matches = join_skewed(explode_terms(texts), queries, ["term"], spread_by=["seq"])
    match_counts = matches.groupBy("search_id", "doc_key", "seq", "length").count()
    return match_counts.filter("count = length").select("search_id", "doc_key", "seq")


def _as_texts(searches: DataFrame) -> DataFrame:
    return searches.select("search_id", F.col("search_text").alias("text"))


def _top_documents(matches: DataFrame, term_score: Column, n: int) -> DataFrame:
    scores = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "search_id", "doc_key").agg(
        F.sum(term_score).alias("score")
    )
    ranked = top_per_group(
        scores.drop(*DOCUMENT_KEY_COLUMNS),
        ["search_id"],
        [desc_rounded("score"), F.asc("doc_key")],
        n,
    )
    return ranked.select("search_id", "place", "doc_key", "score")
