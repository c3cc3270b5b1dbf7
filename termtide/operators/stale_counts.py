"""TF-IDF scoring with stale corpus sizes, which occur when counting and scoring run in separate processes.

A stale size can be below a term's document frequency, which would give a negative score. It is corrected
to a known lower bound: the running maximum of all corpus sizes and document frequencies seen so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.text import has_terms
from termtide.operators.blocks import BLOCK_COLUMN, RangeBlocks
from termtide.operators.joins import join_as_of
from termtide.operators.scoring import OnlineScorer, idf
from termtide.sources.scratch import materialize

_BUNDLE = "_bundle"
_REPEATS = "_repeats"


def with_published_count(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``seen_count``: the latest published corpus size as of ``received_at``, plus one for the message.

    ``count_seq`` identifies the published count. Before the first one, it is null and ``seen_count`` is 1.
    """
    published = counts.select(
        "seq", F.unix_micros("published_at").alias("_at"), "document_count"
    ).distinct()
    joined = join_as_of(
        messages.withColumn("_at", F.unix_micros("received_at")), published, "_at"
    )
    count_columns = {
        "count_seq": F.col("event.seq"),
        "seen_count": F.coalesce("event.document_count", F.lit(0)) + 1,
    }
    return joined.withColumns(count_columns).drop("_at", "event")


def bundle_records(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Group records into one row per text by the ``order`` columns, which must include ``seq`` and ``document_count``."""
    # Spark sorts fastest when the leading key has high cardinality.
    grouped = records.groupBy("seq", *(name for name in order if name != "seq"))
    bundles = grouped.agg(
        F.collect_list(F.struct(*records.drop(*order).columns)).alias(_BUNDLE)
    )
    return bundles.withColumn(
        _REPEATS, F.size(F.array_distinct(f"{_BUNDLE}.term")) < F.size(_BUNDLE)
    )


class RecordScorer:
    """Scores records with ``term``, ``tf`` and a stale ``document_count``, sorted by the unique key ``order``.

    Records grouped by ``bundle_records`` are sorted and shuffled as one row per text, then processed in
    term order within each text.
    """

    def __init__(self, records: DataFrame, order: Sequence[str] = ("seq",)):
        self._blocks = RangeBlocks.cut(records, order)
        self._labelled = self._blocks.label(records)
        self._records = self._blocks.send(self._labelled)
        self._bundled = _BUNDLE in records.columns
        if self._bundled:
            self._records = self._records.select(
                BLOCK_COLUMN, *order, F.inline_outer(_BUNDLE)
            )

    def tallies(self) -> DataFrame:
        """Count each term's records within and before each block."""
        return self._blocks.tally(self._records, "term")

    def scores(
        self, block_counts: DataFrame | None = None, corpus_size: int = 0
    ) -> DataFrame:
        """Return the records with ``df``, the corrected corpus size ``n_effective`` and ``tf_idf``.

        To resume an earlier run, pass the block counts from ``add_prior_counts`` and that run's last ``n_effective``.
        """
        block_counts = (
            materialize(self.tallies()) if block_counts is None else block_counts
        )
        if self._bundled and self._counts_are_fresh(corpus_size):
            term_counts = self._blocks.running_count(
                self._records, "term", block_counts, "df", "document_count"
            )
            return _with_tf_idf(term_counts, F.col("document_count"))
        term_counts = self._blocks.running_count(
            self._records, "term", block_counts, "df"
        )
        then_by = ["term"] if self._bundled else []
        return _score_with_corrected_counts(
            self._blocks,
            term_counts,
            self._labelled,
            block_counts,
            "document_count",
            corpus_size,
            then_by,
        )

    def _counts_are_fresh(self, corpus_size: int) -> bool:
        """Return whether counts strictly increase and no text has duplicate terms, so ``df`` cannot exceed the count."""
        count = F.col("document_count")
        preceding_max = self._blocks.running_max(
            self._labelled.select(BLOCK_COLUMN, count), count, inclusive=False
        )
        texts = self._blocks.send(self._labelled.drop(_BUNDLE)).withColumn(
            "earlier", preceding_max
        )
        is_fresh = (count > F.greatest("earlier", F.lit(corpus_size))) & ~F.col(
            _REPEATS
        )
        return texts.filter(~is_fresh.eqNullSafe(True)).count() == 0


def score_with_lag(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``tf_idf`` from the corrected published corpus sizes, alongside ``exact_tf_idf``."""
    # A text without terms emits no records to the scorer, so its observed corpus size must not affect the correction.
    messages_with_terms = messages.filter(has_terms("text")).select(
        "seq", "received_at"
    )
    seen_counts = materialize(
        with_published_count(messages_with_terms, counts).select("seq", "seen_count")
    )
    scorer = OnlineScorer(messages.join(seen_counts, "seq", "left"))
    block_counts = materialize(scorer.tallies())
    exact_scores = scorer.scores(block_counts).withColumnRenamed(
        "tf_idf", "exact_tf_idf"
    )
    return _score_with_corrected_counts(
        scorer.blocks,
        exact_scores,
        scorer.blocks.label(seen_counts),
        block_counts,
        "seen_count",
        then_by=["term"],
    )


def _score_with_corrected_counts(
    blocks: RangeBlocks,
    term_counts: DataFrame,
    corpus_sizes: DataFrame,
    block_counts: DataFrame,
    size_col: str,
    min_corpus_size: int = 0,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Score ``term_counts`` using the corrected ``size_col``. ``block_counts`` provides each block's maximum ``df``."""
    lower_bounds = corpus_sizes.select(BLOCK_COLUMN, size_col).union(
        block_counts.select(BLOCK_COLUMN, F.col("before") + F.col("inside"))
    )
    running_max = blocks.running_max(lower_bounds, F.greatest(size_col, "df"), then_by)
    return _with_tf_idf(term_counts, F.greatest(running_max, F.lit(min_corpus_size)))


def _with_tf_idf(term_counts: DataFrame, corpus_size: Column) -> DataFrame:
    return term_counts.withColumn("n_effective", corpus_size).withColumn(
        "tf_idf", F.col("tf") * idf(F.col("n_effective"))
    )
