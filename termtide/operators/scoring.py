"""Online TF-IDF: each text is scored once, against the corpus as of its arrival.

    tf     = the term's count in the text / the text's largest term count
    df     = arrivals so far that contain the term, including the current one
    tf_idf = tf * ln(arrivals so far / df)

Texts are range-partitioned into blocks of consecutive arrivals. The far more numerous term rows are counted,
numbered and scored within each block. Only one count per term and block is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.numbers import precise_log
from termtide.functions.text import distinct_terms, term_counts
from termtide.operators.blocks import BLOCK_COLUMN, RangeBlocks, with_total
from termtide.operators.ranking import greatest_per_key


def filter_keyed_messages(messages: DataFrame) -> DataFrame:
    """Keep all messages with a non-null key, including resends and messages with no terms."""
    return messages.filter(F.col("doc_key").isNotNull())


def idf(n_documents: Column | int, doc_frequency: Column | str = "df") -> Column:
    """Compute the unsmoothed inverse document frequency."""
    return F.log(F.try_divide(F.lit(n_documents), doc_frequency))


def explode_terms(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``."""
    return texts.withColumn("term", F.explode(distinct_terms("text"))).drop("text")


def explode_term_counts(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, with ``term_count``, ``tf`` and ``n_terms``."""
    other_columns = texts.drop("text").columns
    counts = F.col("_counts.term_count")
    stats = texts.select(
        *other_columns, term_counts("text").alias("_counts")
    ).withColumns(
        {
            "_largest": F.array_max(counts),
            "n_terms": F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b),
        }
    )
    # With inline instead of inline_outer, Spark would recompute the term counts just to skip texts with no terms.
    exploded = stats.select(
        *other_columns, "_largest", "n_terms", F.inline_outer("_counts")
    ).filter("term IS NOT NULL")
    return exploded.withColumn("tf", F.col("term_count") / F.col("_largest")).drop(
        "_largest"
    )


def top_terms(scores: DataFrame) -> DataFrame:
    """Return the highest-scoring term for each key, breaking ties by term descending."""
    return greatest_per_key(
        scores.select("doc_key", "term", "tf_idf"), ["doc_key"], ["tf_idf", "term"]
    )


def top_term_per_arrival(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the highest-scoring ``term`` and its ``tf_idf`` for each arrival.

    Spark uses a radix sort to group by the single numeric column ``document_count``, which is several times
    faster than grouping by document key. This makes it a useful pre-aggregation before ``top_terms``.
    """
    best = scores.groupBy("document_count").agg(
        F.max(F.struct("tf_idf", "term", *extra_columns)).alias("best")
    )
    return best.select("document_count", "best.*")


class OnlineScorer:
    """Compute online TF-IDF in stages over rows with a ``text`` column. Other columns are passed through.

    ``order`` defines the arrival order and must uniquely identify a row. To resume an earlier run, pass its
    ``corpus_size`` here, add its document frequencies to the tallies with ``add_prior_counts``, and pass the
    result to ``scores``.
    """

    def __init__(
        self, arrivals: DataFrame, order: Sequence[str] = ("seq",), corpus_size: int = 0
    ):
        self.blocks = RangeBlocks.cut(arrivals, order)
        self._arrivals = self.blocks.distribute(arrivals)
        self._corpus_size = corpus_size

    @contextmanager
    def held(self) -> Iterator[OnlineScorer]:
        """Cache the partitioned texts for the duration of a ``with`` block, so all its results share one shuffle."""
        try:
            # Spark only uses a cached table's partitioning in query plans once the cache is materialized.
            self._arrivals.persist().write.format("noop").mode("append").save()
            yield self
        finally:
            self._arrivals.unpersist()

    def document_counts(self) -> DataFrame:
        """Return the arrivals with ``document_count``, the corpus size up to and including each one."""
        return self._arrivals.withColumn(
            "document_count", self.blocks.row_number(after=self._corpus_size)
        )

    def term_frequencies(self) -> DataFrame:
        """Return one row per arrival and distinct term, with ``term_count`` and ``tf``."""
        return explode_term_counts(self.document_counts())

    def tallies(self) -> DataFrame:
        """For each term and block, count the arrivals containing the term in that block and in earlier blocks."""
        return self.blocks.tally(explode_terms(self._arrivals), "term")

    def scores(self, block_counts: DataFrame | None = None) -> DataFrame:
        """Return the term frequencies with ``df``, ``idf``, ``tf_idf`` and any extra columns of ``block_counts``."""
        block_counts = self.tallies() if block_counts is None else block_counts
        frequencies = self.blocks.running_count(
            self.term_frequencies(), "term", block_counts, "df", "document_count"
        )
        with_idf = frequencies.withColumn(
            "idf", precise_log(F.col("document_count") / F.col("df"))
        )
        return with_idf.withColumn("tf_idf", F.col("tf") * F.col("idf"))

    def best_terms(self, keep_termless: bool = False) -> DataFrame:
        """Return the arrivals with ``text`` replaced by the highest-scoring ``term`` and its ``tf_idf``."""
        return self._describe_arrivals(
            top_term_per_arrival(self.scores()), "left" if keep_termless else "inner"
        )

    def drift(self) -> DataFrame:
        """Compare each arrival's online top term with its top term when scored against the full corpus."""
        scores = self.scores(with_total(self.tallies(), "term", "final_df"))
        final_score = F.col("tf") * precise_log(
            (self._corpus_size + self.blocks.total) / F.col("final_df")
        )
        best = scores.groupBy("document_count").agg(
            F.max(F.struct(F.col("tf_idf").alias("score"), "term")).alias("online"),
            F.max(F.struct(final_score.alias("score"), "term")).alias("final"),
        )
        comparison = best.select(
            "document_count",
            F.col("online.term").alias("online_term"),
            F.col("online.score").alias("online_score"),
            F.col("final.term").alias("final_term"),
            F.col("final.score").alias("final_score"),
            (F.col("online.term") != F.col("final.term")).alias("changed"),
        )
        return self._describe_arrivals(comparison).drop("document_count")

    def _describe_arrivals(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join the arrival columns back on last, to avoid sorting them along with every term row."""
        return (
            self.document_counts()
            .drop("text", BLOCK_COLUMN)
            .join(results, "document_count", how)
        )
