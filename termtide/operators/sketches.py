"""Approximate aggregations using bounded-size sketches that can be persisted and merged."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtide.functions.times import utc_day
from termtide.operators.joins import join_skewed
from termtide.operators.ranking import sum_per_key
from termtide.operators.scoring import explode_terms


def daily_term_sketches(messages: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of terms per ``received_day``. At 15 bits, each takes 32 KB with 0.6% error."""
    daily_terms = explode_terms(
        messages.select(utc_day("received_at").alias("received_day"), "text")
    )
    return daily_terms.groupBy("received_day").agg(
        F.hll_sketch_agg("term", precision_bits).alias("sketch")
    )


def estimate_daily_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct terms."""
    # An unpartitioned window is safe here: there is only one row per day.
    cumulative_window = Window.orderBy("received_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "received_day",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "terms_to_date"
        ),
    )


def estimate_vocabulary_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct terms (``n_terms``) in an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("received_day").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_terms")
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the keys that account for at least ``share`` of the rows, with their ``estimated_count``.

    The first pass keeps ``2 / share`` counters per task (Misra-Gries), which guarantees no false negatives
    regardless of row order. The second pass counts only those candidates, so the counts are exact.
    """
    candidates = df.stat.freqItems([key], share / 2).select(
        F.explode(f"{key}_freqItems").alias(key)
    )
    counts = (
        df.join(F.broadcast(candidates), key)
        .groupBy(key)
        .agg(F.count("*").alias("estimated_count"))
    )
    return counts.filter(
        F.col("estimated_count") / df.agg(F.count("*")).scalar() >= share
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    permilles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an approximate quantile per key and ``permille``: an input value with rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        value_col, [permille / 1000 for permille in permilles], accuracy
    ).alias(value_col)
    labels = F.lit(list(permilles)).cast("array<bigint>").alias("permille")
    return (
        df.groupBy(key)
        .agg(quantiles)
        .select(key, F.inline(F.arrays_zip(labels, value_col)))
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch of terms, stored as a table of at most ``depth * width`` rows (``cell``, ``count``).

    It never underestimates. The probability of overestimating by more than ``error`` times the input row
    count is below ``e ** -depth``. Sketches can only be merged or queried with matching parameters.
    """

    error: float = 1e-5
    depth: int = 5

    @property
    def width(self) -> int:
        """Number of cells per hash function."""
        return math.ceil(math.e / self.error)

    def build(self, df: DataFrame) -> DataFrame:
        """Build a sketch from a DataFrame with one row per occurrence of a ``term``."""
        return df.select(F.explode(self._cells()).alias("cell")).groupBy("cell").count()

    def merge(self, sketch: DataFrame, other: DataFrame) -> DataFrame:
        """Merge two sketches by summing their counts per cell."""
        return sum_per_key(sketch.unionByName(other), ["cell"])

    def estimate(self, sketch: DataFrame, query_terms: DataFrame) -> DataFrame:
        """Estimate the ``count`` of each distinct ``term`` in ``query_terms``."""
        cells = (
            query_terms.select("term")
            .distinct()
            .withColumn("cell", F.explode(self._cells()))
        )
        counts = join_skewed(cells, sketch, ["cell"], spread_by=["term"], how="left")
        return counts.groupBy("term").agg(
            F.min(F.coalesce("count", F.lit(0))).alias("count")
        )

    def _cells(self) -> Column:
        width = F.lit(self.width)
        return F.array(
            *(
                row * width + F.pmod(F.xxhash64("term", F.lit(row)), width)
                for row in range(self.depth)
            )
        )
