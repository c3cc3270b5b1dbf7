"""Latest, maximum and top-N rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so values are rounded to this many decimals for ranking.
RANK_DECIMALS = 9
# Above this limit, Spark no longer applies a window group limit before the shuffle.
MAX_TOP_N = 1000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``by`` values for each key. Tied rows must be exact duplicates."""
    sort_key = F.struct(*by) if len(by) > 1 else F.col(by[0])
    return rows.groupBy(*keys).agg(
        *(
            F.max_by(name, sort_key).alias(name)
            for name in rows.columns
            if name not in keys
        )
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str] = ("doc_key",)) -> DataFrame:
    """Return the row with the highest ``seq`` for each key."""
    return greatest_per_key(rows, keys, ["seq"])


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their one-based rank in ``place``.

    Spark plans this as a partial window group limit: each task keeps only its local top ``n`` rows per
    group, so a skewed group is never shuffled in full to a single task.
    """
    if n > MAX_TOP_N:
        raise ValueError(f"a ranking has at most {MAX_TOP_N} places, not {n}")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("place", rank).filter(F.col("place") <= n)
    return top_rows.withColumn("place", F.col("place").cast("long"))


def desc_rounded(column: str, decimals: int = RANK_DECIMALS) -> Column:
    """Return a descending sort expression in which values tie if they are equal when rounded to ``decimals``."""
    return F.floor(F.col(column) * 10.0**decimals + 0.5).desc()
