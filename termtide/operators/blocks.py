"""Running counts and maxima over a global ordering, without single-partition windows or key skew.

Rows are range-partitioned into blocks of roughly equal size, one per task. A running value combines a window
within the block with the aggregate of all earlier blocks. Only those per-block aggregates are exchanged between
tasks, so even a hot key holding a third of all rows is distributed like any other.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from termtide.session import get_parallelism

BLOCK_COLUMN = "_block"

# The query plan embeds one literal value per block, so the block count is capped.
MAX_BLOCKS = 1 << 16
# Blocks smaller than this are merged, provided at least one block per core remains.
_SMALL_BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class RangeBlocks:
    """A range partitioning, with lower bounds (``starts``) for all blocks but the first, and row counts (``sizes``)."""

    order: tuple[str, ...]
    key_type: DataType
    starts: tuple[Any, ...]
    sizes: tuple[int, ...]

    @classmethod
    def cut(
        cls, df: DataFrame, order_by: Sequence[str], min_blocks: int = 1
    ) -> RangeBlocks:
        """Compute block boundaries from a unique key of non-null numeric or string columns. No other column is read.

        Boundaries are fixed here, so later passes and task retries see the same blocks. The block count follows
        the session's settings, but is at least ``min_blocks`` if there are enough rows.
        """
        spark, key = df.sparkSession, _order_key(order_by)
        partitioned = df.select(*order_by).repartitionByRange(
            min(max(get_parallelism(spark), min_blocks), MAX_BLOCKS), *order_by
        )
        summary = partitioned.groupBy(F.spark_partition_id().alias(BLOCK_COLUMN))
        summary = summary.agg(F.min(key).alias("start"), F.count("*").alias("size"))
        ranges = sorted(summary.collect(), key=lambda row: row[BLOCK_COLUMN])

        sizes = [row["size"] for row in ranges] or [0]
        ranges_per_core = len(sizes) // max(
            spark.sparkContext.defaultParallelism, min_blocks
        )
        merge_factor = max(
            1,
            min(ranges_per_core, _SMALL_BLOCK_ROWS * len(sizes) // max(1, sum(sizes))),
        )
        return cls(
            order=tuple(order_by),
            key_type=summary.schema["start"].dataType,
            starts=tuple(row["start"] for row in ranges[merge_factor::merge_factor]),
            sizes=tuple(
                sum(sizes[i : i + merge_factor])
                for i in range(0, len(sizes), merge_factor)
            ),
        )

    @property
    def total(self) -> int:
        """The total row count across all blocks."""
        return sum(self.sizes)

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's block id, found by binary search over the block boundaries."""
        starts = array_literal(self.starts, self.key_type)
        key = _order_key(self.order)
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(len(self.sizes).bit_length())))
        )
        block_id = F.aggregate(
            steps,
            F.lit(0),
            lambda idx, step: F.when(
                F.get(starts, idx + step - 1) <= key, idx + step
            ).otherwise(idx),
        )
        # A non-nullable column stops Spark from repeating the search in the null filters it pushes below joins.
        return df.select(F.coalesce(block_id, F.lit(0)).alias(BLOCK_COLUMN), "*")

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their existing block id, with one partition per block."""
        return df.repartitionById(len(self.sizes), BLOCK_COLUMN)

    def distribute(self, df: DataFrame) -> DataFrame:
        """Add block ids and repartition. Windows, aggregates and joins keyed on the block then need no shuffle."""
        return self.send(self.label(df))

    def join(self, df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
        """Join block-partitioned ``df`` to ``other`` on the given keys and block id, shuffling only ``other``."""
        return df.join(self.send(other).hint("merge"), [*on, BLOCK_COLUMN])

    def row_number(self, after: int = 0) -> Column:
        """Return global row numbers from ``after + 1`` for the rows passed to ``cut``, once partitioned by block."""
        offsets = array_literal(list(accumulate(self.sizes, initial=after)), LongType())
        return F.get(offsets, BLOCK_COLUMN) + F.row_number().over(self._window())

    def tally(self, df: DataFrame, key: str) -> DataFrame:
        """Count block-partitioned rows per key in each block (``inside``) and in all earlier blocks (``before``)."""
        window = (
            Window.partitionBy(key)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return self.count(df, key, self.order).withColumn(
            "before", F.sum("inside").over(window) - F.col("inside")
        )

    def count(self, df: DataFrame, key: str, ids: Sequence[str]) -> DataFrame:
        """Count block-partitioned rows as ``inside``, with at most one row per key and block, partitioned by key.

        Counting the non-null ``ids`` stops Spark from pruning those columns from the block shuffle. It can then
        reuse that exchange in the pass that consumes the counts, and scans the input only once.
        """
        counts = df.groupBy(key, BLOCK_COLUMN).agg(
            F.call_function("count", *ids).alias("inside")
        )
        return counts.repartition(len(self.sizes), key)

    def running_count(
        self,
        df: DataFrame,
        key: str,
        block_counts: DataFrame,
        output_col: str,
        position_col: str | None = None,
    ) -> DataFrame:
        """Add a running count per key to block-partitioned rows, using the ``block_counts`` from ``tally``.

        Extra columns of ``block_counts`` pass through. A ``position_col`` that increases with the ordering avoids
        sorting by the ordering columns themselves.
        """
        window = (
            self._window(key).orderBy(position_col)
            if position_col
            else self._window(key)
        )
        numbered = df.withColumn(output_col, F.row_number().over(window))
        joined = self.join(numbered, block_counts.drop("inside"), key)
        return joined.withColumn(output_col, F.col("before") + F.col(output_col)).drop(
            "before"
        )

    def running_max(
        self,
        block_values: DataFrame,
        value: Column,
        then_by: Sequence[str] = (),
        inclusive: bool = True,
    ) -> Column:
        """Return the running maximum of ``value`` over block-partitioned rows.

        The current row is included only if ``inclusive``. ``block_values`` holds the block id and one other column
        with the same per-block maximum as ``value``. It is evaluated eagerly, and may come from a cheaper source
        than the rows themselves.
        """
        (value_field,) = (
            field for field in block_values.schema if field.name != BLOCK_COLUMN
        )
        maxima = dict(
            block_values.groupBy(BLOCK_COLUMN).agg(F.max(value_field.name)).collect()
        )
        prefix_max = accumulate(map(maxima.get, range(len(self.sizes))), _null_safe_max)
        frame = self._window().orderBy(*self.order, *then_by)
        frame = frame.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return F.greatest(
            F.get(
                array_literal([None, *prefix_max], value_field.dataType), BLOCK_COLUMN
            ),
            F.max(value).over(frame),
        )

    def _window(self, *keys: str) -> WindowSpec:
        return Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*self.order)


def add_prior_counts(
    block_counts: DataFrame, key: str, prior_counts: DataFrame, count_col: str
) -> DataFrame:
    """Offset ``before`` by each key's ``count_col`` in ``prior_counts``, which counts rows preceding all blocks."""
    before = F.col("before") + F.coalesce(count_col, F.lit(0))
    return (
        block_counts.join(prior_counts.select(key, count_col), key, "left")
        .withColumn("before", before)
        .drop(count_col)
    )


def with_total(block_counts: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add each key's final running count to ``block_counts`` as ``output_col``."""
    return block_counts.withColumn(
        output_col,
        F.max(F.col("before") + F.col("inside")).over(Window.partitionBy(key)),
    )


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``preceding``: the maximum non-null ``value`` among earlier rows with the same non-null keys.

    Rows are sorted by their keys first, so the running maximum of (keys, value) matches the current row's keys
    if any earlier entry does. Only one value per block is carried forward, and a hot key simply spans many blocks.
    """
    blocks = RangeBlocks.cut(df, [*keys, *order_by])
    keyed = F.when(value.isNotNull(), F.struct(*keys, value.alias("value")))
    prev_max = blocks.running_max(
        blocks.label(df).select(BLOCK_COLUMN, keyed.alias("peak")),
        keyed,
        inclusive=False,
    )
    same_keys = F.lit(True)
    for key in keys:
        same_keys &= F.col("preceding")[key] == F.col(key)
    with_max = blocks.distribute(df).withColumn("preceding", prev_max)
    return with_max.withColumn(
        "preceding", F.when(same_keys, F.col("preceding.value"))
    ).drop(BLOCK_COLUMN)


def _order_key(order_by: Sequence[str]) -> Column:
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def _null_safe_max(left: Any, right: Any) -> Any:
    return max((value for value in (left, right) if value is not None), default=None)


def array_literal(values: Sequence[Any], element_type: DataType) -> Column:
    """Build an array literal from a single JSON string, because ``lit`` makes one JVM call per element."""
    json_values = [
        value.asDict(recursive=True) if isinstance(value, Row) else value
        for value in values
    ]
    return F.from_json(F.lit(json.dumps(json_values)), ArrayType(element_type))
