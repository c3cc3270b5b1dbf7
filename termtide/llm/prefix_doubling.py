"""Build suffix arrays and longest common prefix (LCP) arrays for integer sequences by distributed prefix doubling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termtide.llm.arrays import run_start_mask
from termtide.llm.frames import Workspace
from termtide.operators.blocks import array_literal
from termtide.operators.joins import filter_by_keys

SEQUENCE_KEY = ["id", "version"]
POSITION_KEY = [*SEQUENCE_KEY, "place"]
# End-of-sequence sentinel that sorts before every symbol.
_END = -(1 << 63)
# Row numbers, within a sorted partition, at which a row's rank group starts before and after refinement.
_GROUP_START_COLUMNS = ["old_head", "new_head"]
_ROW_NUMBERS_SCHEMA = "old_head BIGINT, new_head BIGINT, number BIGINT, longest BIGINT"


def build_suffix_array(
    sequences: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Build a suffix array over the ``symbols`` of distinct sequences, skipping segments that cannot repeat.

    A symbol that occurs only once cannot be part of a common prefix, so sequences are split at such symbols and
    segments shorter than ``min_length`` are dropped. Returns one row per remaining suffix with its sequence key,
    position (``place``), sorted ``index``, ``lcp`` with the ``previous`` suffix, and a ``maximal`` flag that is
    true unless both suffixes are preceded by the same symbol.
    """
    suffixes = _build_suffixes(sequences, min_length, workspace).withColumns(
        {"rank": F.lit(0), "known": F.lit(0)}
    )
    active, max_length = _refine_ranks(suffixes, ["symbol", "next"], 0, workspace)
    finished = []
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("place")

    # A rank is the number of suffixes with a smaller prefix of length `prefix_len`. It is final for shorter suffixes.
    for prefix_len in (1 << step for step in range(1, max_length.bit_length())):
        ranked = reduce(DataFrame.unionByName, finished, active).filter(
            F.col("stretch") >= prefix_len
        )
        next_rank = F.when(
            F.col("remaining") > prefix_len,
            F.lead("rank", prefix_len).over(sequence_window),
        ).otherwise(_END)
        pairs = ranked.withColumn("next", next_rank).filter(
            F.col("remaining") >= prefix_len
        )
        finished.append(active.filter(F.col("remaining") < prefix_len))
        active, _ = _refine_ranks(pairs, ["next"], prefix_len, workspace)
    return workspace.materialize(
        _with_lcp(reduce(DataFrame.unionByName, finished, active), sequences, workspace)
    )


def _build_suffixes(
    sequences: DataFrame, min_length: int, workspace: Workspace
) -> DataFrame:
    """Return one row per suffix with its first two symbols, preceding symbol, length and segment length."""
    symbols = sequences.select(
        *SEQUENCE_KEY, F.posexplode("symbols").alias("place", "symbol")
    )
    repeated = workspace.materialize(
        symbols.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("place")
    df = filter_by_keys(symbols, repeated).withColumn(
        "gaps", F.col("place") - F.row_number().over(sequence_window)
    )
    segment_window = Window.partitionBy(*SEQUENCE_KEY, "gaps")
    return df.select(
        *POSITION_KEY,
        "symbol",
        F.lead("symbol", 1, _END).over(segment_window.orderBy("place")).alias("next"),
        F.lag("symbol").over(segment_window.orderBy("place")).alias("before"),
        (F.max("place").over(segment_window) - F.col("place") + 1).alias("remaining"),
        F.count("*").over(segment_window).alias("stretch"),
    ).filter(F.col("stretch") >= min_length)


def _refine_ranks(
    df: DataFrame, by: Sequence[str], prefix_len: int, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Break rank ties on the ``by`` columns and return the re-ranked rows and the maximum suffix length.

    Each rank increases by the number of rows in its group that now sort before it. If the rank changes, ``known``
    records the ``prefix_len`` symbols shared with those rows. ``index`` breaks remaining ties by position. Position
    is part of the range partitioning key, so a skewed group can span many partitions. Group start offsets are
    recovered from the first and last row of each partition.
    """
    keys = ["rank", *by]
    sorted_df = df.repartitionByRange(*keys, *POSITION_KEY).sortWithinPartitions(
        *keys, *POSITION_KEY
    )
    numbered = sorted_df.mapInArrow(
        partial(_number_rows, keys=keys), f"{df.schema.toDDL()}, {_ROW_NUMBERS_SCHEMA}"
    )
    numbered = workspace.materialize(
        numbered.withColumn("part", F.spark_partition_id())
    )

    temp_columns = ["part", "number", "longest", *_GROUP_START_COLUMNS]
    boundary_rows = sorted(
        numbered.filter("longest IS NOT NULL")
        .select(*temp_columns, F.array(*keys).alias("key"))
        .collect()
    )
    offsets, old_starts, new_starts = np.zeros(
        (3, boundary_rows[-1].part + 1 if boundary_rows else 0), np.int64
    )
    row_count = 0
    last_key = []
    old_start = 0
    new_start = 0
    for partition_id, (first, *others) in groupby(
        boundary_rows, key=lambda row: row.part
    ):
        last = others[-1] if others else first
        offsets[partition_id] = row_count
        old_starts[partition_id] = (
            old_start if first.key[:1] == last_key[:1] else row_count
        )
        new_starts[partition_id] = new_start if first.key == last_key else row_count
        old_start = (
            row_count + last.old_head if last.old_head else old_starts[partition_id]
        )
        new_start = (
            row_count + last.new_head if last.new_head else new_starts[partition_id]
        )
        row_count = row_count + last.number + 1
        last_key = last.key

    offset, *initial_starts = (
        F.get(array_literal(values.tolist(), LongType()), "part")
        for values in (offsets, old_starts, new_starts)
    )
    old_start_col, new_start_col = (
        F.when(F.col(name) > 0, offset + F.col(name)).otherwise(start)
        for name, start in zip(_GROUP_START_COLUMNS, initial_starts)
    )
    updates = {
        "rank": F.col("rank") + new_start_col - old_start_col,
        "index": F.col("rank") + offset + F.col("number") - old_start_col,
        "known": F.when(new_start_col > old_start_col, prefix_len).otherwise(
            F.col("known")
        ),
    }
    return numbered.withColumns(updates).drop(*temp_columns), max(
        (row.longest for row in boundary_rows), default=0
    )


def _number_rows(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Add row numbers and group starts to a sorted partition. ``longest`` is set only on its first and last row."""
    row_count, max_length, group_state = 0, 0, {}
    for batch, next_batch in pairwise(chain(batches, [None])):
        row_numbers = row_count + np.arange(len(batch))
        for name, columns in zip(_GROUP_START_COLUMNS, (keys[:1], keys)):
            values = [batch[column].to_numpy() for column in columns]
            group_starts = row_numbers * run_start_mask(*values)
            last_key, last_start = group_state.get(name, (None, 0))
            if last_key == [column[0] for column in values]:
                group_starts[0] = last_start
            group_starts = np.maximum.accumulate(group_starts)
            group_state[name] = [column[-1] for column in values], group_starts[-1]
            batch = batch.append_column(name, pa.array(group_starts))
        row_count = row_count + len(batch)
        max_length = max(max_length, int(batch["remaining"].to_numpy().max()))
        is_interior = (row_numbers > 0) & (
            (row_numbers < row_count - 1) | (next_batch is not None)
        )
        batch = batch.append_column("number", pa.array(row_numbers))
        yield batch.append_column(
            "longest", pa.array(np.full(len(batch), max_length), mask=is_interior)
        )


def _with_lcp(
    suffixes: DataFrame, sequences: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add the LCP length of each suffix and its predecessor in sorted order.

    Adjacent suffixes whose ranks diverged after ``known`` symbols have an LCP below ``2 * known``. Only maximal
    prefixes are compared further, for O(n log n) symbol comparisons in total. Every other LCP is one less than the
    LCP at the preceding position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous_fields = F.struct("rank", "symbol", "before").alias("other")
    previous = suffixes.select(
        (F.col("index") + 1).alias("index"),
        F.struct(*POSITION_KEY).alias("previous"),
        previous_fields,
    )
    trivial_lcp = F.when(F.col("rank") == F.col("other.rank"), F.col("remaining"))
    trivial_lcp = trivial_lcp.when(
        F.col("known") == 0,
        F.col("symbol").eqNullSafe(F.col("other.symbol")).cast("int"),
    )
    is_maximal = F.coalesce(F.col("before") != F.col("other.before"), F.lit(True))
    pairs = suffixes.join(previous, "index", "left")
    pairs = pairs.select(
        *POSITION_KEY,
        "index",
        "known",
        "previous",
        is_maximal.alias("maximal"),
        trivial_lcp.alias("lcp"),
    )
    pairs = workspace.materialize(pairs)

    pair_positions = F.inline(F.array(F.struct(*POSITION_KEY), "previous"))
    unresolved = (
        pairs.filter("maximal AND lcp IS NULL")
        .select("index", "known", pair_positions)
        .join(sequences, SEQUENCE_KEY)
    )
    symbol_slice = F.slice("symbols", F.col("place") + F.col("known") + 1, "known")
    slice_pairs = unresolved.groupBy("index", "known").agg(
        F.collect_list(symbol_slice).alias("rests")
    )
    matches = F.zip_with(
        F.col("rests")[0], F.col("rests")[1], lambda left, right: left.eqNullSafe(right)
    )
    computed_lcps = slice_pairs.select(
        "index",
        (F.col("known") + F.array_position(matches, False) - 1).alias("compared"),
    )

    sequence_window = Window.partitionBy(*SEQUENCE_KEY).orderBy("place")
    prefix_end = F.last(
        F.coalesce("lcp", "compared") + F.col("place"), ignorenulls=True
    ).over(sequence_window)
    joined = pairs.join(computed_lcps, "index", "left")
    return joined.select(
        *POSITION_KEY,
        "index",
        "previous",
        "maximal",
        (prefix_end - F.col("place")).alias("lcp"),
    )
