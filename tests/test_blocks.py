"""Test that running aggregates, skewed joins and rankings match single-task results and keep partitions balanced."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termtide.operators.blocks import (
    BLOCK_COLUMN,
    MAX_BLOCKS,
    RangeBlocks,
    add_prior_counts,
    with_preceding_max,
)
from termtide.operators.joins import (
    BROADCAST_BYTES_KEY,
    fits_broadcast,
    join_as_of,
    join_skewed,
)
from termtide.operators.ranking import (
    MAX_TOP_N,
    desc_rounded,
    latest_per_key,
    top_per_group,
)
from tests.support import normalize_rows, collect_rows


@pytest.fixture
def log(spark):
    """Return 3,000 rows with ``seq`` skewed toward low values. A third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.concat(F.lit("k"), F.col("id") % 100)
    )
    value = F.pmod(F.xxhash64("id"), F.col("id") + 1)
    return spark.range(3000).select(
        F.pow("id", 5).cast("long").alias("seq"), key.alias("key"), value.alias("value")
    )


def partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("partitions", [1, 13, 50])
def test_running_aggregates_are_independent_of_block_count(log, configure, partitions):
    configure("spark.sql.shuffle.partitions", partitions)
    blocks = RangeBlocks.cut(log, ["seq"])
    partitioned_df = blocks.distribute(log)
    running_cols = {
        "n": blocks.row_number(after=10),
        "most": blocks.running_max(
            partitioned_df.select(BLOCK_COLUMN, "value"), log.value
        ),
    }
    actual_df = blocks.running_count(
        partitioned_df.withColumns(running_cols),
        "key",
        blocks.tally(partitioned_df, "key"),
        "same",
    )

    seq_window = Window.orderBy("seq")
    expected_df = log.select(
        "seq",
        F.row_number().over(seq_window) + 10,
        F.max("value").over(seq_window),
        F.rank().over(seq_window.partitionBy("key")),
    )
    assert collect_rows(actual_df, "seq", "n", "most", "same") == collect_rows(
        expected_df
    )


def test_running_count_includes_prior_counts(spark):
    batch_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "a")], "seq BIGINT, key STRING"
    )
    prior_counts_df = spark.createDataFrame(
        [("a", 5), ("gone", 7)], "key STRING, n BIGINT"
    )
    blocks = RangeBlocks.cut(batch_df, ["seq"])
    partitioned_df = blocks.distribute(batch_df)
    actual_df = blocks.running_count(
        partitioned_df,
        "key",
        add_prior_counts(
            blocks.tally(partitioned_df, "key"), "key", prior_counts_df, "n"
        ),
        "n",
    )
    assert collect_rows(actual_df, "seq", "n") == [(1, 6), (2, 1), (3, 7)]


@pytest.mark.parametrize("order", [["seq"], ["key", "seq"]])
def test_blocks_are_balanced_despite_gaps_and_hot_key(log, order):
    sizes = partition_sizes(RangeBlocks.cut(log, order).distribute(log))
    assert len(sizes) >= 8
    assert max(sizes) < 1.6 * 3000 / len(sizes)


def test_empty_input_produces_one_empty_block(log):
    blocks = RangeBlocks.cut(log.filter("seq < 0"), ["key", "seq"])
    assert (blocks.starts, blocks.sizes) == ((), (0,))


def test_preceding_max_is_computed_per_key(log):
    sparse_df = log.withColumn("value", F.when(F.col("value") % 4 == 0, F.col("value")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_max(sparse_df, ["key"], ["seq"], F.col("value"))
    assert collect_rows(actual_df, "seq", "preceding") == collect_rows(
        sparse_df.select("seq", F.max("value").over(preceding_window))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("small", [True, False])
def test_skewed_join_matches_regular_join(spark, log, how, small):
    skewed_df = log.withColumn("key", F.nullif("key", F.lit("k1")))
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k2", 3), (None, 4), ("unused", 5)],
        "key STRING, n INT",
    )
    assert collect_rows(
        join_skewed(skewed_df, lookup_df, ["key"], ["seq"], how, small)
    ) == collect_rows(skewed_df.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(log, no_broadcast, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    hot_key_df = log.filter("key = 'hot'")
    sizes = partition_sizes(
        join_skewed(
            hot_key_df,
            log.groupBy("key").agg(F.max("value").alias("most")),
            ["key"],
            ["seq"],
        )
    )
    assert sum(sizes) == 1000
    assert max(sizes) < 350


def test_broadcast_threshold_uses_uncompressed_size(spark, configure):
    configure(BROADCAST_BYTES_KEY, 10_000)
    padding = F.repeat(F.lit("x"), 200)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(100).select(padding.alias("text")))
    assert not fits_broadcast(
        spark.range(100).select(F.array(F.struct(padding)).alias("nested"))
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    rng = random.Random(1)
    schema = "seq BIGINT, key STRING, at BIGINT"
    lookups, events = (
        [
            (
                seq,
                rng.choice("aaabcd" + unmatched_key),
                rng.choice([0, rng.randint(-20, 20)]),
            )
            for seq in range(150)
        ]
        for unmatched_key in "xy"
    )

    def find_nearest_seq(key, at):
        key_events = [
            (time, seq) for seq, event_key, time in events if event_key == key
        ]
        candidates = [
            (time, seq)
            for time, seq in key_events
            if (time >= at if forward else time <= at)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    actual_df = join_as_of(
        *(spark.createDataFrame(records, schema) for records in (lookups, events)),
        "at",
        ["key"],
        forward,
    )
    assert collect_rows(actual_df, "seq", "event.seq") == normalize_rows(
        (seq, find_nearest_seq(key, at)) for seq, key, at in lookups
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions_df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None)], "doc_key STRING, seq BIGINT, text STRING"
    )
    assert collect_rows(latest_per_key(versions_df)) == [("a", 2, None)]


def test_ranking_treats_rounding_differences_as_ties(spark):
    scores_df = spark.createDataFrame(
        [(0, "b", 0.1 + 0.2), (0, "a", 0.3), (0, "c", 0.2)],
        "g INT, name STRING, x DOUBLE",
    )
    ranked_df = top_per_group(scores_df, ["g"], [desc_rounded("x"), F.asc("name")], 2)
    assert collect_rows(ranked_df, "place", "name") == [(1, "a"), (2, "b")]


def test_max_top_n_applies_partial_limit_before_shuffle(log, capsys):
    top_per_group(log, ["key"], [F.asc("seq")], MAX_TOP_N).explain()
    assert f"{MAX_TOP_N}, Partial" in capsys.readouterr().out
    with pytest.raises(ValueError, match="at most"):
        top_per_group(log, ["key"], [F.asc("seq")], MAX_TOP_N + 1)


def test_assigns_rows_to_correct_block_at_max_block_count(spark):
    blocks = RangeBlocks(
        ("id",),
        LongType(),
        starts=tuple(range(3, 3 * MAX_BLOCKS, 3)),
        sizes=(3,) * MAX_BLOCKS,
    )
    assert (
        blocks.label(spark.range(blocks.total))
        .filter(F.col(BLOCK_COLUMN) != F.floor(F.col("id") / 3))
        .isEmpty()
    )
