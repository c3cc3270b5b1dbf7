"""Algorithms for undirected graphs represented as edge lists."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.functions.text import terms
from termtide.operators import graph_tasks
from termtide.operators.joins import fits_broadcast, join_skewed
from termtide.sources.scratch import ScratchFolder, materialize

cloudpickle.register_pickle_by_value(graph_tasks)

# A node's edges are split into slices of about this size, which separate tasks can process.
EDGES_PER_SLICE = 10_000
# PageRank iterations between checkpoints. Bounds both the plan size and the work lost on failure.
_CHECKPOINT_INTERVAL = 10


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another, given two columns of 64-bit node ids.

    A component is identified by one of its nodes. Each iteration merges every node into the lowest-hash node
    it is known to be connected to, using a new hash seed each time. This shrinks any graph by a constant
    factor on average, so even long chains need only O(log n) iterations (randomised contraction;
    Bögeholz, Brand and Todor, 2020). Each task resolves components locally, ``edges_at_once`` edges at a
    time, which avoids a long tail of iterations that do little work.
    """
    propose = partial(graph_tasks.propose_leaders, edges_at_once=edges_at_once)
    with ScratchFolder(edges.sparkSession) as scratch:
        merges: list[tuple[DataFrame, bool]] = []
        edges = scratch.materialize(_simplify_graph(edges.toDF("a", "b")))
        while not edges.isEmpty():
            seed = F.lit(len(merges))
            hashed = edges.withColumns(
                {"hash_a": F.xxhash64(seed, "a"), "hash_b": F.xxhash64(seed, "b")}
            )
            proposals = hashed.mapInArrow(
                propose, "node BIGINT, leader BIGINT"
            ).groupBy("node")
            leaders = scratch.materialize(
                proposals.agg(
                    F.min_by("leader", F.xxhash64(seed, "leader")).alias("leader")
                )
            )
            can_broadcast = fits_broadcast(leaders)
            merges.append((leaders, can_broadcast))

            relabeled = join_skewed(
                edges, leaders.toDF("a", "leader_a"), ["a"], ["b"], small=can_broadcast
            )
            relabeled = join_skewed(
                relabeled,
                leaders.toDF("b", "leader_b"),
                ["b"],
                ["a"],
                small=can_broadcast,
            )
            edges = scratch.materialize(
                _simplify_graph(relabeled.select("leader_a", "leader_b").toDF("a", "b"))
            )

        # Propagate labels through the merges in reverse order: each node inherits its leader's component.
        components, can_broadcast = edges.toDF("node", "component"), True
        for leaders, can_broadcast_leaders in reversed(merges):
            leader_components = components.toDF("leader", "component")
            labeled = join_skewed(
                leaders,
                leader_components,
                ["leader"],
                ["node"],
                how="left",
                small=can_broadcast,
            )
            components = labeled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
            can_broadcast = can_broadcast_leaders
        return materialize(components)


def build_cooccurrence_edges(texts: DataFrame) -> DataFrame:
    """Return an edge ``a``, ``b`` for each pair of distinct adjacent terms, with its count as ``weight``."""
    tokens = F.col("terms")
    bigrams = F.arrays_zip(
        tokens.alias("left"), F.slice(tokens, 2, F.size(tokens)).alias("right")
    )
    pairs = (
        texts.select(terms("text").alias("terms"))
        .select(F.inline(bigrams))
        .filter("left != right")
    )
    edges = pairs.groupBy(
        F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
    )
    return edges.agg(F.count("*").alias("weight"))


def page_rank(
    edges: DataFrame,
    steps: int,
    damping: float = 0.85,
    slice_edges: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Run weighted PageRank on distinct edges ``a``, ``b``, ``weight``.

    Returns ``node``, ``strength`` and ``centrality``. Every iteration joins on the same edge slices, so
    Spark shuffles the edges once and then shuffles only one rank per slice.
    """

    def slice_count(degree_column: str) -> Column:
        return F.ceil(F.col(degree_column) / slice_edges)

    both_directions = F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("node")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("node")),
    )
    arcs = materialize(edges).select(F.inline(both_directions), "weight")
    node_aggs = [F.sum("weight").alias("strength"), F.count("*").alias("degree")]
    nodes = materialize(arcs.groupBy("node").agg(*node_aggs))
    n_nodes = max(1, nodes.count())

    hubs = nodes.filter(F.col("degree") > slice_edges).select(
        F.col("node").alias("source"), "degree"
    )
    arcs = join_skewed(arcs, hubs, ["source"], spread_by=["node"], how="left")
    arcs = arcs.withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("node"), slice_count("degree")), F.lit(0))
    )

    ranks = nodes.withColumn("centrality", F.lit(1 / n_nodes))
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        contributions = ranks.select(
            F.col("node").alias("source"),
            F.explode(F.sequence(F.lit(0), slice_count("degree") - 1)).alias("slice"),
            (F.col("centrality") / F.col("strength")).alias("share"),
        )
        centrality = (1 - damping) / n_nodes + damping * F.sum(
            F.col("share") * F.col("weight")
        )
        incoming = arcs.drop("degree").join(
            contributions.hint("shuffle_hash"), ["source", "slice"]
        )
        ranks = incoming.groupBy("node").agg(*node_aggs, centrality.alias("centrality"))
    return ranks.drop("degree")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and parallel edges."""
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.distinct()
