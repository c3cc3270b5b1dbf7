"""Tests for connected components and PageRank against Python reference implementations."""

import random

import numpy as np
import pytest

from termtide.operators.graphs import connected_components, page_rank
from termtide.plans import sql
from tests.support import data_dir


def reference_components(edges):
    components = {}
    for a, b in edges:
        larger, smaller = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})),
            key=len,
            reverse=True,
        )
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    return components


@pytest.mark.parametrize("edges_at_once", [1, 100])
def test_connected_components_on_long_chain_star_and_disjoint_pairs(
    spark, no_broadcast, edges_at_once
):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (-3, -4),
    ]
    edges_df = spark.createDataFrame([*edges, (5000, 5000)], "a BIGINT, b BIGINT")
    results = connected_components(edges_df, edges_at_once).collect()

    members = {}
    for node, component in results:
        members.setdefault(component, set()).add(node)
    assert len(results) == len(reference_components(edges))
    assert all(
        members[component] == reference_components(edges)[component]
        for component in members
    )


def test_page_rank_matches_reference_when_hub_edges_are_split(spark):
    rng, num_nodes = random.Random(5), 60
    edges = {(0, node) for node in range(1, num_nodes)} | {
        tuple(sorted(rng.sample(range(num_nodes), 2))) for _ in range(100)
    }
    weighted_edges = [(a, b, rng.randint(1, 9)) for a, b in sorted(edges)]
    weights = np.zeros((num_nodes, num_nodes))
    for a, b, weight in weighted_edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(12):
        expected = 0.15 / num_nodes + 0.85 * weights @ (expected / weights.sum(axis=0))

    ranks_df = page_rank(
        spark.createDataFrame(weighted_edges, "a INT, b INT, weight BIGINT"),
        steps=12,
        slice_edges=4,
    )
    assert [row.centrality for row in sorted(ranks_df.collect())] == pytest.approx(
        expected
    )
