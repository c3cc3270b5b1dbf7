"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import numpy as np
import pytest

from termtide.llm import queries
from termtide.llm.frames import Workspace
from termtide.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from termtide.operators.graphs import connected_components
from tests.llm.brute_force import components, id_sort_key, simhash
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
)
from tests.support import data_dir, normalize_rows, collect_rows

NEAR_DUPLICATES = [
    (seed, f"{generate_text(0, 1500)} {generate_text(seed, seed)}")
    for seed in range(1, 30)
]
CORPUS = [
    *NEAR_DUPLICATES,
    *EDGE_CASE_DOCS,
    (None, "ONE"),
    (40, "a B"),
    (41, "A\tb "),
    (42, "É"),
    (43, "é"),
    (44, "x y"),
    (44, "x  y"),
]


def expected_groups(docs):
    docs = sorted(docs, key=lambda doc: id_sort_key(doc[0]))
    fingerprints = [simhash(text) for _, text in docs]
    return normalize_rows(
        (doc[0], fingerprint, docs[root_index][0])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, components(fingerprints, 2)
        )
    )


def test_groups_match_reference_on_edge_cases(spark, no_broadcast):
    actual = near_duplicate_groups(documents(spark, CORPUS)).collect()
    assert normalize_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == expected_groups(CORPUS)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, CORPUS))
    group_ids = {group_id for _, _, group_id in expected_groups(CORPUS)}
    assert collect_rows(deduplicated_df.drop("text")) == normalize_rows(
        (group_id, *CONFLICTING_COLUMNS) for group_id in group_ids
    )


@pytest.mark.parametrize("radius", [1, 3])
def test_tiling_oversized_buckets_preserves_connected_components(spark, radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.uint64(1) << rng.integers(
        44, 64, (600, 2 + 2 * radius), dtype=np.uint64
    )
    fingerprints = np.unique(
        np.bitwise_or.reduce(bit_flips, axis=1) ^ np.uint64(0xF0F0_1234_5678_9ABC)
    )
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(zip(signed_fingerprints)), "fingerprint BIGINT"
    )

    edges_df = build_fingerprint_edges(
        fingerprints_df, radius, Workspace(spark), shelf_size=50, tile_size=20
    )
    component_ids = dict(connected_components(edges_df).collect())
    component_pairs = set(
        zip(
            (component_ids.get(value, value) for value in signed_fingerprints),
            components(fingerprints, radius),
        )
    )
    assert (
        len(component_pairs)
        == len(dict(component_pairs))
        == len({root_index for _, root_index in component_pairs})
        < len(fingerprints)
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_hex(spark):
    docs = collect_rows(
        queries.read(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(docs)
    ]
    assert collect_rows(queries.simhash_groups(spark, data_dir("sf0.001"))) == expected
