"""Test prefix-free parsing against a naive sort, and substring deduplication against a brute-force scan."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtide.llm import queries, substring_dedup
from termtide.llm.prefix_free_parsing import rolling_hashes, argsort_suffixes
from termtide.llm.substring_dedup import remove_repeats
from tests.llm.brute_force import deduplicate_substrings
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, normalize_rows, collect_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abracadabra"]), min_size=1
).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_BYTES, st.integers(1, 5), st.integers(2, 9))
def test_prefix_free_parsing_builds_suffix_array(text, window, spacing):
    actual = argsort_suffixes(np.frombuffer(text, np.uint8), window, spacing)
    assert actual.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_rolling_hash_is_position_independent():
    hashes = rolling_hashes(np.frombuffer(b"abcdefg" * 1000, np.uint8), 5)
    assert len(set(hashes.tolist())) == 7


def test_removal_requires_min_length_match_in_lower_doc_id(spark):
    min_length_text = "".join(map(chr, range(48, 98)))
    corpus = [
        (1, min_length_text + min_length_text),
        (2, f"<{min_length_text}>"),
        (3, min_length_text[:49]),
        (4, min_length_text[49:] + "!" * 60),
        (5, "!" * 51),
    ]
    assert collect_rows(
        remove_repeats(documents(spark, corpus)), "doc_id", "spans", "kept"
    ) == [
        (1, [], 2 * min_length_text.encode()),
        (2, [(1, 51)], b"<>"),
        (3, [], min_length_text[:49].encode()),
        (4, [], b"a" + b"!" * 60),
        (5, [(0, 51)], b""),
    ]


@pytest.mark.parametrize(("min_bytes", "route_copies"), [(50, 8192), (50, 3), (9, 2)])
def test_deduplication_matches_reference_regardless_of_partitioning(
    spark, no_broadcast, monkeypatch, min_bytes, route_copies
):
    monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", 2000)
    rng = random.Random(route_copies)
    source = generate_text(0, 300)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return rng.choice(
            [
                source[start : start + rng.randint(30, 200)],
                source[:90],
                "ab" * rng.randint(20, 60),
            ]
        )

    corpus = [
        (seed // 2 * 2, sample_excerpt() + generate_text(seed, 2) + sample_excerpt())
        for seed in range(1, 80)
    ]
    corpus += [*EDGE_CASE_DOCS, (None, source), (9100, EDGE_CASE_DOCS[5][1][:150_000])]
    actual_df = remove_repeats(
        documents(spark, corpus), min_bytes, route_copies, block_bytes=1500
    )
    assert collect_rows(actual_df) == normalize_rows(
        deduplicate_substrings(corpus, min_bytes)
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_returns_sha256_of_deduplicated_bytes(spark):
    docs = collect_rows(
        queries.read(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    assert collect_rows(
        queries.deduplicated_substrings(spark, data_dir("sf0.001"))
    ) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in deduplicate_substrings(docs, 50)
    ]
