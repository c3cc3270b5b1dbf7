"""Test decontamination on injected benchmark items, and its components against reference SVD and LCS results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termtide.llm import queries
from termtide.llm.decontamination import lcs_length, find_contamination
from termtide.llm.latent_space import LatentSpace, Passages
from termtide.llm.words import split_normalised_words
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING, answer STRING"
SYMBOLS = st.lists(st.integers(0, 4), max_size=80)


def make_contaminated_doc(seed, words):
    return (
        seed,
        f"{generate_text(seed, seed % 50)} {' '.join(words)} {generate_text(seed + 1000, 20)}",
    )


def replace_words(words, offsets):
    return ["other" if i % 5 in offsets else word for i, word in enumerate(words)]


@given(SYMBOLS, SYMBOLS)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    prev_row = [0] * (len(second) + 1)
    for symbol in first:
        row = [0]
        for i, other in enumerate(second):
            row.append(
                prev_row[i] + 1 if symbol == other else max(prev_row[i + 1], row[-1])
            )
        prev_row = row
    assert lcs_length(first, second) == prev_row[-1]


def test_latent_space_approximates_exact_svd(spark):
    texts, items = (
        pa.array([generate_text(seed, 48).encode() for seed in seeds])
        for seeds in (range(20, 200), range(20))
    )
    vocabulary = split_normalised_words(items).distinct
    corpus_terms, item_terms = (
        Passages.of(text_array, vocabulary).terms for text_array in (texts, items)
    )
    space = LatentSpace.fit(
        spark.createDataFrame(pa.table({"text": texts})),
        vocabulary,
        item_terms,
        rank=40,
    )

    def to_idf_matrix(passages):
        dense = np.zeros((len(passages), len(space.idf)))
        np.put_along_axis(dense, passages, space.idf[passages], axis=1)
        return (
            dense[:, 1:]
            / np.linalg.norm(dense, axis=1, keepdims=True)
            / np.sqrt(len(passages))
        )

    matrix = np.vstack([to_idf_matrix(corpus_terms), to_idf_matrix(item_terms)])
    basis = space.coordinates[1:] / space.idf[1:, None]
    assert basis.T @ basis == pytest.approx(np.eye(40), abs=1e-4)
    assert (
        np.square(matrix @ basis).sum()
        > 0.97 * np.square(np.linalg.svdvals(matrix)[:40]).sum()
    )


@pytest.mark.parametrize("block_bytes", [1 << 19, 8000])
def test_detects_copies_paraphrases_and_excerpts_without_false_positives(
    spark, block_bytes
):
    words = [generate_text(5000 + item_id, 40).split() for item_id in range(40)]
    items = [
        (item_id, " ".join(item_words), f"answer {item_id}")
        for item_id, item_words in enumerate(words)
    ]
    items += [
        items[0],
        (50, None, None),
        (51, "?!", "x"),
        (None, "Wholly unnumbered question", None),
    ]
    expected = {
        make_contaminated_doc(101, words[1]): [1],
        make_contaminated_doc(102, [f"“{word.upper()}”" for word in words[2]]): [2],
        make_contaminated_doc(103, replace_words(words[3], {2})): [3],
        make_contaminated_doc(104, [*replace_words(words[4], {1, 3}), "Answer: 4"]): [
            4
        ],
        make_contaminated_doc(105, [*replace_words(words[5], {1, 3}), "Answer: 6"]): [],
        make_contaminated_doc(106, words[6][:17]): [6],
        make_contaminated_doc(107, words[7][:8]): [],
        make_contaminated_doc(108, words[8][::-1]): [],
        make_contaminated_doc(
            109, words[0] + replace_words(words[9], {0}) + words[0]
        ): [0, 9],
        make_contaminated_doc(110, ["wholly", "unnumbered", "question"]): [None],
        (111, f"{EDGE_CASE_DOCS[5][1]} {items[11][1]}"): [11],
    }
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = find_contamination(
        documents(spark, [*expected, *EDGE_CASE_DOCS]),
        benchmark,
        block_bytes=block_bytes,
    ).collect()
    assert len(results) == len(expected) + len(EDGE_CASE_DOCS)
    for row in results:
        assert [match.item_id for match in row.matches] == expected.get(
            (row.doc_id, row.text), []
        ), row.doc_id
        assert (row.contaminated, row.found_0) == (bool(row.matches), "found_0")


def test_detects_sixteen_word_excerpt_at_any_item_offset(spark):
    words = [generate_text(5000 + item_id, 48).split() for item_id in range(40)]
    expected = {
        make_contaminated_doc(start, words[start][start : start + 16]): [start]
        for start in range(33)
    }
    expected[make_contaminated_doc(33, words[33][1:31])] = [33]
    expected[34, " ".join(words[34][8:24])] = [34]
    expected[35, " ".join(words[35][8:23])] = []
    # An excerpt split across two adjacent documents must not match.
    expected[36, " ".join(["other"] * 8 + words[36][8:16])] = []
    expected[37, " ".join(words[36][16:24] + ["other"] * 8)] = []

    benchmark = spark.createDataFrame(
        [
            (item_id, " ".join(item_words), None)
            for item_id, item_words in enumerate(words)
        ],
        ITEMS_SCHEMA,
    )
    results = find_contamination(
        documents(spark, expected).coalesce(1), benchmark
    ).collect()
    assert {
        (row.doc_id, row.text): [match.item_id for match in row.matches]
        for row in results
    } == expected
    assert all(
        match.overlap >= 1 / 3 and 0 < match.cosine <= 1
        for row in results
        for match in row.matches
    )


def test_multi_block_benchmark_preserves_rows_and_leaves_no_python_udf_in_plan(spark):
    items = [
        (item_id, generate_text(5000 + item_id, 40), None) for item_id in range(12)
    ]
    combined_text = " ".join(text for _, text, _ in items)
    docs = documents(
        spark,
        [
            (1, combined_text),
            (1, combined_text),
            (1, generate_text(1, 40)),
            (None, items[3][1]),
            (None, None),
        ],
    )
    result_df = find_contamination(
        docs.withColumn("hits", docs.id),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        block_bytes=1500,
    )

    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    row_counts = Counter(
        (row.doc_id, len(row.matches), row.hits) for row in result_df.collect()
    )
    assert row_counts == {
        (1, 12, "id"): 2,
        (1, 0, "id"): 1,
        (None, 1, "id"): 1,
        (None, 0, "id"): 1,
    }


def test_handles_empty_benchmark_or_corpus(spark):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    single_item_df = spark.createDataFrame([(1, "one", None)], ITEMS_SCHEMA)
    assert set(
        collect_rows(
            find_contamination(documents(spark, EDGE_CASE_DOCS), empty_df),
            "contaminated",
        )
    ) == {(False,)}
    assert find_contamination(documents(spark, []), single_item_df).isEmpty()


def test_query_flags_only_documents_containing_a_benchmark_item(spark):
    def normalize(text):
        words = split_normalised_words(pa.array([text.encode()]))
        return b" %b " % b" ".join(words.distinct.take(words.codes).to_pylist())

    dataset_dir = data_dir("sf0.01")
    items = [
        normalize(text)
        for (text,) in collect_rows(
            queries.read(spark, dataset_dir, "benchmark"), "text"
        )
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in collect_rows(
            queries.read(spark, dataset_dir, "documents"), "doc_id", "text"
        )
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert (
        collect_rows(
            queries.contaminated_documents(spark, dataset_dir), "doc_id", "contaminated"
        )
        == expected
    )
