"""Test the distributed suffix array against a naive sort, and line deduplication against a sequential scan."""

import os
import random

import pytest

from corpus_pipeline import delete_repeated_lines
from termtide.llm import queries
from termtide.llm.frames import Workspace
from termtide.llm.line_dedup import LineIndex
from termtide.llm.prefix_doubling import build_suffix_array
from tests.llm.brute_force import deduplicate_line_runs
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
)
from tests.support import normalize_rows, collect_rows


@pytest.fixture
def many_tasks(configure, no_broadcast):
    """Make groups of equal suffixes span multiple tasks and Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def test_suffix_array_and_lcp_match_naive_sort(spark, many_tasks):
    rng = random.Random(0)
    texts = [
        rng.choices([-3, 0, 8], [6, 1, 1], k=rng.randint(1, 9)) for _ in range(40)
    ] + [[-3] * 8, [0, 8] * 4] * 2
    records = [(text_id, 0, text) for text_id, text in enumerate(texts)]
    sequences_df = spark.createDataFrame(
        records, "id BIGINT, version BIGINT, symbols ARRAY<BIGINT>"
    )

    suffixes = sorted(
        (text[offset:], text_id, offset)
        for text_id, text in enumerate(texts)
        for offset in range(len(text))
    )
    expected = [
        (
            index,
            text_id,
            offset,
            len(os.path.commonprefix([suffix, suffixes[index - 1][0]])) if index else 0,
        )
        for index, (suffix, text_id, offset) in enumerate(suffixes)
    ]
    assert (
        collect_rows(
            build_suffix_array(sequences_df, 1, Workspace(spark)),
            "index",
            "id",
            "place",
            "lcp",
        )
        == expected
    )


def test_removes_duplicate_runs_but_keeps_single_repeated_lines(spark):
    index = LineIndex(
        documents(spark, [(2, "x\n a\n\nb\r\nc\ny"), (1, "a\nb\nc"), (3, "b\nz\na")])
    )
    actual = collect_rows(
        index.delete_later_copies(), "doc_id", "text", "n_deleted_lines"
    )
    assert actual == [(1, "a\nb\nc", 0), (2, "x\n\ny", 3), (3, "b\nz\na", 0)]
    assert collect_rows(index.maximal_runs()) == [(2, 1, 1, 0, 3)]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_deduplication_matches_reference_on_edge_cases(spark, no_broadcast, min_lines):
    rng = random.Random(min_lines)
    corpus = [
        (seed, "\n".join(rng.choices(["a", "b", "é ", "", f"own {seed}"], k=7)))
        for seed in range(60)
    ] + EDGE_CASE_DOCS
    deduplicated_df = LineIndex(
        documents(spark, corpus), min_lines
    ).delete_later_copies()

    expected_by_id = {
        result[0]: result for result in deduplicate_line_runs(set(corpus), min_lines)
    }
    expected = normalize_rows(
        (*expected_by_id[doc_id], *CONFLICTING_COLUMNS) for doc_id, _ in corpus
    )
    assert (
        collect_rows(
            deduplicated_df, "doc_id", "text", "n_deleted_lines", *CONFLICTING_COLUMNS
        )
        == expected
    )


def test_query_and_pipeline_deduplicate_single_lines(spark, tmp_path):
    shared_line = generate_text(0, 60, line_words=60)
    unique_texts = [generate_text(seed, 12) for seed in range(1, 5)]
    first_text = f"{unique_texts[0]}\n{shared_line}\n{unique_texts[1]}"
    docs_df = documents(
        spark,
        [
            (1, first_text),
            (2, f"{unique_texts[2]}\n{shared_line}\n{unique_texts[3]}"),
            (3, shared_line),
            (4, "a\nb\na"),
        ],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    expected = [
        (1, first_text, 0),
        (2, f"{unique_texts[2]}\n{unique_texts[3]}", 1),
        (3, "", 1),
        (4, "a\nb", 1),
    ]
    assert (
        collect_rows(
            queries.deduplicated_lines(spark, str(tmp_path)),
            "doc_id",
            "text",
            "n_deleted_lines",
        )
        == expected
    )
    deduplicated_df = delete_repeated_lines(spark, docs_df, str(tmp_path))
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, text, _ in expected if text
    ]


def test_empty_input_returns_empty_output(spark):
    assert LineIndex(documents(spark, [])).delete_later_copies().isEmpty()
