"""Test that each pipeline stage removes exactly the test data designed to trigger it."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_toxic
from termtide.llm import frames
from termtide.session import get_parallelism
from termtide.sources.tables import write_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    documents,
    generate_text,
)
from tests.support import collect_rows

QUESTION = generate_text(700, 30, line_words=30)
LONG_LINE = generate_text(701, 3000, line_words=3000)


def make_toxic_text(seed):
    # "zorg" is a synthetic toxic term used only for testing.
    return f"{generate_text(seed, 60)} zorg zorgish"


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("dataset")
    train_df = documents(
        spark,
        [
            (seed, make_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 60))
            for seed in range(120)
        ],
    )
    train_df.write.parquet(f"{dataset_dir}/documents.parquet")
    train_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic").write.parquet(
        f"{dataset_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        f"{dataset_dir}/benchmark.parquet"
    )
    return str(dataset_dir)


def test_each_stage_processes_previous_stage_output(spark, dataset, tmp_path):
    corpus = [
        (1, generate_text(801, 36)),
        (2, make_toxic_text(802)),
        (3, generate_text(801, 36)),
        (4, f"{generate_text(801, 24)}\nA line of its own."),
        (5, LONG_LINE),
        (6, LONG_LINE.replace(" ", "  ")),
        (7, f"{generate_text(807, 20)} {QUESTION}"),
        *EDGE_CASE_DOCS,
    ]
    docs_df, ids_by_stage = (
        documents(spark, corpus).withColumn("n_chars", F.length("text")),
        [],
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in STAGES[:-1]:
        docs_df = write_table(stage(spark, docs_df, dataset), f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append({doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")})

    dropped_ids = [
        before - after
        for before, after in zip([dict(corpus).keys(), *ids_by_stage], ids_by_stage)
    ]
    assert dropped_ids == [{2}, {3}, {6, 9002, 9003}, {7}]
    assert collect_rows(docs_df.filter("doc_id = 4")) == [
        (4, "A line of its own.", *CONFLICTING_COLUMNS, 18)
    ]
    tokenized_rows = STAGES[-1][1](spark, docs_df, dataset).collect()
    assert len(tokenized_rows) == len(ids_by_stage[-1])
    assert all(
        row.round_trips and len(row.token_ids) == 4 * row.n_tokens
        for row in tokenized_rows
    )


def test_stage_processes_large_partition_in_small_batches(
    spark, dataset, default_batches, monkeypatch
):
    original_chunks = frames.chunks
    n_docs = 300 * get_parallelism(spark)

    def chunks_with_size_check(texts, max_bytes):
        if texts.nbytes > 2 << 20:
            raise MemoryError(f"a batch of {texts.nbytes} bytes")
        return original_chunks(texts, max_bytes)

    monkeypatch.setattr(frames, "chunks", chunks_with_size_check)
    docs_df = spark.range(n_docs).select(
        F.col("id").alias("doc_id"), F.lit(LONG_LINE).alias("text")
    )
    assert drop_toxic(spark, docs_df, dataset).count() == n_docs


def test_all_stages_handle_empty_input(spark, dataset):
    assert all(
        stage(spark, documents(spark, []), dataset).isEmpty() for _, stage in STAGES
    )
