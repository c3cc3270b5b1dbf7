"""Tests for models against dense linear algebra and held-out labels. Saved models must reproduce their results."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termtide import schemas
from termtide.models import subjects
from termtide.models.subjects import fit_subjects, predict_subjects
from termtide.operators.corpus import Corpus
from termtide.operators.joins import BROADCAST_BYTES_KEY
from termtide.plans import inputs
from termtide.sources.dataset import read_table
from termtide.sources.scratch import ScratchFolder
from tests.support import data_dir, collect_rows, run_sql

UNANIMOUS_LABELS_SQL = "SELECT doc_key, min(subject) FROM subject_labels GROUP BY doc_key HAVING count(DISTINCT subject) = 1"


@pytest.fixture(params=["sf0.01", None])
def folder(request, odd_dir):
    return data_dir(request.param) if request.param else odd_dir


@pytest.fixture
def documents(spark):
    """Return four copies each of three texts, plus one document with no terms."""
    texts = ["sea wave salt", "sea wave wave", "sky cloud"] * 4 + ["..."]
    return spark.createDataFrame(
        [(seq, f"k{seq:02}", text) for seq, text in enumerate(texts)], schemas.TEXTS
    )


@pytest.fixture
def wordy(spark):
    """Return 60 documents, each with 30 tokens sampled from 40 shared terms plus 200 terms unique to it."""
    rng = np.random.default_rng(0)
    texts = [
        " ".join(
            [
                *map("w{}".format, rng.integers(40, size=30)),
                *(f"d{seq}x{i}" for i in range(200)),
            ]
        )
        for seq in range(60)
    ]
    return spark.createDataFrame(
        [(seq, f"k{seq:02}", text) for seq, text in enumerate(texts)], schemas.TEXTS
    )


@pytest.fixture
def stored_numbers(monkeypatch):
    """Record the total number of vector elements in each materialized intermediate table."""
    element_counts = []
    original_materialize = ScratchFolder.materialize

    def spy_materialize(scratch, df):
        materialized_df = original_materialize(scratch, df)
        if "vector" in materialized_df.columns:
            element_counts.append(
                materialized_df.agg(F.sum(F.size("vector"))).first()[0] or 0
            )
        return materialized_df

    monkeypatch.setattr(ScratchFolder, "materialize", spy_materialize)
    return element_counts


def read_labels(dataset_dir):
    return dict(zip(*run_sql(dataset_dir, UNANIMOUS_LABELS_SQL).to_pydict().values()))


def test_subject_classifier_beats_majority_baseline_on_held_out_documents(
    spark, tmp_path
):
    dataset_dir = data_dir("sf0.01")
    texts_df = inputs.read_latest_texts(spark, dataset_dir)
    labels = read_labels(dataset_dir)
    predictions_df = fit_subjects(
        texts_df, read_table(spark, dataset_dir, "subject_labels"), str(tmp_path)
    )
    predictions = predictions_df.collect()

    majority_label = Counter(
        labels[row.doc_key] for row in predictions if row.role == "train"
    ).most_common(1)[0][0]
    held_out = [
        (labels[row.doc_key], row.predicted)
        for row in predictions
        if row.role == "test"
    ]
    accuracy = np.mean([label == predicted for label, predicted in held_out])
    assert (
        accuracy >= np.mean([label == majority_label for label, _ in held_out]) + 0.25
    )
    assert spark.read.json(f"{tmp_path}/accuracy").first()["accuracy"] == pytest.approx(
        accuracy
    )
    assert collect_rows(
        predict_subjects(texts_df, str(tmp_path)), "doc_key", "predicted"
    ) == collect_rows(predictions_df, "doc_key", "predicted")


def test_common_terms_bypass_skew_join_when_model_is_too_large_to_broadcast(
    spark, configure, monkeypatch, tmp_path
):
    texts = [
        " ".join([*map("w{}".format, range(30)), f"s{seq % 2}", f"own{seq}"])
        for seq in range(200)
    ]
    documents_df = spark.createDataFrame(
        [(seq, str(seq), text) for seq, text in enumerate(texts)], schemas.TEXTS
    )
    labels_df = documents_df.selectExpr("doc_key", "string(seq % 2) AS subject")
    join_input_counts = []
    original_join = subjects.join_skewed

    def spy_join(terms_df, *args):
        join_input_counts.append(terms_df.count())
        return original_join(terms_df, *args)

    monkeypatch.setattr(subjects, "join_skewed", spy_join)
    configure(BROADCAST_BYTES_KEY, 2000)
    assert collect_rows(
        fit_subjects(documents_df, labels_df, str(tmp_path)), "doc_key", "predicted"
    ) == collect_rows(labels_df)
    assert 0 < sum(join_input_counts) <= len(texts)


@pytest.mark.parametrize("subject", [None, "only"])
def test_fit_subjects_handles_no_labels_or_single_class(documents, tmp_path, subject):
    labels_df = documents.select(
        "doc_key", F.lit(subject).cast("string").alias("subject")
    )
    assert (
        collect_rows(fit_subjects(documents, labels_df, str(tmp_path)), "predicted")
        == [(subject,)] * 13
    )


def test_corpus_blocks_can_be_sized_by_text_bytes(spark):
    documents_df = spark.range(2000).selectExpr(
        "id AS seq", "string(id) AS doc_key", "repeat('wave ', 20) AS text"
    )
    blocks = Corpus(documents_df, block_bytes=2000).blocks
    assert blocks.total == 2000
    assert max(blocks.sizes) <= 2 * 20
