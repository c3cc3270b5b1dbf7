"""Test the label model against known accuracies, and the quality scorer against unseen ground-truth labels."""

import numpy as np
import pytest

from termtide.llm import queries
from termtide.llm.quality import LabelModel, QualityModel
from termtide.llm.quality_signals import ABSTAIN, LABELLING_FUNCTIONS
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, collect_rows

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(30)),
]


def test_label_model_estimates_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.6, 0.95, len(LABELLING_FUNCTIONS))
    true_labels = rng.random((20_000, 1)) < 0.7
    votes = np.where(
        rng.random((len(true_labels), len(accuracies))) < accuracies,
        true_labels,
        ~true_labels,
    ).astype(np.uint8)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert model.share == pytest.approx(0.7, abs=0.02)
    assert np.mean((model.posteriors(votes) > 0.5) == true_labels[:, 0]) > 0.97


def test_classifies_unseen_docs_and_scores_edge_cases(spark):
    def make_corpus(seeds):
        return [
            (
                seed,
                (
                    TEXT_CORRUPTIONS[seed % 3](generate_text(seed, 90))
                    if seed % 4 == 0
                    else generate_text(seed, 90)
                ),
            )
            for seed in seeds
        ]

    model = QualityModel.fit(
        documents(spark, make_corpus(range(100)) + EDGE_CASE_DOCS), steps=4
    )
    scored_rows = model.score(
        documents(spark, make_corpus(range(200, 240)) + EDGE_CASE_DOCS)
    ).collect()
    quality_by_id = {row.doc_id: row.quality for row in scored_rows}
    assert len(scored_rows) == 40 + len(EDGE_CASE_DOCS)
    assert all(0 <= row.quality <= 1 and row.result == "result" for row in scored_rows)
    assert [seed for seed in range(200, 240) if quality_by_id[seed] < 0.5] == list(
        range(200, 240, 4)
    )
    assert quality_by_id[9001] == quality_by_id[9002] == quality_by_id[9003] == 0


def test_handles_empty_training_set_and_empty_input(spark):
    model = QualityModel.fit(documents(spark, []), steps=1)
    assert collect_rows(
        model.score(documents(spark, [(1, "Some words.")])), "quality"
    ) == [(0.5,)]
    assert model.score(documents(spark, [])).isEmpty()


def test_query_agrees_with_unseen_labels(spark):
    labels_df = queries.read(spark, data_dir("sf0.01"), "labels")
    labelled_scores = (
        queries.quality_scores(spark, data_dir("sf0.01"))
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (labelled_scores.keep == labelled_scores.quality).mean() > 0.98
