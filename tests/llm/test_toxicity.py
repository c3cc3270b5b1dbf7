"""Test toxicity scoring accuracy on held-out data."""

import weakref

import numpy as np
import pyarrow as pa
import pytest

from termtide.llm import queries, toxicity
from termtide.llm.kneser_ney import ClassModels, extract_char_ngrams
from termtide.llm.toxicity import ToxicityModel
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_text(seed, suffix):
    # "zorg" is a synthetic toxic term used only for testing.
    return f"{generate_text(seed, 50)} Zorg{suffix}! {generate_text(seed + 1000, 50)} zorgish"


@pytest.mark.parametrize("context", [b"", b"tid", b"ebbing", b"qqq"])
def test_next_byte_probabilities_sum_to_one_per_class(context):
    ngrams, ngram_ids = np.unique(
        extract_char_ngrams(pa.array([b"tide", b"tidal", b"ebbing", b"ebb"]))[0],
        return_inverse=True,
    )
    counts = np.stack(
        [
            np.bincount(ngram_ids[:11], minlength=len(ngrams)),
            np.bincount(ngram_ids[11:], minlength=len(ngrams)),
        ],
        1,
    )
    continuations = int.from_bytes(context) << 8 | np.arange(256)
    assert [
        probs.sum()
        for probs in ClassModels(ngrams, counts).probabilities(continuations)
    ] == pytest.approx([1, 1])


def test_flags_unseen_toxic_variants_but_not_edge_cases(spark):
    train_docs = [
        (
            seed,
            (
                make_toxic_text(seed, "aeiou"[seed % 5])
                if seed % 4 == 0
                else generate_text(seed, 100)
            ),
        )
        for seed in range(120)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(120)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (9001, 0),
        (9002, None),
    ]
    model = ToxicityModel.fit(
        documents(spark, train_docs + EDGE_CASE_DOCS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        max_per_class=60,
    )

    eval_docs = [
        (500, make_toxic_text(500, "ling")),
        (501, generate_text(501, 100)),
        (502, "kalo " * 500),
        *EDGE_CASE_DOCS,
    ]
    scored_rows = model.score(documents(spark, eval_docs)).collect()
    assert len(scored_rows) == len(eval_docs)
    assert all(0 <= row.toxicity <= 1 and row.score == "score" for row in scored_rows)
    assert [row.doc_id for row in scored_rows if row.toxicity >= 0.5] == [500]
    assert {
        row.log_ratio for row in scored_rows if row.doc_id in (9001, 9002, 9003)
    } == {0}


def test_flags_toxic_text_regardless_of_length(spark):
    train_docs = [
        (
            seed,
            (
                make_toxic_text(seed, "aeiou"[seed % 5])
                if seed % 4 == 0
                else generate_text(seed, 100)
            ),
        )
        for seed in range(120)
    ]
    train_docs = [
        (seed, f"{text} {generate_text(seed + 2000, 900)}") for seed, text in train_docs
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 4 == 0)) for seed in range(120)], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(documents(spark, train_docs), labels_df)

    toxic_texts = [
        make_toxic_text(seed, "aeiou"[seed % 5]) for seed in range(5000, 6000)
    ]
    eval_docs = enumerate(
        [" ".join(toxic_texts[:19]), " ".join(toxic_texts), generate_text(500, 100_000)]
    )
    short_toxic, long_toxic, non_toxic = (
        model.score(documents(spark, eval_docs)).orderBy("doc_id").collect()
    )
    assert min(short_toxic.toxicity, long_toxic.toxicity) >= 0.5 > non_toxic.toxicity
    assert long_toxic.log_ratio == pytest.approx(short_toxic.log_ratio, rel=0.1)


def test_handles_empty_training_set_and_empty_input(spark):
    model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert set(
        collect_rows(model.score(documents(spark, EDGE_CASE_DOCS)), "toxicity")
    ) == {(round(1 / 3, 9),)}
    assert model.score(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark):
    scores_df = queries.toxicity_scores(spark, data_dir("sf0.1"))
    held_out = (
        scores_df.where("held_out")
        .join(queries.read(spark, data_dir("sf0.1"), "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.toxic).mean() > 0.97
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85


def test_calibration_keeps_one_fold_model_in_memory_at_a_time(monkeypatch):
    live_models = weakref.WeakSet()
    live_counts = []
    original_cls = toxicity.ClassModels

    def build_tracked_models(ngrams, counts):
        live_models.add(models := original_cls(ngrams, counts))
        live_counts.append(len(live_models))
        return models

    monkeypatch.setattr(toxicity, "ClassModels", build_tracked_models)
    texts = pa.array([b"sea", b"salt", b"sky", b"cloud"])
    ngrams = np.unique(extract_char_ngrams(texts)[0])
    scorer = toxicity._CrossFittedScorer(ngrams, np.ones((len(ngrams), 4, 2)))
    for folds in ([0, 0, 1, 1], [1, 2, 3, 3]):
        scorer.log_ratios(texts, pa.array(folds))
    assert live_counts == [1, 1, 1, 1]
