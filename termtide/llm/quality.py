"""Weakly supervised quality classifier: a label model aggregates heuristic votes to train a linear model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.arrays import to_binary_array, flatten_binary, sigmoid
from termtide.llm.frames import (
    Columns,
    Workspace,
    sum_over_chunks,
    text_bytes,
    with_kernel_columns,
)
from termtide.llm.quality_signals import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    QualitySignals,
)
from termtide.session import ensure_min_partitions

_CHUNK_BYTES = 1 << 19
_SIGNALS_SCHEMA = "votes BINARY, features BINARY, has_words BOOLEAN"
_EM_STEPS = 200
# Smoothing prior indexed by [vote, true class], worth two texts per class. Separates the classes on a one-class corpus.
_VOTE_PSEUDOCOUNTS = np.array([[1.0, 0.1], [1.0, 1.9]])
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Generative model of labelling function votes (Dawid and Skene, 1979).

    ``share`` is the prior probability of a good text, and ``chances[function, vote, true_class]`` is the conditional
    probability of each vote. Abstentions are ignored because many functions abstain together on short texts, which
    would otherwise be learned as a class.
    """

    share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit distinct vote patterns by expectation-maximisation, initialising those with 2+ bad votes as likely bad."""
        p_good = 0.98 - 0.96 * (np.count_nonzero(patterns == BAD, axis=1) >= 2)
        for _ in range(_EM_STEPS):
            class_counts = np.stack([counts * (1 - p_good), counts * p_good])
            vote_counts = np.array(
                [
                    [np.bincount(votes, weights, 3) for weights in class_counts]
                    for votes in patterns.T
                ]
            )
            vote_counts = (
                vote_counts.transpose(0, 2, 1)[:, :ABSTAIN] + _VOTE_PSEUDOCOUNTS
            )
            model = cls(
                (class_counts[1].sum() + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=1, keepdims=True),
            )
            p_good, prev_p_good = model.posteriors(patterns), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-7):
                break
        return model

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each labelling function, excluding abstentions."""
        joint = self.chances * [1 - self.share, self.share]
        p_correct = joint[:, BAD, BAD] + joint[:, GOOD, GOOD]
        return {
            lf.measure: float(accuracy)
            for lf, accuracy in zip(LABELLING_FUNCTIONS, p_correct)
        }

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = np.insert(
            np.log(self.chances[..., GOOD] / self.chances[..., BAD]), ABSTAIN, 0, axis=1
        )
        margins = sum(weights[column] for weights, column in zip(log_ratios, votes.T))
        return sigmoid(np.log(self.share / (1 - self.share)) + margins)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression over hashed features, with the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, width: int = 512, steps: int = 7) -> QualityModel:
        """Train on every ``text`` with at least one word, using ``steps`` Newton iterations and ``width`` features.

        The texts are scanned once. The driver collects one count per vote pattern (at most ``3 ** n`` for ``n``
        labelling functions) and one ``width`` by ``width`` matrix per iteration. A model trained on empty input
        scores 0.5 for every text that contains words.
        """
        with Workspace(docs.sparkSession) as workspace:
            texts = ensure_min_partitions(docs.select("text"))
            kernel = partial(_extract_signals, width)
            signals = with_kernel_columns(
                texts, [text_bytes()], kernel, _SIGNALS_SCHEMA, _CHUNK_BYTES
            ).filter("has_words")
            signals = workspace.materialize(signals.select("votes", "features"))

            patterns = signals.groupBy("votes").count().toArrow().sort_by("votes")
            votes = flatten_binary(patterns["votes"])[0].reshape(
                -1, len(LABELLING_FUNCTIONS)
            )
            model = cls(
                LabelModel.fit(votes, patterns["count"].to_numpy()), np.zeros(width)
            )
            for _ in range(steps):
                derivatives = sum_over_chunks(
                    signals.select(F.concat("votes", "features")),
                    model._derivatives,
                    (width + 1, width),
                )
                step = np.linalg.solve(
                    derivatives[1:] + _L2_PENALTY * np.eye(width),
                    derivatives[0] - _L2_PENALTY * model.weights,
                )
                model = cls(model.label_model, model.weights + step)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level ``quality`` score from 0 to 1 and the label model's posterior as ``weak_label``.

        Both are 0 for null texts and texts without words. Duplicate rows are preserved, and empty input gives empty
        output. Other columns pass through unless their names collide with an output column.
        """
        return with_kernel_columns(
            docs,
            [text_bytes()],
            self._score,
            "quality DOUBLE, weak_label DOUBLE",
            _CHUNK_BYTES,
        )

    def _score(self, texts: pa.Array) -> Columns:
        signals = QualitySignals(texts)
        features = signals.features(len(self.weights))
        return {
            "quality": sigmoid(features @ self.weights) * features[:, 0],
            "weak_label": self.label_model.posteriors(signals.votes()) * features[:, 0],
        }

    def _derivatives(self, examples: pa.Array) -> np.ndarray:
        """Return the gradient of the soft-label log-likelihood, stacked on top of its negative Hessian."""
        rows = flatten_binary(examples)[0].reshape(len(examples), -1)
        votes = rows[:, : len(LABELLING_FUNCTIONS)]
        features = rows[:, len(LABELLING_FUNCTIONS) :].view(np.float16).astype(float)
        predictions = sigmoid(features @ self.weights)
        scaled = features * np.sqrt(predictions * (1 - predictions))[:, None]
        return np.vstack(
            [
                (self.label_model.posteriors(votes) - predictions) @ features,
                scaled.T @ scaled,
            ]
        )


def _extract_signals(width: int, texts: pa.Array) -> Columns:
    signals = QualitySignals(texts)
    row_offsets = np.arange(len(texts) + 1)
    features = signals.features(width)
    return {
        "votes": to_binary_array(
            signals.votes().ravel(), row_offsets * len(LABELLING_FUNCTIONS)
        ),
        "features": to_binary_array(features.ravel(), row_offsets * width),
        "has_words": features[:, 0] > 0,
    }
