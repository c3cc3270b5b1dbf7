"""Toxicity scores from class-conditional Kneser-Ney models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.arrays import (
    sizes_to_offsets,
    chunks,
    factorize_rows,
    sigmoid,
    offsets_to_segment_ids,
    release_memory,
)
from termtide.llm.frames import (
    CHUNK_BYTES,
    Columns,
    Workspace,
    text_bytes,
    with_kernel_columns,
)
from termtide.llm.kneser_ney import ClassModels, extract_char_ngrams
from termtide.llm.words import split_normalised_words
from termtide.session import ensure_min_partitions

_FOLDS = 4
# Pseudocount added to each text's word count, so one unusual word cannot dominate a very short text.
_LENGTH_PRIOR = 50
_STRETCH_WORDS = 1_000
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Compares a text's length-normalised log-likelihoods under a toxic and a non-toxic model.

    Each text is split evenly into segments of at most 1,000 words, and words are deduplicated within each segment.
    Log ratios and word counts are summed over all segments, so the normalised score does not decay with text length.
    The models use byte n-grams within words, which lets them generalise to unseen forms of a known stem.
    """

    models: ClassModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 5_000,
        max_ngrams: int = 1_000_000,
    ) -> ToxicityModel:
        """Fit on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Training samples the ``max_per_class`` ids with the lowest hash in each class and keeps the ``max_ngrams`` most
        frequent n-grams. Null ids and labels are ignored, an id with both labels is treated as toxic, and duplicate
        rows count once. If either class has no texts, every score is the smoothed fraction of toxic labels.
        """
        sample, class_sizes = _sample_by_class(docs, labels, max_per_class)
        with Workspace(docs.sparkSession) as workspace:
            sample = ensure_min_partitions(workspace.materialize(sample))
            ngrams, counts = _count_ngrams(sample, max_ngrams)
            inputs = [F.col("text"), F.col("fold")]
            score_fn = _CrossFittedScorer(ngrams, counts).log_ratios
            scored = with_kernel_columns(
                sample.sortWithinPartitions("fold"),
                inputs,
                score_fn,
                "log_ratio DOUBLE",
            )
            release_memory()
            scored = scored.select("log_ratio", "toxic").collect()
        return cls(
            ClassModels(ngrams, counts.sum(axis=1)), *_calibrate(scored, class_sizes)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the per-word ``log_ratio`` and the ``toxicity`` probability of each row's full ``text``.

        A null or empty text has a log ratio of 0. Duplicate rows are kept, empty input gives empty output, and other
        columns pass through unless their names collide with an output column.
        """
        return with_kernel_columns(
            docs, [text_bytes()], self._score, "log_ratio DOUBLE, toxicity DOUBLE"
        )

    def _score(self, texts: pa.Array) -> Columns:
        scores = _compute_log_ratios(self.models, texts)
        return scores | {
            "toxicity": sigmoid(self.slope * scores["log_ratio"] + self.intercept)
        }


class _CrossFittedScorer:
    """Computes out-of-fold scores, because a model overestimates the likelihood of its own training texts.

    Only one fold's model is cached at a time, so input should be sorted by fold.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._grams, self._counts = ngrams, counts
        self._held: dict[int, ClassModels] = {}

    def log_ratios(self, texts: pa.Array, folds: pa.Array) -> Columns:
        """Return the out-of-fold ``log_ratio`` of each text."""
        ratios = np.zeros(len(texts))
        for fold in folds.unique().to_pylist():
            in_fold = folds.to_numpy() == fold
            ratios[in_fold] = _compute_log_ratios(
                self._without(fold), texts.filter(in_fold)
            )["log_ratio"]
        return {"log_ratio": ratios}

    def _without(self, fold: int) -> ClassModels:
        if fold not in self._held:
            self._held.clear()
            self._held[fold] = ClassModels(
                self._grams, self._counts.sum(axis=1) - self._counts[:, fold]
            )
        return self._held[fold]


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return one (``text``, ``toxic``, ``fold``) row per sampled id, and the number of labelled ids in each class."""
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1) AND doc_id IS NOT NULL"
    )
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    non_toxic, toxic = (
        labelled.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = texts.select(
        "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
    )
    return sample, np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])


def _count_ngrams(sample: DataFrame, max_ngrams: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's sorted n-grams and their counts by fold and class."""
    count_cols = [f"cell_{i}" for i in range(2 * _FOLDS)]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], CHUNK_BYTES)
        ):
            vocab, text_idx, word_idx = _distinct_words(rows["text"])
            fold_class_idx = (2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy())[
                text_idx
            ]
            ngrams, offsets = extract_char_ngrams(vocab)
            first_idx, codes = factorize_rows(ngrams)
            counts = {"gram": ngrams[first_idx]}
            for i, name in enumerate(count_cols):
                word_counts = np.bincount(
                    word_idx[fold_class_idx == i], minlength=len(vocab)
                )
                counts[name] = np.bincount(
                    codes, np.repeat(word_counts, np.diff(offsets))
                ).astype(np.int64)
            yield pa.record_batch(counts)

    ngram_counts = sample.mapInArrow(
        count_partition, ", ".join(f"{name} BIGINT" for name in ["gram", *count_cols])
    )
    ngram_counts = ngram_counts.groupBy("gram").agg(
        *(F.sum(name).cast("float").alias(name) for name in count_cols)
    )
    with Workspace(sample.sparkSession) as workspace:
        ngram_counts = workspace.materialize(ngram_counts)
        if ngram_counts.count() > max_ngrams:
            ngram_counts = ngram_counts.orderBy(
                -sum(map(F.col, count_cols)), "gram"
            ).limit(max_ngrams)
        table = ngram_counts.toArrow().sort_by("gram")
    return table["gram"].to_numpy(), np.stack(
        [table[name] for name in count_cols], axis=1
    ).reshape(-1, _FOLDS, 2)


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a chunk's vocabulary, and the text and word indices of each distinct (segment, word) pair."""
    words = split_normalised_words(texts)
    text_idx = offsets_to_segment_ids(words.bounds)
    sizes = np.diff(words.bounds)
    positions = np.arange(len(text_idx)) - words.bounds[text_idx]
    n_segments = -(-sizes // _STRETCH_WORDS)
    segment_ids = (
        sizes_to_offsets(n_segments)[text_idx]
        + positions * n_segments[text_idx] // sizes[text_idx]
    )
    first_idx, _ = factorize_rows(segment_ids, words.codes)
    return words.distinct, text_idx[first_idx], words.codes[first_idx]


def _compute_log_ratios(models: ClassModels, texts: pa.Array) -> Columns:
    vocab, text_idx, word_idx = _distinct_words(texts)
    sums = np.bincount(text_idx, models.log_ratios(vocab)[word_idx], len(texts))
    return {
        "log_ratio": sums
        / (np.bincount(text_idx, minlength=len(texts)) + _LENGTH_PRIOR)
    }


def _calibrate(
    scored: Sequence[tuple[float, int]], class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit the log-odds slope and intercept by Platt scaling, reweighting each class to its size before sampling."""
    if not class_sizes.all():
        return 0.0, float(np.log((class_sizes[1] + 1) / (class_sizes[0] + 2)))
    ratios, labels = map(np.array, zip(*sorted(scored)))
    sample_sizes = np.bincount(labels)
    weights = (class_sizes / sample_sizes)[labels]
    targets = (np.array([1, sample_sizes[1] + 1]) / (sample_sizes + 2))[labels]
    features = np.stack([ratios, np.ones_like(ratios)])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(coefs @ features)
        hessian = (features * weights * probs * (1 - probs)) @ features.T
        coefs += (
            np.linalg.lstsq(hessian, features @ (weights * (targets - probs)))[0] / 2
        )
    return float(coefs[0]), float(coefs[1])
