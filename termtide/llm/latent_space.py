"""Latent semantic analysis (LSA) of short TF-IDF passages, fitted with a distributed randomised SVD.

The vocabulary is limited to terms in the query passages, since no other term can contribute to a dot product with
a query. This bounds the model size, while the frequencies and the subspace are still estimated from the full corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termtide.llm.arrays import sizes_to_offsets, concat_ranges, stable_argsort
from termtide.llm.frames import sum_over_chunks
from termtide.llm.words import normalised_word_lists

PASSAGE_WORDS = 16
_OVERSAMPLING = 16
_ROW_BATCH_SIZE = 64


class Passages(NamedTuple):
    """Texts split into rows of ``PASSAGE_WORDS`` term ids. Text ``i`` spans rows ``bounds[i] : bounds[i + 1]``.

    Term ids start at 1. Id 0 marks out-of-vocabulary words and the padding in a text's last row.
    """

    terms: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> Passages:
        """Tokenize texts and split them into passages. The texts must be valid UTF-8."""
        words = normalised_word_lists(texts)
        term_ids = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
        return cls(*_pad_to_rows(term_ids, words.value_lengths().to_numpy()))


@dataclass(frozen=True)
class LatentSpace:
    """The ``idf`` and IDF-weighted latent ``coordinates`` of each term, indexed by term id (including id 0)."""

    idf: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        vocabulary: pa.Array,
        queries: np.ndarray,
        rank: int,
        seed: int = 0,
    ) -> LatentSpace:
        """Fit on all passages of a single text column and on the query passages, weighting the two sets equally.

        The first pass counts the passages containing each term. The second multiplies the Gram matrix of the
        L2-normalised passages by a random sketch, which yields the leading right singular vectors without a third
        pass (Nystrom approximation; Tropp, Yurtsever, Udell and Cevher, 2017).
        """
        n_terms = len(vocabulary) + 1
        counts = sum_over_chunks(texts, partial(_count_terms, vocabulary), (n_terms,))
        idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
        idf[0] = 0

        # One power iteration biases the sketch towards the query passages before it is applied to the corpus.
        sketch = np.random.default_rng(seed).standard_normal(
            (n_terms, min(n_terms, rank + _OVERSAMPLING)), np.float32
        )
        sketch = np.linalg.qr(_gram_matmul(queries, idf, sketch))[0]
        corpus_product = sum_over_chunks(
            texts, partial(_sketch_texts, vocabulary, idf, sketch), sketch.shape
        )
        product = corpus_product / max(1, counts[0]) + _gram_matmul(
            queries, idf, sketch
        ) / len(queries)

        eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
        is_stable = eigenvalues > 1e-5 * eigenvalues.max()
        basis = np.linalg.svd(
            product @ (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])),
            full_matrices=False,
        )[0]
        return cls(idf, (basis[:, :rank] * idf[:, None]).astype(np.float32, order="C"))

    def project(self, passages: np.ndarray) -> np.ndarray:
        """Project each row of term ids into the latent space, counting each term once per passage."""
        return _row_sums(self.coordinates, mask_duplicate_terms(passages))


def mask_duplicate_terms(passages: np.ndarray) -> np.ndarray:
    """Return the term ids sorted within each row, with duplicates replaced by 0."""
    sorted_terms = np.sort(passages, axis=1)
    sorted_terms[:, 1:] *= sorted_terms[:, 1:] != sorted_terms[:, :-1]
    return sorted_terms


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""
    passages = Passages.of(texts, vocabulary).terms
    counts = np.bincount(
        mask_duplicate_terms(passages).ravel(), minlength=len(vocabulary) + 1
    )
    counts[0] = len(passages)
    return counts


def _sketch_texts(
    vocabulary: pa.Array, idf: np.ndarray, sketch: np.ndarray, texts: pa.Array
) -> np.ndarray:
    return _gram_matmul(Passages.of(texts, vocabulary).terms, idf, sketch)


def _gram_matmul(
    passages: np.ndarray, idf: np.ndarray, sketch: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ sketch``, where the rows of ``A`` are the L2-normalised passage vectors."""
    terms = mask_duplicate_terms(passages)
    projections = np.zeros((len(terms) + 1, sketch.shape[1]), np.float32)
    projections[1:] = _row_sums(sketch * idf[:, None], terms)
    projections[1:] /= np.maximum(
        np.square(idf)[terms].sum(axis=1, keepdims=True), 1e-12
    )

    nonzero_indices = np.flatnonzero(terms)
    term_ids = terms.ravel()[nonzero_indices]
    postings = nonzero_indices[stable_argsort(term_ids)] // PASSAGE_WORDS + 1
    posting_counts = np.bincount(term_ids, minlength=len(idf))
    # Tree reduction: sum each term's passage projections in groups of 16 until one sum per term remains.
    while posting_counts.max(initial=0) > 1:
        rows, offsets = _pad_to_rows(postings, posting_counts)
        projections = np.vstack([projections[:1], _row_sums(projections, rows)])
        postings = np.arange(1, len(projections))
        posting_counts = np.diff(offsets)
    product = np.zeros_like(sketch)
    product[posting_counts > 0] = projections[postings]
    return product * idf[:, None]


def _pad_to_rows(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad consecutive lists of the given sizes to whole rows. Return the rows and each list's row offsets."""
    offsets = sizes_to_offsets(-(-sizes // PASSAGE_WORDS))
    rows = np.zeros((offsets[-1], PASSAGE_WORDS), np.int32)
    rows.ravel()[concat_ranges(offsets[:-1] * PASSAGE_WORDS, sizes)] = values
    return rows, offsets


def _row_sums(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute ``table[rows].sum(axis=1)``, assuming row 0 of the table is all zeros.

    Rows are ordered by nonzero count and summed in cache-sized batches, so zero padding can be skipped.
    """
    sums = np.zeros((len(rows), table.shape[1]), np.float32)
    rows = np.sort(rows, axis=1)
    nonzero_counts = np.count_nonzero(rows, axis=1)
    order = stable_argsort(nonzero_counts)
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        batch = order[start : start + _ROW_BATCH_SIZE]
        sums[batch] = np.add.reduce(
            table.take(
                rows[batch, PASSAGE_WORDS - nonzero_counts[batch[-1]] :].T, axis=0
            )
        )
    return sums
