"""Byte-level Kneser-Ney n-gram models of words for two classes, with backoff to shared counts.

Each n-gram is one byte of a word plus the preceding ``ORDER - 1`` bytes, packed into an integer with the last byte
least significant. Words are left-padded with zero bytes and terminated by a single zero byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termtide.llm.arrays import (
    factorize_rows,
    flatten_binary,
    concat_ranges,
    find_run_starts,
)

ORDER = 7
_DISCOUNT = 0.75
# Number of observations of a context at which class-specific and shared counts are weighted equally.
_PRIOR_STRENGTH = 5.0
# Mixture weight of the toxic-class counts. It is small because most words in a toxic text are ordinary.
_TOXIC_SHARE = 0.005


def extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all words as a flat array, along with each word's offsets into it."""
    data, offsets = flatten_binary(words)
    symbols = np.insert(data, offsets[1:], 0).astype(np.int64)
    offsets = offsets + np.arange(len(offsets))
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        ngrams[lag:] |= symbols[:-lag] << 8 * lag
    positions = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return ngrams & (1 << 8 * np.minimum(positions + 1, ORDER)) - 1, offsets


class _NgramLevel(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for a single order."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, prior_strength: float = 0.0
    ) -> _NgramLevel:
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        context_starts = find_run_starts(ngrams >> 8)
        distinct_counts = np.diff(context_starts, append=len(ngrams))
        totals = np.add.reduceat(counts, context_starts) + prior_strength
        discounted_probs = (counts - _DISCOUNT) / np.repeat(totals, distinct_counts)
        backoff_weights = (prior_strength + _DISCOUNT * distinct_counts) / totals
        return cls(
            ngrams,
            discounted_probs.astype(np.float32),
            ngrams[context_starts] >> 8,
            backoff_weights.astype(np.float32),
        )

    def probabilities(
        self, ngrams: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        discounted_probs = _lookup_sorted(self.grams, self.shares, ngrams, 0.0)
        return (
            discounted_probs
            + _lookup_sorted(self.contexts, self.backoffs, ngrams >> 8, 1.0)
            * backoff_probs
        )


class ClassModels:
    """Language models for the ordinary and toxic classes, built from sorted n-grams and their per-class ``counts``.

    Each class discounts its own counts and assigns the remaining probability mass to the lower orders. These are
    shared and use continuation counts: the number of distinct bytes preceding an n-gram in either class. A byte
    sequence that is rare or unseen in both classes is therefore about equally likely under each.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._classes = [
            _NgramLevel.of(ngrams, counts[:, label], _PRIOR_STRENGTH)
            for label in (0, 1)
        ]
        self._shared: list[_NgramLevel] = []
        ngrams = ngrams[counts.any(axis=1)]
        for order in range(ORDER - 1, 0, -1):
            ngrams, continuation_counts = np.unique(
                _ngram_suffix(ngrams, order), return_counts=True
            )
            self._shared.insert(0, _NgramLevel.of(ngrams, continuation_counts))

    def probabilities(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the conditional probability of each n-gram's last byte under the ordinary and toxic models."""
        shared_probs = np.full(len(ngrams), 1 / 256)
        for order, level in enumerate(self._shared, start=1):
            shared_probs = level.probabilities(
                _ngram_suffix(ngrams, order), shared_probs
            )
        ordinary_probs, toxic_probs = (
            level.probabilities(ngrams, shared_probs) for level in self._classes
        )
        return ordinary_probs, toxic_probs

    def log_ratios(self, words: pa.Array) -> np.ndarray:
        """Return the toxic-to-ordinary log-likelihood ratio of each word."""
        ngrams, offsets = extract_char_ngrams(words)
        unique_indices, inverse = factorize_rows(ngrams)
        ordinary_probs, toxic_probs = self.probabilities(ngrams[unique_indices])
        raw_log_ratios = np.add.reduceat(
            np.log(toxic_probs / ordinary_probs)[inverse], offsets[:-1]
        )
        return np.logaddexp(
            np.log1p(-_TOXIC_SHARE), np.log(_TOXIC_SHARE) + raw_log_ratios
        )


def _ngram_suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << 8 * order) - 1


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)
