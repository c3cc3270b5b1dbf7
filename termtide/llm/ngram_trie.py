"""One shard of a trigram model, stored as an Elias-Fano trie (based on Pibiri and Venturini, 2017).

Each level lists the children of the previous level, grouped by parent and sorted by word id. A child's id is stored
relative to its context, offset by the value preceding its first sibling. This makes each level a monotonic sequence,
like the pointers to each node's first child, so looking up a word in a context is a successor search.
"""

from __future__ import annotations

import numpy as np

from termtide.llm.array_files import Arrays
from termtide.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    find_run_starts,
    stable_argsort,
)
from termtide.llm.elias_fano import EliasFano, pack_bits, read_bits

RESPONSE_DTYPE = np.dtype("<u4")

_QUANTISATION_BITS = 10
_NUM_CODES = 1 << _QUANTISATION_BITS
_DECADES = 15
# Decoded value of each code. Code 0 marks a missing n-gram. Resolution is finest near 1, where most of the mass is.
_QUANTISATION_LEVELS = np.append(
    0.0, 10.0 ** (-_DECADES * np.linspace(0, 1, _NUM_CODES - 1) ** 2)
)


def build_trie(trigrams: np.ndarray, counts: np.ndarray, discount: float) -> Arrays:
    """Build the trie levels from sorted, distinct trigrams of positive word ids.

    For every bigram prefix in the input, all trigrams with that prefix must be included.
    """
    unigram_starts = find_run_starts(trigrams[0])
    bigram_starts = find_run_starts(trigrams[0], trigrams[1])
    pointers = [
        np.append(np.searchsorted(bigram_starts, unigram_starts), len(bigram_starts)),
        np.append(bigram_starts, len(counts)),
    ]
    bigram_counts = np.add.reduceat(counts, bigram_starts)
    successor_counts = np.diff(pointers[1])
    return {
        "words_0": EliasFano.encode(trigrams[0][unigram_starts]),
        "pointers_0": EliasFano.encode(pointers[0]),
        "words_1": EliasFano.encode(
            _to_monotonic(trigrams[1][bigram_starts], pointers[0])
        ),
        "pointers_1": EliasFano.encode(pointers[1]),
        "words_2": EliasFano.encode(_to_monotonic(trigrams[2], pointers[1])),
        # Bigrams sharing a first word span many shards, so store their probabilities relative to a bigram seen once.
        "pair_rarities": _quantise((1 - discount) / (bigram_counts - discount)),
        "backoffs": _quantise(discount * successor_counts / bigram_counts),
        "probabilities": _quantise(
            (counts - discount) / np.repeat(bigram_counts, successor_counts)
        ),
    }


class Trie:
    """Reader that queries one shard's encoded trie levels in place."""

    def __init__(self, arrays: Arrays):
        self._arrays = arrays
        self._words = [EliasFano(arrays[f"words_{level}"]) for level in range(3)]
        self._pointers = [EliasFano(arrays[f"pointers_{level}"]) for level in range(2)]

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return one packed 32-bit response per trigram, to be decoded with ``decode_responses``."""
        responses = np.zeros(trigrams.shape[1], np.int64)
        if not self._words[0].size:
            return responses.astype(RESPONSE_DTYPE)
        query_indices, nodes = self._descend(
            0, stable_argsort(trigrams[0]), np.zeros_like(responses), trigrams[0]
        )
        query_indices, nodes = self._descend(1, query_indices, nodes, trigrams[1])
        responses[query_indices] = (
            self._codes("pair_rarities", nodes) << 2 * _QUANTISATION_BITS
            | self._codes("backoffs", nodes) << _QUANTISATION_BITS
        )
        query_indices, nodes = self._descend(2, query_indices, nodes, trigrams[2])
        responses[query_indices] |= self._codes("probabilities", nodes)
        return responses.astype(RESPONSE_DTYPE)

    def _descend(
        self,
        level: int,
        query_indices: np.ndarray,
        parents: np.ndarray,
        word_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the queries whose word is a child of their parent node, and the matching children.

        Consecutive duplicate queries share a single search.
        """
        is_run_start = run_start_mask(parents, word_ids[query_indices])
        parents = parents[is_run_start]
        targets = word_ids[query_indices[is_run_start]]
        start, end = 0, self._words[0].size
        if level:
            start, end, base_values = self._children(level, parents)
            targets = targets + base_values
        nodes = np.clip(self._words[level].successor(targets), start, end - 1)
        nodes = np.where(self._words[level][nodes] == targets, nodes, -1)[
            np.cumsum(is_run_start) - 1
        ]
        return query_indices[nodes >= 0], nodes[nodes >= 0]

    def _children(self, level: int, parents: np.ndarray) -> list[np.ndarray]:
        """Return the start and end of each parent's child range, and the base value added to the children's ids."""
        run_starts = find_run_starts(parents)
        start, end = (
            self._pointers[level - 1][parents[run_starts] + step] for step in (0, 1)
        )
        base_values = self._words[level][np.maximum(start - 1, 0)] * (start > 0)
        return [
            np.repeat(values, np.diff(run_starts, append=len(parents)))
            for values in (start, end, base_values)
        ]

    def _codes(self, name: str, nodes: np.ndarray) -> np.ndarray:
        return read_bits(self._arrays[name], _QUANTISATION_BITS, nodes)


def decode_responses(
    responses: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigram prefixes' discounted counts and backoff weights, and the trigrams' discounted probabilities."""
    bigram_counts = np.append(0.0, (1 - discount) / _QUANTISATION_LEVELS[1:])
    backoffs = np.append(1.0, _QUANTISATION_LEVELS[1:])
    return (
        bigram_counts[responses >> 2 * _QUANTISATION_BITS],
        backoffs[responses >> _QUANTISATION_BITS & _NUM_CODES - 1],
        _QUANTISATION_LEVELS[responses & _NUM_CODES - 1],
    )


def _to_monotonic(word_ids: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    return word_ids + np.repeat(
        sizes_to_offsets(word_ids[pointers[1:] - 1])[:-1], np.diff(pointers)
    )


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return pack_bits(1 + np.rint(scaled * (_NUM_CODES - 2)), _QUANTISATION_BITS)
