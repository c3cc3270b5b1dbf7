"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text)`` pairs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import xxhash

Document = tuple[int | None, str | None]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def id_sort_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = utf8(text).lower().split()
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def components(fingerprints: Sequence[int], radius: int) -> list[int]:
    """Label each unsigned fingerprint with the lowest index in its connected component at Hamming ``radius``."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        frontier = [root] if labels[root] < 0 else []
        while frontier:
            neighbors = np.flatnonzero(
                (np.bitwise_count(values ^ values[frontier.pop()]) <= radius)
                & (labels < 0)
            )
            labels[neighbors] = root
            frontier += neighbors.tolist()
    return labels.tolist()


def deduplicate_line_runs(
    docs: Iterable[Document], min_lines: int
) -> list[tuple[int | None, str | None, int]]:
    """Return each document's ID, deduplicated text and deleted line count. IDs must be unique."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: id_sort_key(doc[0])):
        lines, deleted = utf8(text).split(b"\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[index].strip()
                for index in nonblank_indices[start : start + min_lines]
            )
            if run in seen:
                deleted.update(nonblank_indices[start : start + min_lines])
            seen.add(run)
        deduplicated = b"\n".join(
            line for index, line in enumerate(lines) if index not in deleted
        ).decode()
        results.append((doc_id, deduplicated if deleted else text, len(deleted)))
    return results


def deduplicate_substrings(
    docs: Iterable[Document], length: int
) -> list[tuple[int | None, int, list[tuple], bytes]]:
    """Return each document's ID, original size in bytes, removed spans and remaining bytes."""
    first_doc_by_substring, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: id_sort_key(doc[0])):
        data = utf8(text)
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_substring.setdefault(data[start : start + length], doc_id)
                != doc_id
            ):
                removed_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return results


class TrigramModel:
    """Trigram model with interpolated absolute discounting and exact counts. An empty token marks end of text."""

    def __init__(self, texts: Iterable[str | None], discount: float):
        self.discount, self.counts = discount, Counter()
        for text in texts:
            tokens = self.tokens(text)
            self.counts.update(
                [
                    *zip(tokens[1:]),
                    *zip(tokens, tokens[1:]),
                    *zip(tokens, tokens[1:], tokens[2:]),
                ]
            )
        self.totals, self.kinds = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1

    @staticmethod
    def tokens(text: str | None) -> list[bytes]:
        return [b"", *utf8(text).lower().split(), b""]

    def probability(self, ngram: tuple[bytes, ...]) -> float:
        total = self.totals[ngram[:-1]]
        n_types = self.kinds[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (total + 0.5 * (n_types + 1))
        backoff = self.probability(ngram[1:])
        return (
            (
                max(self.counts[ngram] - self.discount, 0)
                + self.discount * n_types * backoff
            )
            / total
            if total
            else backoff
        )

    def score(self, text: str | None) -> tuple[int, int, float, float]:
        """Return the token count, in-vocabulary token count, and unigram and trigram log10 probabilities."""
        tokens = self.tokens(text)
        ngrams = [tuple(tokens[max(0, i - 2) : i + 1]) for i in range(1, len(tokens))]
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )
