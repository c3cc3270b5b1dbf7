"""Text quality signals: votes from heuristic labelling functions, and hashed features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termtide.llm.arrays import (
    run_start_mask,
    flatten_binary,
    mix64,
    offsets_to_segment_ids,
    run_start_per_row,
    stable_argsort,
)
from termtide.llm.words import split_words

BAD, GOOD, ABSTAIN = range(3)


class LabellingFunction(NamedTuple):
    """Rule that votes when a metric reaches its ``good`` or ``bad`` threshold, and abstains otherwise."""

    measure: str
    good: float
    bad: float
    min_words: int = 1


# The rules overlap intentionally: their accuracies are estimated from how often they agree.
LABELLING_FUNCTIONS = (
    LabellingFunction("n_words", good=50, bad=2),
    LabellingFunction("letter_bytes", good=0.92, bad=0.75),
    LabellingFunction("symbol_bytes", good=0.01, bad=0.05),
    LabellingFunction("plain_words", good=0.85, bad=0.7),
    LabellingFunction("shouted_words", good=0.1, bad=0.3, min_words=5),
    LabellingFunction("letterless_words", good=0.05, bad=0.2, min_words=10),
    LabellingFunction("short_words", good=0.2, bad=0.08, min_words=20),
    LabellingFunction("commonest_word", good=0.1, bad=0.2, min_words=30),
    LabellingFunction("echoed_words", good=0.15, bad=0.3, min_words=20),
    LabellingFunction("repeated_words", good=0.35, bad=0.55, min_words=20),
    LabellingFunction("repeated_pairs", good=0.1, bad=0.3, min_words=20),
    LabellingFunction("repeated_lines", good=0.1, bad=0.3),
    LabellingFunction("repeated_line_bytes", good=0.1, bad=0.3),
    LabellingFunction("closed_lines", good=0.95, bad=0.5),
)

_TERMINAL_PUNCTUATION = tuple(end.encode() for end in '.!?"”»。')
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_IS_SYMBOL = np.array(
    [
        byte < 128 and not chr(byte).isalnum() and chr(byte) not in ".,;:'\"-()?"
        for byte in range(256)
    ]
)
# Lookback windows, in words, for the `echoed_words` and `repeated_words` metrics respectively.
_SHORT_REPEAT_WINDOW = 8
_LONG_REPEAT_WINDOW = 500


class QualitySignals:
    """Quality metrics and features for a batch of valid UTF-8 texts."""

    def __init__(self, texts: pa.Array):
        self._words = split_words(texts)
        self._n_words, self._text = np.diff(self._words.bounds), offsets_to_segment_ids(
            self._words.bounds
        )
        self._lines = np.array(
            [
                _compute_line_metrics(text)
                for text in texts.to_numpy(zero_copy_only=False)
            ]
        ).T

        data, offsets = flatten_binary(self._words.distinct)
        self._sizes = np.diff(offsets)
        self._last_bytes = data[offsets[1:] - 1]
        self._letters = np.add.reduceat(_IS_LETTER[data], offsets[:-1], dtype=np.int64)
        self._symbols = np.add.reduceat(_IS_SYMBOL[data], offsets[:-1], dtype=np.int64)
        self._shouted = np.asarray(
            pc.utf8_is_upper(self._words.distinct.view(pa.string()))
        ) & (self._letters > 2)

        # A stable sort groups each word's occurrences within a text and preserves their order.
        codes = self._words.codes
        order = stable_argsort(self._words.codes)
        is_first = run_start_mask(codes[order], self._text[order])
        self._earlier, self._distance = np.empty((2, len(codes)), np.int64)
        self._earlier[order] = np.arange(len(codes)) - run_start_per_row(is_first)
        self._distance[order] = np.diff(order, prepend=0) * ~is_first
        self._continues = (self._distance > 0) & ~run_start_mask(self._distance)

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        metrics = self._measures()
        votes = np.full(
            (len(self._n_words), len(LABELLING_FUNCTIONS)), ABSTAIN, np.uint8
        )
        for column, (name, good_threshold, bad_threshold, min_words) in enumerate(
            LABELLING_FUNCTIONS
        ):
            scaled_metric = (metrics[name] - good_threshold) / (
                bad_threshold - good_threshold
            )
            votes[(scaled_metric <= 0) & (self._n_words >= min_words), column] = GOOD
            votes[(scaled_metric >= 1) & (self._n_words >= min_words), column] = BAD
        return votes

    def features(self, n_features: int) -> np.ndarray:
        """Return the square root of each hashed feature's per-word frequency. Column 0 is 1 if the text has words.

        Word features are the word shape, the shape bigram with the previous word, repetition statistics, and the
        word itself once it has occurred several times.
        """
        codes = self._words.codes
        n_texts = len(self._n_words)
        trailing_bytes = np.where(
            _IS_LETTER[self._last_bytes], 0, self._last_bytes
        ).astype(np.int64)
        shapes = (
            trailing_bytes << 4
            | np.minimum(self._symbols, 3) << 2
            | self._shouted << 1
            | (self._letters > 0)
        )
        prev_shapes = np.roll(shapes[codes], 1) * ~run_start_mask(self._text)
        feature_groups = [
            (shapes << 6 | _binary_exponent(self._sizes))[codes],
            prev_shapes << 12 | shapes[codes],
            _binary_exponent(self._distance) << 1 | self._continues,
            _binary_exponent(self._earlier) << 1 | self._continues,
            self._words.hashes().view(np.int64)[codes] * (self._earlier >= 4),
        ]
        counts = np.zeros(n_texts * n_features)
        for group_id, values in enumerate(feature_groups):
            buckets = 1 + (mix64(values << 3 | group_id) >> 1).view(np.int64) % (
                n_features - 1
            )
            counts += np.bincount(
                self._text * n_features + buckets, minlength=len(counts)
            )
        features = np.sqrt(
            counts.reshape(n_texts, n_features) / np.maximum(self._n_words, 1)[:, None]
        )
        features[:, 0] = self._n_words > 0
        return features.astype(np.float16)

    def _measures(self) -> dict[str, np.ndarray]:
        codes = self._words.codes
        n_words = np.maximum(self._n_words, 1)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(self._text, word_values, len(n_words))

        n_bytes = np.maximum(sum_per_text(self._sizes[codes]), 1)
        max_word_count = np.zeros(len(n_words), np.int64)
        np.maximum.at(max_word_count, self._text, self._earlier + 1)
        is_plain = (
            (self._letters > 0)
            & (self._symbols == 0)
            & (self._sizes - self._letters <= 1)
        )
        return {
            "n_words": self._n_words,
            "letter_bytes": sum_per_text(self._letters[codes]) / n_bytes,
            "symbol_bytes": sum_per_text(self._symbols[codes]) / n_bytes,
            "plain_words": sum_per_text(is_plain[codes]) / n_words,
            "shouted_words": sum_per_text(self._shouted[codes]) / n_words,
            "letterless_words": sum_per_text(self._letters[codes] == 0) / n_words,
            "short_words": sum_per_text((is_plain & (self._letters <= 3))[codes])
            / n_words,
            "commonest_word": max_word_count / n_words,
            "echoed_words": sum_per_text(
                (self._distance > 0) & (self._distance <= _SHORT_REPEAT_WINDOW)
            )
            / n_words,
            "repeated_words": sum_per_text(
                (self._distance > 0) & (self._distance <= _LONG_REPEAT_WINDOW)
            )
            / n_words,
            "repeated_pairs": sum_per_text(self._continues) / n_words,
            **dict(
                zip(
                    ["repeated_lines", "repeated_line_bytes", "closed_lines"],
                    self._lines,
                )
            ),
        }


def _compute_line_metrics(text: bytes) -> tuple[float, float, float]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    if not lines:
        return 0.0, 0.0, 0.0
    distinct = set(lines)
    n_punctuated = sum(line.endswith(_TERMINAL_PUNCTUATION) for line in lines)
    return (
        1 - len(distinct) / len(lines),
        1 - sum(map(len, distinct)) / sum(map(len, lines)),
        n_punctuated / len(lines),
    )


def _binary_exponent(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float32))[1].astype(np.int64)
