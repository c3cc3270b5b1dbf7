"""Streaming BPE encoder and decoder that run in constant memory."""

from __future__ import annotations

import codecs
import re
import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from termtide.llm.arrays import to_binary_array, flatten_binary
from termtide.llm.bpe_merges import MergeTable

# End-of-text markers for the encoder's input and output. The byte never occurs in valid UTF-8.
END_BYTE = b"\xff"
END_TOKEN = -1

_OTHER, _LETTER, _DIGIT, _SPACE, _MARK = range(5)
# Higher Unicode planes contain only tags and private-use characters.
_LAST_LETTER_PLANE = 3
# English contraction suffixes that byte-level BPE keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Detecting a pre-token boundary needs at most three characters (12 bytes) of lookahead.
_SPLIT_LOOKAHEAD = 12


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class: letter, digit, whitespace or other.

    Each Unicode version adds letters, so the table is derived from ``tokenizers`` to match its vocabularies.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    code_points = np.arange(_LAST_LETTER_PLANE + 1 << 16, dtype="<u4")
    code_points[0xD800:0xE000], code_points[ord(" ")] = 0xE000, ord("\t")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for _, (start, stop) in pre_tokenize(code_points.tobytes().decode("utf-32-le")):
        for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SPACE, "\t")):
            if len(pre_tokenize(example + chr(code_points[start]))) == 1:
                classes[start:stop] = char_class
    classes[ord(END_BYTE.decode(errors="surrogateescape"))] = _MARK
    return classes


class StreamEncoder:
    """Incremental BPE encoder for arbitrarily chunked UTF-8, with each text terminated by ``END_BYTE``.

    A token is emitted once further input cannot change it. Merges never cross pre-token boundaries, so complete
    pre-tokens are final. For an incomplete pre-token of any length, the encoder buffers little more than the merge
    table's lookahead.
    """

    def __init__(self, merges: MergeTable, classes: np.ndarray):
        self._merges, self._classes = merges, classes
        self._marks = {**merges.special, END_BYTE: END_TOKEN}
        self._mark_pattern = re.compile(
            b"(%b)" % b"|".join(map(re.escape, self._marks))
        )
        self._margin = _SPLIT_LOOKAHEAD + max(map(len, self._marks))
        self.held = b""
        # Number of bytes of the first buffered character already covered by an emitted token.
        self._spelled = 0

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk and return the newly finalized tokens, with ``END_TOKEN`` after each complete text."""
        parts = self._mark_pattern.split(self.held + chunk)
        text = END_BYTE.join(parts[::2])
        data = np.frombuffer(text, np.uint8)

        last_marker_end = len(text) - len(parts[-1])
        stable_end = max(last_marker_end, len(text) - self._margin)
        offsets = self._piece_bounds(text)
        offsets = np.append(
            self._spelled, offsets[(offsets > 0) & (offsets <= stable_end)]
        )
        pre_tokens = to_binary_array(data, offsets).dictionary_encode()
        tokens = np.array(
            self._merges.encode(pre_tokens.dictionary)
            .take(pre_tokens.indices)
            .flatten()
        )
        tokens[tokens == self._merges.byte_tokens[END_BYTE[0]]] = [
            self._marks[marker] for marker in parts[1::2]
        ]

        stable_tokens, consumed_bytes = self._merges.stable_tokens(
            data[offsets[-1] : stable_end], complete=False
        )
        emitted_end = buffer_start = int(offsets[-1]) + consumed_bytes
        while 0 < buffer_start < len(text) and text[buffer_start] & 0xC0 == 0x80:
            buffer_start -= 1
        self.held, self._spelled = text[buffer_start:], emitted_end - buffer_start
        return np.append(tokens, np.array(stable_tokens, np.int32))

    def _piece_bounds(self, text: bytes) -> np.ndarray:
        """Return the byte offsets of pre-token boundaries, ignoring an incomplete trailing character.

        A pre-token is a contraction or a run of one character class with at most one leading space.
        """
        decoded, consumed_bytes = codecs.utf_8_decode(text, "surrogateescape", False)
        marker = END_BYTE.decode(errors="surrogateescape")
        code_points = np.frombuffer(
            (marker + decoded + 3 * marker).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        classes = self._classes.take(code_points)
        prev_class = classes[:-2]
        char_class = classes[1:-1]
        next_class = classes[2:]

        is_start = np.zeros(len(code_points), bool)
        has_leading_space = (code_points[:-2] == ord(" ")) & (char_class < _SPACE)
        is_last_space = (char_class == _SPACE) & (next_class < _SPACE)
        is_start[1:-1] = (
            (char_class != prev_class) & ~has_leading_space
            | is_last_space
            | (char_class == _MARK)
        )

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        char_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8, consumed_bytes) & 0xC0 != 0x80
        )
        return np.append(char_offsets[np.flatnonzero(is_start[1:-3])], consumed_bytes)


class StreamDecoder:
    """Incremental BPE decoder for arbitrarily chunked tokens that emits each character once it is complete.

    The only state is an incomplete character of up to three bytes. Invalid UTF-8 is replaced with U+FFFD, and
    out-of-vocabulary ids are skipped.
    """

    def __init__(self, merges: MergeTable):
        self._spellings = merges.spellings
        self.held = b""

    def feed(self, tokens: np.ndarray, last: bool = False) -> str:
        """Consume tokens and return the newly decoded text. ``last`` flushes the buffer so another text can follow."""
        token_bytes, _ = flatten_binary(
            self._spellings.take(tokens[tokens < len(self._spellings)])
        )
        data = self.held + token_bytes.tobytes()
        text, consumed_bytes = codecs.utf_8_decode(data, "replace", last)
        self.held = data[consumed_bytes:]
        return text
