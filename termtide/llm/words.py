"""Split texts into dictionary-encoded words, so string operations run once per distinct word in a chunk."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termtide.llm.arrays import to_binary_array, sizes_to_offsets

_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_NON_WORD = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[code] for code in codes[bounds[i] : bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_values(self.distinct.to_numpy(zero_copy_only=False))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null binary texts on ASCII whitespace and dictionary-encode the words."""
    return _dictionary_encode(_split_on_separators(*_join_texts(texts), _WHITE_SPACE))


def split_normalised_words(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode the words returned by ``normalised_word_lists``."""
    return _dictionary_encode(normalised_word_lists(texts))


def normalised_word_lists(texts: pa.Array) -> pa.LargeListArray:
    """Lowercase valid UTF-8 texts and split on ASCII non-alphanumerics and typographic quotes, dashes and spaces."""
    joined, text_starts = _join_texts(
        pc.utf8_lower(texts.view(pa.string())).view(pa.binary())
    )
    data = np.frombuffer(joined, np.uint8)
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
    c2_idx = np.flatnonzero(data == 0xC2)
    e2_idx = np.flatnonzero(data == 0xE2)
    data[c2_idx[:, None] + np.arange(2)] = data[
        e2_idx[data[e2_idx + 1] == 0x80, None] + np.arange(3)
    ] = ord(" ")
    return _split_on_separators(joined, text_starts, _ASCII_NON_WORD)


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def _join_texts(texts: pa.Array) -> tuple[bytearray, np.ndarray]:
    """Concatenate texts with a space on either side of each. Return the buffer and the offsets of those spaces."""
    joined = bytearray(b" ").join([b"", *texts.to_numpy(zero_copy_only=False), b""])
    return joined, sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)


def _split_on_separators(
    joined: bytearray, text_starts: np.ndarray, separators: bytes
) -> pa.LargeListArray:
    in_word = np.frombuffer(
        joined.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    word_bytes = np.frombuffer(joined.translate(None, separators), np.uint8)
    words = to_binary_array(
        word_bytes, sizes_to_offsets(boundaries[1::2] - boundaries[::2])
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, text_starts, "right") // 2, words
    )


def _dictionary_encode(word_lists: pa.LargeListArray) -> EncodedWords:
    encoded = word_lists.values.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
