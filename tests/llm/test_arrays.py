"""Test the array utilities against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from termtide.llm.arrays import chunks, factorize_rows
from termtide.llm.parcels import pack_varints, unpack_varints
from termtide.llm.words import split_normalised_words, split_words

NUMBERS = st.integers(0, 3) | st.integers(0, 2**40)
no_deadline = settings(deadline=None)


def unpack_words(words):
    decoded = words.distinct.take(words.codes).to_pylist()
    return [decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@no_deadline
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_factorize_rows_sorts_distinct_rows_even_if_wider_than_64_bits(records):
    table = np.array(records, np.int64).reshape(-1, 3)
    unique_indices, codes = factorize_rows(*table.T)
    assert list(map(tuple, table[unique_indices])) == sorted(set(records))
    assert (table[unique_indices][codes] == table).all()


@no_deadline
@given(st.lists(st.lists(st.tuples(NUMBERS, st.integers(0, 2**63 - 1)))))
def test_varint_packing_round_trips(groups):
    table = np.array([row for group in groups for row in group], np.int64).reshape(
        -1, 2
    )
    offsets = np.cumsum([0, *map(len, groups)])
    columns, unpacked_offsets = unpack_varints(2, pack_varints(offsets, *table.T))
    assert (columns == table.T).all()
    assert unpacked_offsets.tolist() == offsets.tolist()


@no_deadline
@given(st.lists(st.text("ab \n\vé\x1c").map(str.encode)))
def test_split_words_respects_text_boundaries(texts):
    assert unpack_words(split_words(pa.array(texts, pa.binary()))) == [
        text.split() for text in texts
    ]


def test_split_normalised_words_ignores_case_and_punctuation():
    texts = pa.array(["“Été”—it's\xa0¿42?".encode(), b"", b"..."])
    assert unpack_words(split_normalised_words(texts)) == [
        ["été".encode(), b"it", b"s", b"42"],
        [],
        [],
    ]


def test_chunks_cover_all_values_and_respect_size_limit():
    values = pa.array([b"x" * 36] * 50 + [b"y" * 5000, None, b""])
    parts = [values[chunk].to_pylist() for chunk in chunks(values, 1000)]
    assert [value for part in parts for value in part] == values.to_pylist()
    assert max(map(len, parts)) <= 11
