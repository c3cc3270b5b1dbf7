"""Test streaming BPE against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termtide.llm import queries
from termtide.llm.bpe import BytePairCodec
from termtide.llm.bpe_merges import MergeTable
from termtide.llm.bpe_streams import (
    END_TOKEN,
    END_BYTE,
    StreamDecoder,
    StreamEncoder,
    character_classes,
)
from tests.llm.samples import EDGE_CASE_DOCS, documents
from tests.support import data_dir, normalize_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"as't1! \n\té語😀\x1c\x85\xa0",
    "ll",
    "re",
    "  ",
    "<|",
    "<|endoftext|>",
]
BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def classes():
    return character_classes()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=50
    ).map("".join),
    st.integers(1, 60),
)
def test_encoding_is_independent_of_chunk_boundaries(
    codec, classes, library, text, step
):
    encoder = StreamEncoder(codec.merges, classes)
    data = 2 * (text.encode() + END_BYTE)
    tokens = np.concatenate(
        [
            encoder.feed(data[start : start + step])
            for start in range(0, len(data), step)
        ]
    )
    assert tokens.tolist() == 2 * [*library.encode(text).ids, END_TOKEN]


@pytest.mark.parametrize("alphabet", ["a", " ", "-=", "語é日abc", "0123456789"])
def test_encodes_very_long_word_in_constant_memory(codec, classes, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=80_001))
    encoder = StreamEncoder(codec.merges, classes)
    data = text.encode() + END_BYTE
    tokens = []
    for start in range(0, len(data), 4999):
        tokens += encoder.feed(data[start : start + 4999]).tolist()
        assert len(encoder.held) < 17_000
    assert tokens == [*library.encode(text).ids, END_TOKEN]


def test_lookahead_covers_chain_of_dependent_merges():
    # Whether "a" merges with "b" depends on whether a "g" follows five bytes later.
    pairs = [b"fg", b"ef", b"de", b"cd", b"bc", b"ab"]
    merges = MergeTable(
        [*BYTES, *pairs], [(*pair, 256 + rank) for rank, pair in enumerate(pairs)], {}
    )
    prefix_tokens, full_tokens = merges.encode(
        pa.array([b"abcdef", b"abcdefg"])
    ).to_pylist()
    assert prefix_tokens[0] != full_tokens[0]
    assert merges.lookahead == 6


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="before one that makes it"):
        MergeTable(
            [*BYTES, b"ab", b"abc"],
            [(256, ord("c"), 257), (ord("a"), ord("b"), 256)],
            {},
        )
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_incremental_decoding_matches_batch_decoding(codec, library, ids):
    decoder, text = StreamDecoder(codec.merges), ""
    for token in ids:
        text += decoder.feed(np.array([token]))
        assert len(decoder.held) <= 3
    assert text + decoder.feed(np.empty(0, np.uint32), last=True) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "records", [[*EDGE_CASE_DOCS, (1, "語 ab" * 500_000)], []], ids=["odd", "empty"]
)
def test_encode_decode_round_trips_every_row(spark, codec, library, records):
    result_df = codec.decode(codec.encode(documents(spark, records)))
    encodings = [encode_with_reference(library, text) for _, text in records]
    expected = [
        (doc_id, ids, len(ids) // 4, text or "", "block")
        for (doc_id, text), ids in zip(records, encodings)
    ]
    assert collect_rows(
        result_df, "doc_id", "token_ids", "n_tokens", "decoded", "block"
    ) == normalize_rows(expected)


def test_null_token_ids_decode_to_empty_string(spark, codec):
    assert collect_rows(
        codec.decode(spark.createDataFrame([(None,)], "token_ids BINARY"))
    ) == [(None, "")]


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, library):
    expected = []
    for doc_id, text in collect_rows(
        queries.read(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    ):
        ids = encode_with_reference(library, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert collect_rows(queries.bpe_round_trip(spark, data_dir("sf0.001"))) == expected
