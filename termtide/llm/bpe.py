"""Byte-level BPE encoding and decoding of a corpus with streaming transducers."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.arrays import to_binary_array, flatten_binary
from termtide.llm.bpe_merges import MergeTable
from termtide.llm.bpe_streams import (
    END_TOKEN,
    END_BYTE,
    StreamDecoder,
    StreamEncoder,
    character_classes,
)
from termtide.llm.frames import CHUNK_BYTES, Columns, text_bytes, with_kernel_columns

_ENCODED_SCHEMA = "token_ids BINARY, n_tokens BIGINT"
_DECODED_SCHEMA = "decoded STRING"
_ENCODE_CHUNK_BYTES = CHUNK_BYTES * 5 // 4
_DECODE_CHUNK_TOKENS = 1 << 18


class BytePairCodec:
    """BPE codec that reads a ``tokenizers`` JSON file and produces the same ids and texts as that library.

    Token ids are packed as little-endian unsigned 32-bit integers. Special tokens are recognized in the text but
    never added. Each input row produces one output row, including duplicates, and an empty input produces an empty
    output. Other columns pass through unless their names collide with an output column. Apart from a row's own text
    and ids, task memory usage is independent of text and word length.
    """

    def __init__(self, tokenizer_file: str):
        self.merges = MergeTable.from_json(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._classes = character_classes()

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for each ``text``. A null or empty text has no tokens."""
        return with_kernel_columns(
            docs, [text_bytes()], self._encode_rows, _ENCODED_SCHEMA
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's ``token_ids`` into a ``decoded`` column. Null ids decode to an empty string."""
        return with_kernel_columns(
            df,
            [F.col("token_ids")],
            partial(_decode_rows, self.merges),
            _DECODED_SCHEMA,
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``decode(encode(docs))`` in one pass, with one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            encoded = self._encode_rows(texts)
            return encoded | _decode_rows(self.merges, encoded["token_ids"])

        return with_kernel_columns(
            docs,
            [text_bytes()],
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        )

    def tokens_of(self, texts: pa.Array) -> np.ndarray:
        """Tokenize binary texts into one flat array, with ``END_TOKEN`` after each text. Runs inside a task."""
        encoder = StreamEncoder(self.merges, self._classes)
        stream = END_BYTE.join([*texts.to_numpy(zero_copy_only=False), b""])
        chunks = (
            stream[start : start + _ENCODE_CHUNK_BYTES]
            for start in range(0, len(stream), _ENCODE_CHUNK_BYTES)
        )
        return np.concatenate(list(map(encoder.feed, chunks)))

    def _encode_rows(self, texts: pa.Array) -> Columns:
        tokens = self.tokens_of(texts)
        offsets = np.append(
            0, np.flatnonzero(tokens == END_TOKEN) - np.arange(len(texts))
        )
        return {
            "token_ids": to_binary_array(
                tokens[tokens != END_TOKEN].astype("<u4"), offsets
            ),
            "n_tokens": np.diff(offsets),
        }


def _decode_rows(merges: MergeTable, packed: pa.Array) -> Columns:
    data, offsets = flatten_binary(packed.fill_null(b""))
    decoder, texts = StreamDecoder(merges), []
    for row in np.split(data, offsets[1:-1]):
        tokens = row.view("<u4")
        parts = (
            decoder.feed(
                tokens[start : start + _DECODE_CHUNK_TOKENS],
                last=start + _DECODE_CHUNK_TOKENS >= len(tokens),
            )
            for start in range(0, len(tokens), _DECODE_CHUNK_TOKENS)
        )
        texts.append("".join(parts))
    return {"decoded": pa.array(texts, pa.string())}
