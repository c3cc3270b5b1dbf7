"""Executor-side functions for building a sharded trigram model and scoring blocks of documents with it.

Each block is dictionary-encoded against its own distinct words. It sends one lookup request per distinct word or
trigram, so even the most frequent keys cost a shard only one record per block. Responses preserve request order,
and the block recovers that order by recomputing its requests.

Each token is represented by the trigram centred on it. The end token also serves as the context of a document's
first word, and as its own successor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termtide.llm.array_files import Arrays, load_arrays, save_arrays
from termtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunks,
    factorize_rows,
    coalesce_batches,
    mix64,
    find_run_starts,
    stable_argsort,
)
from termtide.llm.frames import Columns, iter_numbered_blocks
from termtide.llm.ngram_trie import RESPONSE_DTYPE, Trie, build_trie, decode_responses
from termtide.llm.parcels import (
    group_by_destination,
    pack_varints,
    pack_records,
    unpack_varints,
    unpack_records,
)
from termtide.llm.words import hash_values, split_words

PACKET_SCHEMA = "shard BIGINT, block BIGINT, parcel BINARY"
_TEXT_COLUMNS = ["block", "doc_ids", "lengths", "codes"]
_TEXTS_SCHEMA = (
    "block BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, codes BINARY"
)
TOKENIZED_BLOCKS_SCHEMA = (
    f"{_TEXTS_SCHEMA}, n_tokens BIGINT, n_words BIGINT, words BINARY"
)
PENDING_BLOCKS_SCHEMA = f"{_TEXTS_SCHEMA}, homes BINARY"
RESOLVED_BLOCKS_SCHEMA = f"{_TEXTS_SCHEMA}, entries BINARY"
SCORES_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, unigram_score DOUBLE, score DOUBLE"
)

_WORD_DTYPE = np.dtype([("hash", "<u8"), ("count", "<u4")])
_COALESCE_BYTES = 5 << 20
_LOOKUP_BATCH_BYTES = 1 << 19


def split_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one tokenized row per block. The end token is the empty string, and frequent words get shorter codes."""
    for block_id, rows in iter_numbered_blocks(batches, block_bytes):
        words = split_words(
            pc.ascii_lower(rows["text"].view(pa.string())).view(pa.binary())
        )
        codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
        hashes = np.append(words.hashes(), hash_values([b""]))
        counts = np.bincount(codes)
        order = stable_argsort(counts.max() - counts)
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                "lengths": [np.diff(words.bounds) + 1],
                "codes": pack_varints([0, len(codes)], stable_argsort(order)[codes]),
                "n_tokens": [len(codes)],
                "n_words": [len(order)],
                "words": pack_records(
                    _WORD_DTYPE, [0, len(order)], hashes[order], counts[order]
                ),
            }
        )


@dataclass(frozen=True)
class ModelShards:
    """The location of a model's shard files and the partitioning of words and trigrams across them."""

    folder: str
    word_shards: int
    trie_shards: int
    discount: float

    def deal_words(
        self, blocks: Iterable[pa.RecordBatch], with_counts: bool
    ) -> Iterator[pa.RecordBatch]:
        """Partition each block's distinct words by vocabulary shard."""
        for block in _iter_rows(blocks):
            words, shard_ids = self._words(block)
            order, target_shards, offsets = group_by_destination(shard_ids)
            yield _build_packet_batch(
                target_shards,
                block,
                to_binary_array(
                    words[order] if with_counts else words["hash"][order], offsets
                ),
            )

    def save_words(
        self, shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Aggregate and save a shard's words, with 1-based ids by descending frequency, interleaved across shards."""
        hashes = np.empty(0, np.uint64)
        counts = np.empty(0)
        for packets in coalesce_batches(batches, _COALESCE_BYTES):
            words, _ = unpack_records(_WORD_DTYPE, packets["parcel"])
            hashes, inverse = np.unique(
                np.append(hashes, words["hash"]), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, words["count"])).astype(
                np.int64
            )
        ids = (
            stable_argsort(stable_argsort(counts.max(initial=0) - counts))
            * self.word_shards
            + shard
            + 1
        )
        save_arrays(
            self._file("words", shard), {"hashes": hashes, "ids": ids, "counts": counts}
        )
        yield {"size": np.array([len(ids)])}

    def answer_words(
        self, shard: int, _part: int, batches: Iterable[pa.RecordBatch], ids_only: bool
    ) -> Iterator[Columns]:
        """Look up each word's id and, unless ``ids_only``, its count and successor count. Unknown words get zeros."""
        vocab, fields = self._open("words", shard), ["ids"]
        if not ids_only:
            vocab, fields = vocab | self._open("successors", shard), [
                "ids",
                "counts",
                "successors",
            ]
        for batch in batches:
            hashes, offsets = unpack_records(_WORD_DTYPE["hash"], batch["parcel"])
            columns = np.zeros((len(fields), len(hashes)), np.int64)
            if len(vocab["ids"]):
                indices = np.minimum(
                    np.searchsorted(vocab["hashes"], hashes), len(vocab["ids"]) - 1
                )
                columns[:] = [vocab[field][indices] for field in fields] * (
                    vocab["hashes"][indices] == hashes
                )
            yield {
                "shard": batch["shard"],
                "block": batch["block"],
                "parcel": pack_varints(offsets, *columns),
            }

    def forget_words(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each word record with the id of the shard that handles its lookup."""
        for block in _iter_rows(blocks):
            words, shard_ids = self._words(block)
            yield block.select(_TEXT_COLUMNS).append_column(
                "homes", pack_varints([0, len(words)], shard_ids)
            )

    def attach_entries(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Attach the vocabulary lookup responses to a pending block, ordered by word code."""
        (shard_ids,), _ = unpack_varints(1, block["homes"])
        (values,), _ = unpack_varints(1, responses.sort_by("shard")["parcel"])
        entries = values.reshape(len(shard_ids), -1)[
            stable_argsort(stable_argsort(shard_ids))
        ]
        return block.select(_TEXT_COLUMNS).append_column(
            "entries", pack_varints([0, len(shard_ids)], *entries.T)
        )

    def deal_counts(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition each block's distinct trigrams and counts by trie shard. Block entries must contain only ids."""
        for block in _iter_rows(blocks):
            trigrams = _extract_trigrams(
                block, unpack_varints(1, block["entries"])[0][0]
            )
            unique_indices, inverse = trigrams.distinct(slice(None))
            order, target_shards, offsets = group_by_destination(
                self._trie_shard(trigrams, unique_indices)
            )
            yield _build_packet_batch(
                target_shards,
                block,
                pack_varints(
                    offsets,
                    *trigrams.ids(unique_indices[order]),
                    np.bincount(inverse)[order],
                ),
            )

    def save_trie(
        self, shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Build and save a shard's trie, and emit each first word's partial successor count to its vocabulary shard."""
        trigrams = np.empty((3, 0), np.int64)
        counts = np.empty(0)
        for packets in coalesce_batches(batches, _COALESCE_BYTES):
            columns, _ = unpack_varints(4, packets["parcel"])
            trigrams = np.append(trigrams, columns[:3], axis=1)
            unique_indices, inverse = factorize_rows(*trigrams)
            trigrams = trigrams[:, unique_indices]
            counts = np.bincount(inverse, np.append(counts, columns[3]))
        save_arrays(
            self._file("trie", shard), build_trie(trigrams, counts, self.discount)
        )

        ids, successor_counts = np.unique(
            trigrams[0][find_run_starts(trigrams[0], trigrams[1])], return_counts=True
        )
        order, target_shards, offsets = group_by_destination(
            (ids - 1) % self.word_shards
        )
        yield {
            "shard": target_shards,
            "parcel": pack_varints(offsets, ids[order], successor_counts[order]),
        }

    def save_successors(
        self, shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Aggregate and save the number of distinct successors of each word in a shard."""
        ranks = (self._open("words", shard)["ids"] - 1) // self.word_shards
        totals = np.zeros(len(ranks), np.int64)
        for batch in batches:
            (ids, successor_counts), _ = unpack_varints(2, batch["parcel"])
            np.add.at(totals, (ids - 1) // self.word_shards, successor_counts)
        save_arrays(self._file("successors", shard), {"successors": totals[ranks]})
        yield {"size": np.array([totals.sum()])}

    def ask_trigrams(
        self, blocks: Iterable[pa.RecordBatch], shards: range
    ) -> Iterator[pa.RecordBatch]:
        """Emit lookup requests for each block's distinct trigrams, limited to the given range of shards."""
        for block in _iter_rows(blocks):
            trigrams = _extract_trigrams(
                block, unpack_varints(3, block["entries"])[0][0]
            )
            shard_ids = self._trie_shard(trigrams, slice(None))
            unique_indices, _ = trigrams.distinct(
                np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
            )
            order, target_shards, offsets = group_by_destination(
                shard_ids[unique_indices]
            )
            yield _build_packet_batch(
                target_shards,
                block,
                pack_varints(offsets, *trigrams.ids(unique_indices[order])),
            )

    def answer_trigrams(
        self, shard: int, _part: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Look up the requested trigrams in a shard's trie."""
        trie = Trie(self._open("trie", shard))
        for batch in batches:
            for chunk in chunks(batch["parcel"], _LOOKUP_BATCH_BYTES):
                trigrams, offsets = unpack_varints(3, batch["parcel"][chunk])
                responses = to_binary_array(trie.look_up(trigrams), offsets)
                yield {
                    "shard": batch["shard"][chunk],
                    "block": batch["block"][chunk],
                    "parcel": responses,
                }

    def score_block(
        self,
        block: pa.Table,
        responses: pa.Table,
        unigram: Callable[[np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Interpolate each token's unigram, bigram and trigram estimates, and sum log probabilities per document."""
        (ids, counts, successor_counts), _ = unpack_varints(3, block["entries"])
        trigrams = _extract_trigrams(block, ids)
        unique_indices, inverse = trigrams.distinct(slice(None))
        results = np.empty(len(unique_indices), RESPONSE_DTYPE)
        request_order = stable_argsort(self._trie_shard(trigrams, unique_indices))
        results[request_order], _ = unpack_records(
            RESPONSE_DTYPE, responses.sort_by("shard")["parcel"]
        )
        bigram_counts, backoffs, discounted_probs = decode_responses(
            results[inverse], self.discount
        )

        prev_codes, token_codes, _ = trigrams.codes
        unigram_probs = unigram(counts)[token_codes]
        context_counts = counts[prev_codes]
        bigram_probs = (
            bigram_counts + self.discount * successor_counts[prev_codes] * unigram_probs
        ) / np.maximum(context_counts, 1)
        bigram_probs = np.where(context_counts > 0, bigram_probs, unigram_probs)
        # The trigram ending at a token is centred on the previous token, so shift its results by one position.
        trigram_probs = (
            np.roll(discounted_probs, 1) + np.roll(backoffs, 1) * bigram_probs
        )
        doc_starts = trigrams.bounds[:-1]
        trigram_probs[doc_starts] = bigram_probs[doc_starts]
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": np.diff(trigrams.bounds),
                "n_known": np.add.reduceat(
                    counts[token_codes] > 0, doc_starts, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
                "score": np.add.reduceat(
                    np.log10(np.minimum(trigram_probs, 1)), doc_starts
                ),
            }
        )

    def _words(self, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, _ = unpack_records(_WORD_DTYPE, block["words"])
        return words, (words["hash"] % self.word_shards).astype(np.int64)

    def _trie_shard(
        self, trigrams: _Trigrams, indices: np.ndarray | slice
    ) -> np.ndarray:
        """Hash-partition trigrams on their first two words, so a frequent word's trigrams spread across all shards."""
        first_hashes, second_hashes = (
            mix64(trigrams.word_ids).astype("<u8").view("<u4").reshape(-1, 2).T.copy()
        )
        return (
            first_hashes[trigrams.codes[0][indices]]
            ^ second_hashes[trigrams.codes[1][indices]]
        ) % np.uint32(self.trie_shards)

    def _open(self, kind: str, shard: int) -> Arrays:
        return load_arrays(self._file(kind, shard))

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.folder}/{kind}/{shard:08d}.arrow"


@dataclass(frozen=True)
class _Trigrams:
    """A block's trigrams, stored as the ``codes`` of the previous, current and next token at each position."""

    codes: tuple[np.ndarray, np.ndarray, np.ndarray]
    word_ids: np.ndarray
    bounds: np.ndarray

    def distinct(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        unique_indices, inverse = factorize_rows(
            *(codes[indices] for codes in self.codes)
        )
        return np.arange(self.bounds[-1])[indices][unique_indices], inverse

    def ids(self, indices: np.ndarray) -> list[np.ndarray]:
        return [self.word_ids[codes[indices]] for codes in self.codes]


def _extract_trigrams(
    block: pa.Table | pa.RecordBatch, word_ids: np.ndarray
) -> _Trigrams:
    (tokens,), _ = unpack_varints(1, block["codes"])
    offsets = sizes_to_offsets(block["lengths"][0].values.to_numpy())
    next_tokens = np.roll(tokens, -1)
    next_tokens[offsets[1:] - 1] = tokens[-1]
    return _Trigrams((np.roll(tokens, 1), tokens, next_tokens), word_ids, offsets)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _build_packet_batch(
    shards: np.ndarray, block: pa.RecordBatch, packets: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": shards,
            "block": pa.repeat(block["block"][0], len(shards)),
            "parcel": packets,
        }
    )
