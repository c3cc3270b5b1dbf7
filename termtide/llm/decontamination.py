"""Detect verbatim and paraphrased benchmark items in a corpus.

Candidates are retrieved by cosine similarity in a latent space, then verified by longest common subsequence (LCS)
and answer matching.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.arrays import factorize_rows, mix64, offsets_to_segment_ids
from termtide.llm.frames import (
    Columns,
    Workspace,
    document_key,
    text_bytes,
    unique_column_name,
    with_lookup,
    with_kernel_columns,
)
from termtide.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    mask_duplicate_terms,
)
from termtide.llm.words import split_normalised_words
from termtide.session import ensure_min_partitions

_MATCHES_SCHEMA = "ARRAY<STRUCT<overlap: DOUBLE, item_id: BIGINT, cosine: DOUBLE, answer_found: BOOLEAN>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "overlap": pa.float64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
# Number of trailing words used as a fallback answer for items that have none.
_TRAILING_WORDS = 3
# Number of words before and after an item to search for its answer.
_ANSWER_SEARCH_WINDOW = 50
_COSINE_BATCH_SIZE = 1 << 19
_PAIR_BATCH_SIZE = 1 << 13
_TERM_BUCKETS = 1 << 10


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a span of text to a benchmark item.

    A span is a candidate if its cosine similarity to a passage of the item reaches ``min_cosine``. This threshold is
    scaled down for passages that are short or consist of common words. A candidate matches if the word-level LCS
    covers ``min_overlap`` of the item, or ``min_overlap_with_answer`` when the item's answer is nearby. In both cases
    the LCS must have at least ``min_words`` words, or cover all of a shorter item. An excerpt containing a full
    passage of the item also matches, as do any ``PASSAGE_WORDS`` consecutive words of the item, regardless of their
    offset or cosine similarity.
    """

    min_cosine: float = 0.42
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_words: int = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = 128,
    block_bytes: int = 1 << 19,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` to each document, with one match per item found, highest overlap first.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are ignored. Texts and
    items that are null or have no words never match, and items are deduplicated. All rows of ``docs`` are preserved,
    including duplicates, as are all columns not named like an output column. Either DataFrame may be empty.

    The benchmark is partitioned into blocks of about ``block_bytes``. Each block gets its own ``rank``-dimensional
    latent space and a separate job that scans all documents, so no plan or task holds more than one block.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        text_bytes().alias("text"),
        answer.alias("answer"),
    )
    items_df = items_df.withColumn("answer", text_bytes("answer")).distinct()
    num_blocks = (
        items_df.agg(F.sum(F.length("text") + F.length("answer"))).first()[0] or 0
    ) // block_bytes + 1

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        block = _BenchmarkBlock(
            block_items.sort_by(
                [(name, "ascending") for name in block_items.column_names]
            )
        )
        if not len(block.passages):
            return df.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
        space = LatentSpace.fit(
            ensure_min_partitions(docs.select(text_bytes())),
            block.vocabulary,
            block.passages,
            rank,
        )
        return with_kernel_columns(
            df,
            [text_bytes()],
            _ContaminationSearcher(block, space, criteria).matches,
            f"matches {_MATCHES_SCHEMA}",
        )

    result_df = (
        search_block(docs, 0)
        if num_blocks == 1
        else _search_blocks(docs, search_block, num_blocks)
    )
    matches = F.sort_array("matches", asc=False)
    return result_df.withColumns(
        {"matches": matches, "contaminated": F.array_size(matches) > 0}
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one integer per DP row."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        new_matches = unmatched & position_masks.get(word, 0)
        unmatched = (unmatched + new_matches | unmatched - new_matches) & full_mask
    return len(left) - unmatched.bit_count()


def _search_blocks(
    docs: DataFrame,
    search_block: Callable[[DataFrame, int], DataFrame],
    num_blocks: int,
) -> DataFrame:
    """Add the merged ``matches`` of all blocks. Only the hits are materialized between blocks, not the texts."""
    workspace = Workspace(docs.sparkSession)
    key_columns = ["id", "version"]
    hit_dfs = []
    texts_df = ensure_min_partitions(docs.select(*document_key(), "text"))
    for block_id in range(num_blocks):
        matched_df = search_block(texts_df, block_id).filter(
            F.array_size("matches") > 0
        )
        hit_dfs.append(
            workspace.materialize(matched_df.drop("text").dropDuplicates(key_columns))
        )
    merged_df = (
        reduce(DataFrame.union, hit_dfs)
        .groupBy(key_columns)
        .agg(F.flatten(F.collect_list("matches")).alias("matches"))
    )
    hits_column = unique_column_name(docs, "hits")
    docs = with_lookup(docs, workspace.materialize(merged_df), hits_column)
    return docs.withColumn(
        "matches",
        F.coalesce(F.col(hits_column)["matches"], F.array().cast(_MATCHES_SCHEMA)),
    ).drop(hits_column)


class _BenchmarkBlock:
    """A block of benchmark items, encoded as term ids and split into passages.

    The last passage of each item is aligned to the end of the item.
    """

    def __init__(self, items: pa.Table):
        words = split_normalised_words(
            pa.concat_arrays(
                [items[name].combine_chunks() for name in ("text", "answer")]
            )
        )
        term_lists = [
            (words.codes[start:stop] + 1).tolist()
            for start, stop in pairwise(words.bounds)
        ]
        self.vocabulary = words.distinct
        self.ids = items["item_id"].to_pylist()
        self.terms = term_lists[: len(items)]
        self.answers = [
            answer or terms[-_TRAILING_WORDS:]
            for terms, answer in zip(self.terms, term_lists[len(items) :])
        ]
        self.places = [
            (item_idx, max(0, min(start, len(terms) - PASSAGE_WORDS)))
            for item_idx, terms in enumerate(self.terms)
            for start in range(0, len(terms), PASSAGE_WORDS)
        ]
        self.passages = np.zeros((len(self.places), PASSAGE_WORDS), np.int32)
        for row, (item_idx, start) in zip(self.passages, self.places):
            passage = self.terms[item_idx][start : start + PASSAGE_WORDS]
            row[: len(passage)] = passage

        offsets = words.bounds[: len(items) + 1]
        item_idx, start, hashes = _hash_shingles(
            words.codes[: offsets[-1]] + 1, offsets
        )
        order, _ = factorize_rows(np.unique(hashes, return_inverse=True)[1], item_idx)
        self._run_hashes = hashes[order]
        self._runs = np.stack([item_idx, start], axis=1)[order].astype(np.int32)

    def quotations(self, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, text offset, item index, item offset) per shared shingle of ``PASSAGE_WORDS`` words."""
        if not len(self._runs):
            return
        text_indices, text_offsets, hashes = _hash_shingles(
            passages.terms.ravel(), passages.bounds * PASSAGE_WORDS
        )
        starts = np.searchsorted(self._run_hashes, hashes)
        hits = np.flatnonzero(self._run_hashes.take(starts, mode="clip") == hashes)
        hit_columns = (
            text_indices[hits],
            text_offsets[hits],
            starts[hits],
            np.searchsorted(self._run_hashes, hashes[hits], "right"),
        )
        for text_idx, text_offset, start, stop in zip(
            *(column.tolist() for column in hit_columns)
        ):
            for item_idx, item_offset in self._runs[start:stop].tolist():
                yield text_idx, text_offset, item_idx, item_offset


class _ContaminationSearcher:
    """Searches texts in sliding windows of two passages, so any copied passage fits entirely within one window."""

    def __init__(
        self, block: _BenchmarkBlock, space: LatentSpace, criteria: MatchCriteria
    ):
        self._items = block
        self._space = space
        self._criteria = criteria
        idf_norms = np.linalg.norm(
            space.idf[mask_duplicate_terms(block.passages)], axis=1
        )
        typical_norm = np.sqrt(
            PASSAGE_WORDS
            * np.square(space.idf[block.passages[block.passages > 0]]).mean()
        )
        self._directions = _l2_normalize(space.project(block.passages)).T.copy()
        self._thresholds = (
            criteria.min_cosine * np.minimum(1, idf_norms / typical_norm)
        ).astype(np.float32)

        min_overlap = min(criteria.min_overlap, criteria.min_overlap_with_answer)
        self._needed = np.maximum(
            1, np.floor(min_overlap * np.count_nonzero(block.passages, axis=1))
        )
        self._may_hold = np.zeros((len(block.passages), _TERM_BUCKETS), bool)
        np.put_along_axis(
            self._may_hold, _bucketize_terms(block.passages), block.passages > 0, axis=1
        )

    def matches(self, texts: pa.Array) -> Columns:
        """Return the ``matches`` column, with the best match for each item found in each text."""
        passages = Passages.of(texts, self._items.vocabulary)
        text_indices = offsets_to_segment_ids(passages.bounds)
        best_matches = [{} for _ in range(len(texts))]
        candidates: dict[tuple[int, int, int], tuple[bool, float]] = {}
        for window_idx, passage_idx, offset, is_full_match, cosine in self._candidates(
            passages
        ):
            text_idx, (item_idx, start) = (
                int(text_indices[window_idx]),
                self._items.places[passage_idx],
            )
            key = (
                text_idx,
                item_idx,
                int(window_idx - passages.bounds[text_idx]) * PASSAGE_WORDS
                + offset
                - start,
            )
            candidates[key] = max(
                candidates.get(key, (False, 0.0)), (is_full_match, cosine)
            )
        # An exact match spanning two passages may cover only half of each, too little to detect by cosine similarity.
        for text_idx, text_offset, item_idx, start in self._items.quotations(passages):
            key = (text_idx, item_idx, text_offset - start)
            if not candidates.get(key, (False, 0.0))[0]:
                candidates[key] = (
                    True,
                    self._cosine(passages, text_idx, text_offset, item_idx, start),
                )

        for (text_idx, item_idx, start), (is_excerpt, cosine) in candidates.items():
            words = passages.terms[
                passages.bounds[text_idx] : passages.bounds[text_idx + 1]
            ].ravel()
            is_match, overlap, answer_found = self._check(words, item_idx, start)
            if is_match or is_excerpt:
                best_matches[text_idx][item_idx] = max(
                    best_matches[text_idx].get(item_idx, ()),
                    (overlap, answer_found, cosine),
                )
        item_ids = self._items.ids
        rows = [
            [
                (overlap, item_ids[item_idx], cosine, answer_found)
                for item_idx, (overlap, answer_found, cosine) in text_matches.items()
            ]
            for text_matches in best_matches
        ]
        return {"matches": pa.array(rows, pa.list_(_MATCH_ARROW_TYPE))}

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, bool, float]]:
        """Yield (window index, passage index, offset in window, full-match flag, cosine) for each candidate pair."""
        has_next = np.ones(len(passages.terms), bool)
        has_next[passages.bounds[1:][np.diff(passages.bounds) > 0] - 1] = False
        padded_terms = np.vstack([passages.terms, np.zeros(PASSAGE_WORDS, np.int32)])
        batch_size = max(1, _COSINE_BATCH_SIZE // len(self._thresholds))
        for start in range(0, len(has_next), batch_size):
            batch = padded_terms[start : start + batch_size + 1]
            next_mask = has_next[start : start + batch_size, None]
            vectors = self._space.project(batch)
            cosines = (
                _l2_normalize(vectors[:-1] + vectors[1:] * next_mask) @ self._directions
            )
            similar_pairs = np.flatnonzero(cosines >= self._thresholds)
            windows = np.hstack([batch[:-1], batch[1:] * next_mask])
            buckets = _bucketize_terms(windows)
            for pair_start in range(0, len(similar_pairs), _PAIR_BATCH_SIZE):
                window_idx, passage_idx = np.divmod(
                    similar_pairs[pair_start : pair_start + _PAIR_BATCH_SIZE],
                    len(self._thresholds),
                )
                # The number of window words that fall in the passage's buckets is an upper bound on the LCS length.
                bucket_hits = self._may_hold.take(
                    buckets[window_idx] + (passage_idx * _TERM_BUCKETS)[:, None]
                )
                may_match = (
                    np.bitwise_count(np.packbits(bucket_hits).view(np.uint32))
                    >= self._needed[passage_idx]
                )
                window_idx = window_idx[may_match]
                passage_idx = passage_idx[may_match]
                matched, offsets, is_full_match = self._align(
                    windows[window_idx], passage_idx
                )
                columns = (
                    start + window_idx[matched],
                    passage_idx[matched],
                    offsets,
                    is_full_match,
                    cosines[window_idx[matched], passage_idx[matched]],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _cosine(
        self,
        passages: Passages,
        text_idx: int,
        text_offset: int,
        item_idx: int,
        item_offset: int,
    ) -> float:
        """Return the cosine similarity of a shingle's window and an item passage covering at least half the shingle."""
        window = passages.terms[
            passages.bounds[text_idx]
            + text_offset // PASSAGE_WORDS : passages.bounds[text_idx + 1]
        ][:2]
        passage_idx = bisect_left(
            self._items.places, (item_idx, item_offset - PASSAGE_WORDS // 2)
        )
        return (
            _l2_normalize(self._space.project(window).sum(axis=0, keepdims=True))
            @ self._directions[:, passage_idx]
        ).item()

    def _align(
        self, windows: np.ndarray, passage_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, best alignment offsets and full-match flags of the pairs whose LCS is long enough."""
        passages = self._items.passages[passage_indices]
        equal = (windows[:, :, None] == passages[:, None, :]) & (
            passages[:, None, :] > 0
        )
        unmatched = np.full(len(windows), 0xFFFF, np.uint16)
        for position_masks in (
            np.packbits(equal, bitorder="little").view("<u2").reshape(windows.shape).T
        ):
            new_matches = unmatched & position_masks
            unmatched = unmatched + new_matches | unmatched - new_matches
        lcs_lengths = PASSAGE_WORDS - np.bitwise_count(unmatched)
        matched = np.flatnonzero(lcs_lengths >= self._needed[passage_indices])

        pair_idx, window_pos, passage_pos = np.nonzero(equal[matched])
        votes = np.zeros((len(matched), 3 * PASSAGE_WORDS), np.int32)
        np.add.at(votes, (pair_idx, window_pos - passage_pos + PASSAGE_WORDS), 1)
        return (
            matched,
            votes.argmax(axis=1) - PASSAGE_WORDS,
            lcs_lengths[matched] == PASSAGE_WORDS,
        )

    def _check(
        self, words: np.ndarray, item_idx: int, start: int
    ) -> tuple[bool, float, bool]:
        """Compare an item with the text around ``start`` and return (is match, overlap ratio, answer found)."""
        terms = self._items.terms[item_idx]
        answer = self._items.answers[item_idx]
        criteria = self._criteria

        def get_context(margin: int) -> list[int]:
            return words[
                max(0, start - margin) : max(0, start + len(terms) + margin)
            ].tolist()

        num_matched = lcs_length(
            terms,
            get_context(len(terms) // 3 if len(terms) >= criteria.min_words else 0),
        )
        context = get_context(len(answer) + _ANSWER_SEARCH_WINDOW)
        answer_found = any(
            context[i : i + len(answer)] == answer
            for i, word in enumerate(context)
            if word == answer[0]
        )
        num_required = len(terms) * (
            criteria.min_overlap_with_answer if answer_found else criteria.min_overlap
        )
        return (
            num_matched >= min(len(terms), max(criteria.min_words, num_required)),
            num_matched / len(terms),
            answer_found,
        )


def _hash_shingles(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, offset in the text and 64-bit hash of each shingle of ``PASSAGE_WORDS`` terms.

    Shingles that cross a text boundary or contain term 0 are skipped.
    """
    hashes, in_vocabulary = mix64(terms), terms > 0
    for span in (1 << step for step in range(PASSAGE_WORDS.bit_length() - 1)):
        hashes = mix64(hashes[:-span]) + hashes[span:]
        in_vocabulary = in_vocabulary[:-span] & in_vocabulary[span:]
    starts = np.flatnonzero(in_vocabulary)
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + PASSAGE_WORDS <= offsets[text_indices + 1]
    return (
        text_indices[in_bounds],
        (starts - offsets[text_indices])[in_bounds],
        hashes[starts[in_bounds]],
    )


def _bucketize_terms(terms: np.ndarray) -> np.ndarray:
    """Map term ids to hash buckets. Bucket 0 is reserved for words outside the benchmark vocabulary."""
    return (terms % (_TERM_BUCKETS - 1) + 1) * (terms > 0)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-20))[:, None]
    )
