"""Byte-level BPE vocabulary, merge rules, and the lookahead required to finalize a token."""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from functools import cached_property
from itertools import count, pairwise, permutations

import numpy as np
import pandas as pd
import pyarrow as pa

from termtide.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    flatten_binary,
    offsets_to_segment_ids,
    run_start_per_row,
    find_run_starts,
)

# Pieces up to this many bytes are merged in a vectorized batch, longer ones individually.
_SHORT_PIECE_LENGTH = 64
# A long piece is merged in windows of this many bytes plus the lookahead.
_WINDOW_SIZE = 1 << 14


class MergeTable:
    """Holds token bytes by id in ``spellings``, and merge ``rules`` as ``(left, right, merged)`` in rank order."""

    def __init__(
        self,
        token_bytes: Sequence[bytes],
        rules: Sequence[tuple[int, int, int]],
        special_tokens: dict[bytes, int],
    ):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        self.special = special_tokens
        self.lookahead = compute_lookahead(token_bytes, rules)
        byte_to_token = {
            content[0]: token
            for token, content in enumerate(token_bytes)
            if len(content) == 1
        }
        if len(byte_to_token) < 256:
            raise ValueError("the vocabulary needs a token for every byte")
        if any(inner in outer for inner, outer in permutations(special_tokens, 2)):
            raise ValueError("no special token may contain another")
        self.byte_tokens = np.array(
            [byte_to_token[byte] for byte in range(256)], np.int32
        )

    @classmethod
    def from_json(cls, tokenizer_json: str) -> MergeTable:
        """Parse the ``tokenizers`` JSON format. Raise ``ValueError`` for anything but plain byte-level BPE."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE is supported")

        # The format maps visible Latin-1 bytes to themselves, and all other bytes to code points from U+0100.
        extra_code_points = count(256)
        vocabulary = model["vocab"]
        byte_decoder = {
            (
                byte
                if chr(byte).isprintable() and byte != 32
                else next(extra_code_points)
            ): byte
            for byte in range(256)
        }
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        bytes_by_id = {token: content for content, token in special_tokens.items()}
        for token_str, token in vocabulary.items():
            if token not in bytes_by_id:
                bytes_by_id[token] = token_str.translate(byte_decoder).encode("latin-1")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        return cls(
            [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)],
            rules,
            special_tokens,
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def encode(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode a batch of complete, non-empty pieces into one token list per piece."""
        data, offsets = flatten_binary(pieces)
        sizes = np.diff(offsets)
        # Tokens are stored in order within their piece's byte range. Unused slots stay -1.
        output = np.full(len(data), -1, np.int32)
        short_idx = np.flatnonzero(np.repeat(sizes <= _SHORT_PIECE_LENGTH, sizes))
        self._merge_side_by_side(
            self.byte_tokens[data[short_idx]],
            offsets_to_segment_ids(offsets)[short_idx],
            short_idx,
            output,
        )
        for piece_id in np.flatnonzero(sizes > _SHORT_PIECE_LENGTH):
            tokens, _ = self.stable_tokens(
                data[offsets[piece_id] : offsets[piece_id + 1]], complete=True
            )
            output[offsets[piece_id] : offsets[piece_id] + len(tokens)] = tokens
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(output >= 0)[offsets], output[output >= 0]
        )

    def stable_tokens(self, piece: np.ndarray, complete: bool) -> tuple[list[int], int]:
        """Return the leading tokens of a piece that further input cannot change, and the number of bytes consumed."""
        tokens, consumed = [], 0
        while len(piece) - consumed > (
            0 if complete else _WINDOW_SIZE + self.lookahead
        ):
            window = piece[consumed : consumed + _WINDOW_SIZE + 2 * self.lookahead]
            merged = self._merge_by_heap(self.byte_tokens[window].tolist())
            ends = np.cumsum(self._lengths[merged])
            is_last = complete and consumed + len(window) == len(piece)
            n_stable = (
                len(merged)
                if is_last
                else int(np.searchsorted(ends, len(window) - self.lookahead, "right"))
            )
            tokens += merged[:n_stable]
            consumed += int(ends[n_stable - 1])
        return tokens, consumed

    def _merge_side_by_side(
        self,
        tokens: np.ndarray,
        piece_ids: np.ndarray,
        positions: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Apply each piece's lowest-rank merge in vectorized rounds, writing finished pieces to ``output``."""
        no_rule = len(self.rules)
        ranks = self._ranks(tokens, piece_ids, np.arange(len(tokens)))
        while len(tokens):
            starts = find_run_starts(piece_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens))
            )
            is_active = min_ranks < no_rule
            finished_idx = np.flatnonzero(~is_active)
            output[positions[finished_idx]] = tokens[finished_idx]

            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # When pairs overlap, as in "aaa", merge every other pair starting from the left.
            ordinals = np.arange(len(merge_idx))
            merge_idx = merge_idx[
                (ordinals - run_start_per_row(run_start_mask(merge_idx - ordinals))) % 2
                == 0
            ]
            tokens[merge_idx] = self.rules[ranks[merge_idx], 2]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1

            active_idx = np.flatnonzero(is_active)
            tokens = tokens[active_idx]
            piece_ids = piece_ids[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(tokens, piece_ids, stale_idx)

    def _ranks(
        self, tokens: np.ndarray, piece_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each ``left`` token with the next in its piece, or the rule count if none."""
        right = np.minimum(left + 1, len(tokens) - 1)
        ranks = self._pair_index.get_indexer(
            tokens[left].astype(np.int64) * len(self) + tokens[right]
        )
        can_merge = (
            (ranks >= 0) & (right > left) & (piece_ids[left] == piece_ids[right])
        )
        return np.where(can_merge, ranks, len(self.rules)).astype(np.int32)

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        rules, size = self._rules_by_pair, len(tokens)
        heap = [
            (rules[pair][0], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]
        heapq.heapify(heap)
        nodes: list[int | None] = [*tokens, None]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        while heap:
            rank, pos = heapq.heappop(heap)
            rule = rules.get((nodes[pos], nodes[next_pos[pos]]))
            if rule is None or rule[0] != rank:
                continue
            nodes[pos], nodes[next_pos[pos]] = rule[1], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if rule := rules.get((nodes[left], nodes[right])):
                    heapq.heappush(heap, (rule[0], left))
        return [token for token in nodes if token is not None]

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.rules[:, 0] * len(self) + self.rules[:, 1])

    @cached_property
    def _rules_by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.rules.tolist())
        }

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(flatten_binary(self.spellings)[1])


def compute_lookahead(
    token_bytes: Sequence[bytes], rules: Sequence[tuple[int, int, int]]
) -> int:
    """Return a lookahead in bytes such that any token ending at least that far before the end of input is final.

    Unread input can change a token only by enabling or preventing a merge with its right neighbor. That can in turn
    change the token to its left, but only through a later rule. Changes therefore propagate left along rule chains
    of increasing rank, bounded by the longest chain in bytes (based on Berglund and van der Merwe, 2023). This
    assumes no rule uses a token before it is created, which holds for any trained merge list.
    """
    # For each token, the maximum distance from its start to the end of input when it is the leftmost unstable token.
    max_distance = [0] * len(token_bytes)
    used_tokens: set[int] = set()
    for left, right, merged in rules:
        if merged in used_tokens:
            raise ValueError(
                f"{token_bytes[merged]!r} is used by a merge before one that makes it"
            )
        if len(token_bytes[merged]) > _WINDOW_SIZE:
            raise ValueError(f"a token may have at most {_WINDOW_SIZE} bytes")
        used_tokens.update((left, right))
        max_distance[left] = max(
            max_distance[left], len(token_bytes[left]) + max_distance[right]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance)
