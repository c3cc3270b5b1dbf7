"""Suffix sorting for repetitive text using prefix-free parsing (Boucher, Gagie, Kuhnle et al., 2019).

The text is split into overlapping phrases at trigger windows, which are selected by rolling hash. No phrase suffix
longer than the window is a proper prefix of another, so text suffixes can be sorted by their leading phrase suffix,
with ties broken by the remaining suffix of the parse. Only the dictionary of distinct phrases and the parse need
suffix sorting, and both are small for repetitive text.
"""

from __future__ import annotations

import numpy as np

from termtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    flatten_binary,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_per_row,
    stable_argsort,
)

_HASH_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash modulo 2**64 of each byte window. Only the high bits are well mixed."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    prefix_sums = _powers(_HASH_BASE, len(data) + 1)
    prefix_sums[0] = 0
    prefix_sums[1:] *= data
    np.cumsum(prefix_sums, out=prefix_sums)
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= _powers(pow(_HASH_BASE, -1, 1 << 64), len(hashes))
    return hashes


def argsort_suffixes(
    data: np.ndarray, window: int = 8, spacing: int = 32
) -> np.ndarray:
    """Return the suffix array of a byte array. About one in ``spacing`` windows is a trigger."""
    triggers = (
        np.flatnonzero(rolling_hashes(data[1:-1], window) < (1 << 64) // spacing) + 1
    )
    # Each phrase covers positions up to its closing trigger. The last stops at end of text, which sorts first.
    phrase_offsets = np.concatenate([[0], triggers, [len(data)]])
    sizes = np.append(triggers + window, len(data)) - phrase_offsets[:-1]
    phrases = to_binary_array(
        data[concat_ranges(phrase_offsets[:-1], sizes)], sizes_to_offsets(sizes)
    ).dictionary_encode()

    dictionary, entry_offsets = flatten_binary(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary, entry_offsets)
    entry_starts = entry_offsets[phrases.indices.to_numpy()]
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_starts], np.array([0, len(sizes)])
    )

    keys = dictionary_ranks[concat_ranges(entry_starts, np.diff(phrase_offsets))] * (
        len(sizes) + 1
    )
    keys += np.repeat(np.append(parse_ranks[1:] + 1, 0), np.diff(phrase_offsets))
    return stable_argsort(keys)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rank the suffixes of the strings at ``offsets`` by prefix doubling. A rank is the number of smaller suffixes."""
    size = len(symbols)
    suffix_lengths = offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(size)
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, (63 - size.bit_length()) // symbol_bits)
    keys = np.zeros(size, np.int64)
    for step in range(prefix_len):
        keys <<= symbol_bits
        keys[: max(0, size - step)] |= (symbols[step:].astype(np.int64) + 1) * (
            suffix_lengths[: max(0, size - step)] > step
        )

    ranks = np.zeros(size, np.int64)
    active = np.arange(size)
    while len(active):
        order = stable_argsort(keys)
        active = active[order]
        is_group_start = run_start_mask(keys[order])
        old_ranks = ranks[active]
        ranks[active] = (
            old_ranks
            + run_start_per_row(is_group_start)
            - run_start_per_row(run_start_mask(old_ranks))
        )
        # A rank is final once it is unique or the entire suffix has been compared.
        active = active[
            ~(is_group_start & np.append(is_group_start[1:], True))
            & (suffix_lengths[active] >= prefix_len)
        ]
        keys = ranks[active] * (size + 1) + (
            ranks.take(active + prefix_len, mode="clip") + 1
        ) * (suffix_lengths[active] > prefix_len)
        prefix_len *= 2
    return ranks


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 0`` through ``base ** (count - 1)`` modulo 2**64."""
    block_size = 1 << 10
    low = np.full(block_size, base, np.uint64)
    high = np.full(count // block_size + 1, pow(base, block_size, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.outer(np.cumprod(high), np.cumprod(low)).ravel()[:count]
