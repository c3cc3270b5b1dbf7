"""Array utilities shared by tasks: size-bounded chunking, run detection, sorting and zero-copy Arrow views."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def chunks(
    values: pa.Array, max_bytes: int, row_bytes: int = _ROW_BYTES
) -> Iterator[slice]:
    """Yield slices that split binary values into evenly sized chunks of at most ``max_bytes`` plus one value."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    offsets = sizes_to_offsets(sizes)
    total_bytes = max(1, int(offsets[-1]))
    chunk_ids = offsets[:-1] * -(-total_bytes // max_bytes) // total_bytes
    for start, stop in pairwise([*find_run_starts(chunk_ids).tolist(), len(values)]):
        yield slice(start, stop)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine small batches into tables of about ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise the process's resident memory stays at its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` holds the raw bytes of ``items[offsets[i] : offsets[i + 1]]``."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    ).cast(pa.binary())


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 starting at each byte except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def run_start_per_row(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each row."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Key and index are packed into an int64 for speed."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row of non-negative integers, in sorted order, and each row's dense rank."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = factorize_rows(keys)[1]
        keys = keys.astype(np.int64) * radix + column
    fits_int64 = int(keys.max(initial=0)).bit_length() + len(keys).bit_length() <= 63
    order = stable_argsort(keys) if fits_int64 else np.argsort(keys)
    is_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_start) - 1
    return order[is_start], ranks


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively, using the shifts and multipliers of the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
