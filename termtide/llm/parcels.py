"""Pack many small records into one binary packet per destination to reduce shuffle overhead.

Spark's per-row overhead is several times the size of such a record, and packing incurs it only once per packet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary,
    find_run_starts,
    stable_argsort,
)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order, distinct destinations, and group offsets. Destinations must be non-negative."""
    order = stable_argsort(destinations)
    group_starts = find_run_starts(destinations[order])
    return (
        order,
        destinations[order[group_starts]].astype(np.int64),
        np.append(group_starts, len(order)),
    )


def pack_records(dtype: np.dtype, offsets: np.ndarray, *fields: np.ndarray) -> pa.Array:
    """Serialize fixed-size records into one packet per pair of consecutive offsets."""
    records = np.empty(offsets[-1], dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return to_binary_array(records, offsets)


def unpack_records(
    dtype: np.dtype, packets: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all packets, and the record offsets of each packet."""
    data, byte_offsets = flatten_binary(packets)
    return data.view(dtype), byte_offsets // dtype.itemsize


def pack_varints(offsets: np.ndarray, *columns: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as LEB128 varints, with one packet per pair of consecutive offsets."""
    values = np.stack(columns, axis=1, dtype=np.int64).ravel()
    byte_lengths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    byte_offsets = sizes_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, byte_offsets[np.asarray(offsets) * len(columns)])


def unpack_varints(
    n_columns: int, packets: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint packets, returning the concatenated columns and the row offsets of each packet."""
    data, byte_offsets = flatten_binary(packets)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    # Decode each varint backwards. Index -1 safely wraps to the buffer's last byte, which has no continuation bit.
    pending = np.flatnonzero(data[end_positions - 1] > 0x7F)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        remaining = np.flatnonzero(data[positions - 1] > 0x7F)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return (
        values.reshape(-1, n_columns).T,
        np.searchsorted(end_positions, byte_offsets) // n_columns,
    )
