"""Co-locate all occurrences of each fixed-length substring without shuffling text that has no duplicates.

The *anchor* (minimizer) of a substring is its minimum rolling hash, so equal substrings have equal anchors. A substring
whose anchor occurs once in the corpus has no duplicate. All others are partitioned by anchor into *routes*, keyed by
the location of the anchor's first occurrence. Adjacent anchors of a duplicated passage therefore share a route and are
shuffled as one piece, and each route holds a small, highly repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    factorize_rows,
    flatten_binary,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from termtide.llm.frames import Columns
from termtide.llm.parcels import group_by_destination, pack_records, unpack_records
from termtide.llm.prefix_free_parsing import rolling_hashes

PACKET_SCHEMA = "bucket BIGINT, block BIGINT, parcel BINARY"
PIECES_SCHEMA = (
    "route BIGINT, divided BOOLEAN, id BIGINT, block BIGINT, start BIGINT, text BINARY"
)

# An anchor is identified by (bucket, tag). Collisions are harmless: the anchors just share a route.
_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("segment", "<u2"), ("count", "<u2")])
_ROUTE_DTYPE = np.dtype([("tag", "<u4"), ("parts", "<u4"), ("route", "<i8")])

_SEGMENT_BYTES = 1024
# Anchors with more occurrences than this get a dedicated route, which bounds the size of a segment's route.
_SEGMENT_COPIES = 256
_PIECE_BYTES = 1 << 16


class Anchors(NamedTuple):
    """Run-length encoded anchors of a block: substrings starting in ``[starts[i], stops[i])`` share ``keys[i]``."""

    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, length: int, n_buckets: int
    ) -> Anchors:
        """Find anchor runs in the texts delimited by ``offsets``. Each key is packed as ``bucket << 32 | tag``."""
        n_candidates = _count_anchor_candidates(length)
        min_hashes = rolling_hashes(data, length - n_candidates + 1)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step

        in_bounds = np.ones(len(data), bool)
        tail_sizes = np.minimum(np.diff(offsets), length - 1)
        in_bounds[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
        is_start = run_start_mask(min_hashes, in_bounds[: len(min_hashes)])
        is_start[::_PIECE_BYTES] = True
        starts = np.flatnonzero(is_start)
        starts, stops = (
            starts[in_bounds[starts]],
            np.append(starts, len(min_hashes))[1:][in_bounds[starts]],
        )
        hashes = mix64(min_hashes[starts])
        return cls(
            ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).astype(np.int64),
            starts,
            stops,
        )


def emit_anchor_occurrences(
    block_id: int, texts: pa.Array, length: int, n_buckets: int
) -> Columns:
    """Emit the first segment and occurrence count of each anchor in a block, as one packet per bucket."""
    anchors = Anchors.of(*flatten_binary(texts), length, n_buckets)
    first_idx, codes = factorize_rows(anchors.keys)
    weights = np.ceil(
        (anchors.stops - anchors.starts) / _count_anchor_candidates(length)
    )
    counts = np.minimum(
        np.bincount(codes, weights), np.iinfo(_OCCURRENCE_DTYPE["count"]).max
    )
    _, bucket_ids, offsets = group_by_destination(anchors.keys[first_idx] >> 32)
    payloads = pack_records(
        _OCCURRENCE_DTYPE,
        offsets,
        anchors.keys[first_idx],
        anchors.starts[first_idx] // _SEGMENT_BYTES,
        counts,
    )
    return {
        "bucket": bucket_ids,
        "block": np.full(len(bucket_ids), block_id),
        "parcel": payloads,
    }


def assign_routes(
    route_copies: int, bucket: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit each block's routes for repeated anchors, split into parts of about ``route_copies`` occurrences."""
    packets = pa.Table.from_batches(batches)
    occurrences, offsets = unpack_records(_OCCURRENCE_DTYPE, packets["parcel"])
    block_ids = packets["block"].to_numpy()[offsets_to_segment_ids(offsets)]
    first_idx, codes = factorize_rows(occurrences["tag"])
    totals = np.bincount(codes, occurrences["count"])
    routes = np.full(len(first_idx), np.iinfo(np.int64).max)
    np.minimum.at(routes, codes, block_ids << 16 | occurrences["segment"])
    dedicated_routes = ~(bucket << 32 | occurrences["tag"][first_idx].astype(np.int64))
    routes = np.where(
        totals > min(_SEGMENT_COPIES, route_copies), dedicated_routes, routes
    )

    repeated_idx = np.flatnonzero(totals[codes] > 1)
    starts = np.flatnonzero(run_start_mask(block_ids[repeated_idx]))
    codes = codes[repeated_idx]
    fields = (
        occurrences["tag"][repeated_idx],
        np.ceil(totals[codes] / route_copies),
        routes[codes],
    )
    payloads = pack_records(_ROUTE_DTYPE, np.append(starts, len(repeated_idx)), *fields)
    yield {
        "bucket": np.full(len(starts), bucket),
        "block": block_ids[repeated_idx[starts]],
        "parcel": payloads,
    }


def extract_candidate_pieces(
    docs: pa.Table, route_packets: pa.Table, length: int, n_buckets: int
) -> Columns:
    """Return the spans of a block that may contain duplicate substrings, each with its route."""
    data, offsets = flatten_binary(docs["text"])
    anchors = Anchors.of(data, offsets, length, n_buckets)
    block_id = docs["block"][0].as_py()
    routes, packet_offsets = unpack_records(_ROUTE_DTYPE, route_packets["parcel"])
    keys = (
        route_packets["bucket"].to_numpy()[offsets_to_segment_ids(packet_offsets)] << 32
        | routes["tag"]
    )
    route_idx = pc.index_in(anchors.keys, pa.array(keys)).fill_null(-1).to_numpy()
    routes = routes[route_idx[route_idx >= 0]]
    starts = anchors.starts[route_idx >= 0]
    stops = anchors.stops[route_idx >= 0]

    is_start = run_start_mask(routes["route"], starts // _PIECE_BYTES) | (
        starts != np.roll(stops, 1)
    )
    routes = routes[is_start]
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    sizes = stops - starts + length - 1
    salt = (
        mix64(mix64(np.full(len(starts), block_id)) + starts.astype(np.uint64))
        % routes["parts"]
    )
    return {
        "route": (mix64(routes["route"]) + salt).astype(np.int64),
        "divided": routes["parts"] > 1,
        "id": docs["id"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1],
        "block": np.full(len(starts), block_id),
        "start": starts,
        "text": to_binary_array(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ),
    }


def _count_anchor_candidates(length: int) -> int:
    """Return the number of hash windows per substring. More windows give fewer anchors but more false positives."""
    return max(1, length * 2 // 5)
