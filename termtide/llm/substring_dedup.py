"""Exact substring deduplication across documents, using suffix arrays built by prefix-free parsing.

Spark shuffles candidate text segments into size-bounded, highly repetitive shards. Equal substrings are adjacent in
a shard's suffix array, and all occurrences outside the earliest document are marked as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    flatten_binary,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    sliding_uint64_view,
)
from termtide.llm.frames import (
    CHUNK_BYTES,
    Workspace,
    document_key,
    iter_numbered_blocks,
    apply_per_group,
    text_bytes,
)
from termtide.llm.prefix_free_parsing import argsort_suffixes
from termtide.llm.substring_routes import (
    PACKET_SCHEMA,
    PIECES_SCHEMA,
    assign_routes,
    extract_candidate_pieces,
    emit_anchor_occurrences,
)
from termtide.operators.joins import join_skewed
from termtide.session import ensure_min_partitions

_SHARD_BYTES = 1 << 18
_BUCKET_TEXT_BYTES = 8 << 20
_BLOCKS = (
    "doc_id BIGINT, id BIGINT, text BINARY, block BIGINT, row BIGINT, n_bytes BIGINT"
)
_RUN = ["block", "start", "stop"]
_MARKS = "block BIGINT, start BIGINT, stop BIGINT, id BIGINT, undecided BINARY"
_RESULT = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    skew_threshold: int = 8192,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes, which may
    split a multi-byte character. Substrings are matched against the original input and never cross documents. Null
    text is treated as empty, null ids sort last, and rows with the same id are not deduplicated against each other.
    Other columns are ignored, and empty input gives empty output.

    The last two arguments only affect performance: a substring with more than ``skew_threshold`` occurrences is
    split across shards, and texts are scanned in blocks of ``block_bytes``.
    """
    if min_bytes < 8:
        raise ValueError("strings have at least eight bytes")
    result_workspace = Workspace(docs.sparkSession)
    texts = ensure_min_partitions(docs).select(
        F.col("doc_id").cast("long"), document_key()[0], text_bytes().alias("text")
    )
    texts = result_workspace.materialize(
        texts.mapInArrow(
            partial(_assign_block_offsets, block_bytes=block_bytes), _BLOCKS
        )
    )
    n_buckets = (texts.agg(F.sum("n_bytes")).first()[0] or 0) // _BUCKET_TEXT_BYTES + 1

    def emit_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            for start, stop in pairwise([*find_run_starts(block_ids), len(batch)]):
                yield pa.record_batch(
                    emit_anchor_occurrences(
                        block_ids[start],
                        batch["text"][start:stop],
                        min_bytes,
                        n_buckets,
                    )
                )

    def extract_pieces(block: pa.Table, routes: pa.Table) -> pa.Table:
        return pa.table(
            extract_candidate_pieces(block.sort_by("row"), routes, min_bytes, n_buckets)
        )

    with Workspace(docs.sparkSession) as workspace:
        anchors = texts.select("block", "text").mapInArrow(emit_anchors, PACKET_SCHEMA)
        routes = workspace.materialize(
            apply_per_group(
                anchors,
                ["bucket"],
                partial(assign_routes, skew_threshold),
                PACKET_SCHEMA,
            )
        )
        pieces = (
            texts.groupBy("block")
            .cogroup(routes.groupBy("block"))
            .applyInArrow(extract_pieces, PIECES_SCHEMA)
        )
        pieces = pieces.repartition("route").sortWithinPartitions("route")
        marked_runs = workspace.materialize(
            pieces.mapInArrow(partial(_mark_shards, length=min_bytes), _MARKS)
        )
        duplicate_runs = (
            marked_runs.filter("undecided IS NULL")
            .select(*_RUN)
            .union(_resolve_undecided_runs(marked_runs, workspace))
        )
        duplicate_runs = result_workspace.materialize(duplicate_runs)

    def deduplicate_block(block: pa.Table, runs: pa.Table) -> pa.Table:
        return _remove_spans(block.sort_by("row"), runs, min_bytes)

    return (
        texts.groupBy("block")
        .cogroup(duplicate_runs.groupBy("block"))
        .applyInArrow(deduplicate_block, _RESULT)
    )


def _assign_block_offsets(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block_id, rows in iter_numbered_blocks(batches, block_bytes):
        sizes = pc.binary_length(rows["text"]).cast(pa.int64())
        position_columns = {
            "block": np.full(len(rows), block_id),
            "row": np.arange(len(rows)),
            "n_bytes": sizes,
        }
        yield pa.record_batch(
            dict(zip(rows.column_names, rows.columns)) | position_columns
        )


def _mark_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split route-sorted pieces into shards and mark duplicates in each. Only a ``divided`` route may span shards."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        split_points = np.flatnonzero(
            run_start_mask(pieces["route"].to_numpy()) | np.asarray(pieces["divided"])
        )
        split_points = split_points[
            find_run_starts(
                flatten_binary(pieces["text"])[1][split_points] // _SHARD_BYTES
            )
        ]
        for start, stop in pairwise(split_points):
            yield _mark_duplicates(pieces[start:stop], length)
        pending = [pieces[split_points[-1] :]]
    for pieces in pending:
        yield _mark_duplicates(pieces, length)


def _mark_duplicates(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return runs of duplicate start positions. The earliest occurrences in a ``divided`` route stay ``undecided``."""
    data, offsets = flatten_binary(pieces["text"])
    piece_ids = offsets_to_segment_ids(offsets)
    doc_ids = pieces["id"].to_numpy()
    order = argsort_suffixes(data)
    order = order[order + length <= offsets[1:][piece_ids[order]]]

    windows = sliding_uint64_view(data)
    is_group_start = run_start_mask(
        *(windows[order + offset] for offset in [*range(0, length - 8, 8), length - 8])
    )
    substring_ids = np.cumsum(is_group_start)
    suffix_doc_ids = doc_ids[piece_ids[order]]
    is_duplicate = (
        suffix_doc_ids
        > np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_group_start))[
            substring_ids - 1
        ]
    )

    labels = np.zeros(len(data), np.int64)
    labels[order] = np.where(
        is_duplicate,
        -1,
        substring_ids * np.asarray(pieces["divided"])[piece_ids[order]],
    )
    run_starts = find_run_starts(labels)
    marked_runs = np.flatnonzero(labels[run_starts])
    starts = run_starts[marked_runs]
    stops = run_starts[marked_runs + 1]
    sizes = length * (labels[starts] > 0)
    shift = (pieces["start"].to_numpy() - offsets[:-1])[piece_ids[starts]]
    return pa.record_batch(
        {
            "block": pieces["block"].take(piece_ids[starts]),
            "start": starts + shift,
            "stop": stops + shift,
            "id": doc_ids[piece_ids[starts]],
            "undecided": pc.if_else(
                sizes > 0,
                to_binary_array(
                    data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
                ),
                None,
            ),
        }
    )


def _resolve_undecided_runs(marked_runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the undecided runs whose substring occurs in an earlier document in another shard."""
    undecided = marked_runs.filter("undecided IS NOT NULL")
    id_ranges = undecided.groupBy("undecided").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    id_ranges = workspace.materialize(id_ranges.filter("first < last"))
    return (
        join_skewed(undecided, id_ranges, ["undecided"], _RUN)
        .filter("id > first")
        .select(*_RUN)
    )


def _remove_spans(block: pa.Table, runs: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_binary(block["text"])
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, runs["start"].to_numpy(), 1)
    np.add.at(coverage_deltas, runs["stop"].to_numpy() + length - 1, -1)
    is_removed = np.cumsum(coverage_deltas, dtype=np.int32) > 0

    boundaries = np.union1d(find_run_starts(is_removed), offsets)
    span_indices = np.flatnonzero(is_removed[boundaries])
    span_offsets = np.searchsorted(boundaries[span_indices], offsets)
    doc_starts = offsets[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [
            boundaries[span_indices] - doc_starts,
            boundaries[span_indices + 1] - doc_starts,
        ],
        ["start", "stop"],
    )
    cumulative_removed = sizes_to_offsets(
        boundaries[span_indices + 1] - boundaries[span_indices]
    )[span_offsets]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": block["n_bytes"],
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_binary_array(
                data[~is_removed[:-1]], offsets - cumulative_removed
            ),
        }
    )
