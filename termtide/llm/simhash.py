"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparisons."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.llm.frames import (
    Columns,
    Workspace,
    document_key,
    text_bytes,
    unique_column_name,
    with_lookup,
    with_kernel_columns,
)
from termtide.operators.graph_tasks import propose_leaders
from termtide.operators.graphs import connected_components
from termtide.operators.joins import join_skewed

SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 64
_EDGE_BATCH_SIZE = 1 << 18


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add each text's SimHash as a signed 64-bit ``fingerprint`` column.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. A text with too few words forms a single shingle. Null texts and texts without words give 0.
    """
    return with_kernel_columns(
        docs,
        [text_bytes()],
        partial(_compute_simhashes, shingle_words),
        "fingerprint BIGINT",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, ignoring other columns.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Null and empty texts are matched
    like any others. Duplicate rows are preserved, and empty input gives empty output.
    """
    members = _assign_groups(docs, shingle_words, radius)
    return members.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties are broken by the lowest text hash, then arbitrarily.
    """
    members = _assign_groups(docs, shingle_words, radius).filter("size > 1")
    is_first = (F.col("first.id") == F.col("id")) & (
        F.col("first.version") == F.col("version")
    )
    keep_flags = members.groupBy("id", "version").agg(
        F.bool_or(is_first).alias("stays"), F.count("*").alias("rows")
    )
    keep_flags = Workspace(docs.sparkSession).materialize(keep_flags)
    temp_column = unique_column_name(docs, "verdict")

    flagged = with_lookup(docs, keep_flags, temp_column)
    status = F.col(temp_column)
    deduplicated = flagged.filter(
        status.isNull() | status["stays"] & (status["rows"] == 1)
    )
    if not keep_flags.filter("stays AND rows > 1").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(status["stays"] & (status["rows"] > 1)).dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated.drop(temp_column)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int,
    workspace: Workspace,
    shelf_size: int = 4096,
    tile_size: int = 2048,
) -> DataFrame:
    """Build edges whose components match those of linking all distinct fingerprints within ``radius`` bits.

    Fingerprints with the same popcount are grouped into tiles of up to about ``tile_size``. Tiles are compared
    exhaustively unless their popcounts differ by more than the radius. To keep the cost proportional to corpus size,
    tiles are formed within LSH buckets (``shelf``) of about ``shelf_size``: near duplicates match in at least one of
    ``radius + 1`` bands and so share that band's bucket. Tile pairs from a skewed bucket are spread over many tasks.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius lies between 0 and 63 bits")
    n_buckets = fingerprints.count() // shelf_size + 1
    fingerprint = F.col("fingerprint")
    band_ranges = pairwise(64 * band // (radius + 1) for band in range(radius + 2))
    bands = [
        F.shiftrightunsigned(F.shiftleft(fingerprint, start), 64 - stop + start)
        for start, stop in band_ranges
    ]
    bucket_ids = F.array(
        *(
            F.pmod(F.xxhash64(band), F.lit(n_buckets)) + i * n_buckets
            for i, band in enumerate(bands)
        )
    )
    bucketed = fingerprints.select(
        F.explode(bucket_ids).alias("shelf"),
        F.bit_count(fingerprint).alias("ones"),
        fingerprint,
    )

    group_keys = ["shelf", "ones"]
    tile_counts = workspace.materialize(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    bucketed = join_skewed(
        bucketed,
        tile_counts.filter("tiles > 1"),
        group_keys,
        ["fingerprint"],
        how="left",
    )
    tile_id = F.pmod(
        F.xxhash64("shelf", fingerprint), F.coalesce("tiles", F.lit(1))
    ).alias("tile")
    tiles = workspace.materialize(
        bucketed.groupBy(*group_keys, tile_id).agg(
            F.collect_list(fingerprint).alias("members")
        )
    )

    popcount_delta = F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("step")
    probes = tiles.select(
        *group_keys,
        F.col("tile").alias("own_tile"),
        F.col("members").alias("visitors"),
        popcount_delta,
    )
    probes = probes.withColumn("ones", F.col("ones") + F.col("step")).join(
        tile_counts, group_keys
    )
    first_tile = F.when(F.col("step") == 0, F.col("own_tile")).otherwise(0)
    probes = probes.withColumn(
        "tile", F.explode(F.sequence(first_tile, F.col("tiles") - 1))
    )
    tile_pairs = probes.repartition(*group_keys, "tile").join(
        tiles.hint("merge"), [*group_keys, "tile"]
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return propose_leaders(_find_near_pairs(batches, radius), _EDGE_BATCH_SIZE)

    return tile_pairs.select("visitors", "members").mapInArrow(
        compare_tiles, "node BIGINT, leader BIGINT"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key and fingerprint with the ``first`` document and ``size`` of its near-duplicate group."""
    workspace = Workspace(docs.sparkSession)
    hashed_docs = with_simhash(
        docs.select("doc_id", "text", *document_key()), shingle_words
    ).drop("text")
    hashed_docs = workspace.materialize(hashed_docs)
    doc_key = F.struct("id", "version", "doc_id")
    fingerprint_groups = hashed_docs.groupBy("fingerprint").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("size")
    )
    fingerprint_groups = workspace.materialize(fingerprint_groups)

    edges = build_fingerprint_edges(
        fingerprint_groups.select("fingerprint"), radius, workspace
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = fingerprint_groups.join(components, "fingerprint", "left").filter(
        "size > 1 OR component IS NOT NULL"
    )
    duplicates = workspace.materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    groups = join_skewed(
        duplicates.select("fingerprint", "component"),
        groups,
        ["component"],
        ["fingerprint"],
    )

    members = join_skewed(
        hashed_docs,
        workspace.materialize(groups),
        ["fingerprint"],
        ["id", "version"],
        how="left",
    )
    return members.withColumns(
        {"first": F.coalesce("first", doc_key), "size": F.coalesce("size", F.lit(1))}
    )


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> Columns:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_numpy(zero_copy_only=False)):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for digests in batched(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)),
            _SHINGLE_BATCH_SIZE,
        ):
            bit_counts += (
                np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.int32)
            )
            n_shingles += len(digests)
        bits[row] = 2 * bit_counts > n_shingles
    return {"fingerprint": np.packbits(bits).view(">i8").astype(np.int64)}


def _find_near_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probes, candidates in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            for start in range(0, len(probes), _ROW_BATCH_SIZE):
                probe_batch = probes[start : start + _ROW_BATCH_SIZE]
                distances = np.bitwise_count(
                    (probe_batch[:, None] ^ candidates).view(np.uint64)
                )
                left, right = np.divmod(
                    np.flatnonzero((distances <= radius) & (distances > 0)),
                    len(candidates),
                )
                if len(left):
                    a, b = probe_batch[left], candidates[right]
                    yield pa.record_batch({"a": a, "b": b, "hash_a": a, "hash_b": b})
