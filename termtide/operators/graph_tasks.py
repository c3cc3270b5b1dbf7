"""Partition-local graph contraction, run on the executors.

This module imports nothing else from the package, so it can be pickled by value and shipped with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def propose_leaders(
    batches: Iterable[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its connected component within each bounded chunk of edges."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, edges_at_once):
            buffer.append(batch.slice(start, edges_at_once))
            if sum(part.num_rows for part in buffer) >= edges_at_once:
                yield _find_component_roots(pa.Table.from_batches(buffer))
                buffer = []
    if buffer:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    # For a fixed seed, xxhash64 is one-to-one on 64-bit ids, so indexing the hashes also indexes the nodes.
    hashes = np.concatenate([edges["hash_a"], edges["hash_b"]])
    _, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    endpoints = endpoints.reshape(2, -1)

    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(parents[parents] != parents):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "leader": nodes[parents]})
