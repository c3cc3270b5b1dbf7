"""Deduplicate runs of lines with a corpus-wide suffix array over line hashes, keeping the first occurrence."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termtide.llm.arrays import sizes_to_offsets
from termtide.llm.frames import (
    Columns,
    Workspace,
    document_key,
    text_bytes,
    unique_column_name,
    with_lookup,
    with_kernel_columns,
)
from termtide.llm.prefix_doubling import POSITION_KEY, SEQUENCE_KEY, build_suffix_array
from termtide.llm.words import hash_values
from termtide.operators.blocks import BLOCK_COLUMN, MAX_BLOCKS, RangeBlocks
from termtide.session import get_parallelism


class LineIndex:
    """Index of the runs of at least ``min_lines`` consecutive lines that occur more than once in a corpus.

    Lines are split on line feeds, stripped of surrounding ASCII whitespace, and compared by a 64-bit hash. Blank
    lines are ignored and do not break a run, and null or empty texts have no lines. Runs never span documents.
    Documents are identified and ordered by ``frames.document_key``: duplicate rows count as one document, and
    null ids sort last.
    """

    def __init__(self, docs: DataFrame, min_lines: int = 2):
        if min_lines < 1:
            raise ValueError("a run has at least one line")
        self._docs = docs
        self._min_lines = min_lines
        self._workspace = Workspace(docs.sparkSession)
        line_hashes = with_kernel_columns(
            docs.select(*document_key(), "text"),
            [text_bytes()],
            _hash_lines,
            "symbols ARRAY<BIGINT>",
        )
        line_hashes = self._workspace.materialize(line_hashes.drop("text").distinct())
        self.suffixes = build_suffix_array(line_hashes, min_lines, self._workspace)

    def maximal_runs(self) -> DataFrame:
        """Return adjacent suffix array entries whose shared run of ``n_lines`` cannot be extended in either direction.

        ``place`` is the zero-based position among a document's non-blank lines.
        """
        runs = self.suffixes.filter(
            F.col("maximal") & (F.col("lcp") >= self._min_lines)
        )
        runs = runs.select("id", "place", "previous.id", "previous.place", "lcp")
        return runs.toDF("doc_id", "place", "other_doc_id", "other_place", "n_lines")

    def delete_later_copies(self) -> DataFrame:
        """Remove duplicate runs from ``text`` and add an ``n_deleted_lines`` count, keeping all rows and columns.

        A line is removed if it belongs to a run that also starts earlier in the same or a preceding input document.
        Texts with nothing to remove, including nulls, are unchanged. Empty input gives an empty result.
        """
        temp_col = unique_column_name(self._docs, "copies")
        docs = with_lookup(self._docs, self._later_copies(), temp_col)
        positions = F.col(temp_col)["places"]
        delete_fn = partial(_delete_lines, temp_col, self._min_lines)
        inputs = [F.when(positions.isNotNull(), text_bytes()), positions]
        docs = with_kernel_columns(
            docs, inputs, delete_fn, f"{temp_col} STRING, n_deleted_lines BIGINT"
        )
        return docs.withColumn("text", F.coalesce(temp_col, "text")).drop(temp_col)

    def _later_copies(self) -> DataFrame:
        """Return each document's positions (``places``) that are not the earliest in their LCP interval."""
        suffixes = self.suffixes.select(*POSITION_KEY, "index", "lcp")
        blocks = _build_uniform_blocks(suffixes)
        interval_start = F.when(F.col("lcp") < self._min_lines, F.col("index"))
        interval_id = blocks.running_max(
            blocks.label(suffixes).select(BLOCK_COLUMN, interval_start.alias("opens")),
            interval_start,
        )
        occurrences = blocks.distribute(suffixes).select(
            F.struct(*POSITION_KEY).alias("at"), interval_id.alias("interval")
        )
        # Materialize the aggregate before joining so that Spark's skew join handling can split large intervals.
        first_occurrences = self._workspace.materialize(
            occurrences.groupBy("interval").agg(F.min("at").alias("first"))
        )
        duplicates = (
            occurrences.join(first_occurrences, "interval")
            .filter(F.col("at") > F.col("first"))
            .select("at.*")
        )
        return self._workspace.materialize(
            duplicates.groupBy(*SEQUENCE_KEY).agg(
                F.collect_list("place").alias("places")
            )
        )


def _build_uniform_blocks(suffixes: DataFrame) -> RangeBlocks:
    """Build evenly sized range blocks. Suffix indexes are contiguous, so the row count determines the bounds."""
    n_blocks = min(get_parallelism(suffixes.sparkSession), MAX_BLOCKS)
    bounds = np.linspace(0, suffixes.count(), n_blocks + 1).astype(np.int64)
    return RangeBlocks(
        ("index",),
        LongType(),
        tuple(bounds[1:-1].tolist()),
        tuple(np.diff(bounds).tolist()),
    )


def _hash_lines(texts: pa.Array) -> Columns:
    lines_per_doc = [
        list(filter(None, map(bytes.strip, text.split(b"\n"))))
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    hashes = hash_values(
        [line for doc_lines in lines_per_doc for line in doc_lines]
    ).view(np.int64)
    return {
        "symbols": pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, lines_per_doc))), hashes
        )
    }


def _delete_lines(
    name: str, min_lines: int, texts: pa.Array, copies: pa.Array
) -> Columns:
    deduped_texts = [None] * len(texts)
    deleted_counts = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()):
        lines = texts[row].as_py().split(b"\n")
        non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
        deleted_indices = {
            index
            for start in copies[row].as_py()
            for index in non_blank_indices[start : start + min_lines]
        }
        deduped_texts[row] = b"\n".join(
            line for index, line in enumerate(lines) if index not in deleted_indices
        )
        deleted_counts[row] = len(deleted_indices)
    return {
        name: pa.array(deduped_texts, pa.string()),
        "n_deleted_lines": deleted_counts,
    }
