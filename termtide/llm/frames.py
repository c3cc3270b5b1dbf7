"""DataFrame helpers for reading documents, running array kernels on Spark and materializing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtide.llm.arrays import to_binary_array, chunks, flatten_binary, release_memory
from termtide.operators.joins import fits_broadcast
from termtide.sources.scratch import ScratchFolder

CHUNK_BYTES = 2 << 20
LAST_ID = (1 << 63) - 1

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes in size, so check the buffered size after every row to keep row groups small for readers.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_SUM_SLICE = 1 << 15
_SUM_FAN_IN = 1024

Columns = dict[str, pa.Array | np.ndarray]


class Workspace(ScratchFolder):
    """Scratch space for corpus-sized intermediate tables."""

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to compressed Parquet, clean up its shuffle files and read it back."""
        spark = df.sparkSession
        path = self.path(f"table-{next(self._numbers)}")
        previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
        spark.conf.set(_FREE_SHUFFLE_FILES, "true")
        try:
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
        return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def document_key() -> list[Column]:
    """Return the composite key (``id``, ``version``) that identifies and orders documents.

    A null ``doc_id`` sorts last. Different texts with the same id are separate documents, ordered by text hash.
    Rows with the same key are treated as one document.
    """
    sortable_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    return [sortable_id.alias("id"), F.xxhash64("text").alias("version")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup(docs: DataFrame, lookup_df: DataFrame, name: str) -> DataFrame:
    """Left join a lookup table on the document key, adding the matching row (or null) as the struct ``name``.

    The lookup table must have at most one row per key.
    """
    keyed_df = docs.select(*document_key(), F.struct("*").alias("document"))
    values_df = lookup_df.select(
        "id",
        "version",
        F.struct(*lookup_df.drop("id", "version").columns).alias("found"),
    )
    joined_df = keyed_df.join(
        F.broadcast(values_df) if fits_broadcast(values_df) else values_df,
        ["id", "version"],
        "left",
    )
    return joined_df.select("document.*", F.col("found").alias(name))


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run a kernel as an Arrow UDF and add its output columns, replacing any with the same name.

    The kernel receives one array per input, chunked by the byte size of the first input, which must be binary.
    Only the input columns leave the JVM.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, and the previous task's model is only freed after that task ends.
        release_memory()
        for batch in batches:
            for chunk in chunks(batch.field(0), chunk_bytes):
                yield pa.record_batch(kernel(*batch[chunk].flatten())).to_struct_array()
        release_memory()

    result_type = StructType.fromDDL(schema)
    result_column = unique_column_name(df, "result")
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its output.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    output_columns = {field: F.col(result_column)[field] for field in result_type.names}
    return (
        df.withColumn(result_column, kernel_udf(input_struct))
        .withColumns(output_columns)
        .drop(result_column)
    )


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into blocks of bounded ``text`` size, each with an id that is unique across partitions."""
    block_id = TaskContext.get().partitionId() << 20
    for batch in batches:
        for chunk in chunks(batch["text"], block_bytes):
            yield block_id, batch[chunk]
            block_id += 1


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``kernel(*key, batches)`` for each group, streaming its batches instead of loading it all into memory."""

    def apply_kernel(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            pa.record_batch, kernel(*(part.as_py() for part in key), batches)
        )

    return df.groupBy(*keys).applyInArrow(apply_kernel, schema)


def sum_over_chunks(
    df: DataFrame,
    kernel: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, ...],
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Sum a kernel's fixed-shape results over all chunks of a single binary column.

    Each task computes a partial sum, and the partial sums are merged slice by slice using tree aggregation.
    """
    total = np.zeros(shape)
    offsets = np.append(np.arange(0, total.size, _SUM_SLICE), total.size)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum, has_data = np.zeros(shape), False
        for batch in batches:
            for chunk in chunks(batch[0], chunk_bytes):
                partial_sum += kernel(batch[0][chunk])
                has_data = True
        if has_data:
            slice_ids = np.arange(len(offsets) - 1)
            branch_ids = np.full_like(
                slice_ids, TaskContext.get().partitionId() // _SUM_FAN_IN
            )
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "branch": branch_ids,
                    "sums": to_binary_array(partial_sum.ravel(), offsets),
                }
            )

    def merge_partial_sums(
        slice_id: int, _branch_id: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Columns]:
        sums = sum(
            flatten_binary(batch["sums"])[0]
            .view(float)
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in batches
        )
        yield {
            "slice": np.array([slice_id]),
            "branch": np.array([0]),
            "sums": pa.array([sums.tobytes()]),
        }

    schema = "slice BIGINT, branch BIGINT, sums BINARY"
    keys = ["slice", "branch"]
    branch_sums_df = apply_per_group(
        df.mapInArrow(sum_partition, schema), keys, merge_partial_sums, schema
    )
    for slice_id, _, sums in apply_per_group(
        branch_sums_df, keys, merge_partial_sums, schema
    ).collect():
        total.flat[offsets[slice_id] : offsets[slice_id + 1]] = np.frombuffer(sums)
    return total
