"""Write a corpus as binary token sequences in shuffled training order, and read it from any position.

Document tokens are concatenated in id order, with a separator after each document. This stream is split into
fixed-length sequences, and a keyed permutation maps each sequence to a slot, its position in training order. A shard
stores a range of slots as a headerless file of little-endian unsigned ids, so every slot has a known byte offset and
readers need no index.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from termtide.llm.arrays import (
    to_binary_array,
    chunks,
    flatten_binary,
    mix64,
    find_run_starts,
)
from termtide.llm.bpe import BytePairCodec
from termtide.llm.bpe_streams import END_TOKEN
from termtide.llm.feistel import FeistelPermutation
from termtide.llm.frames import CHUNK_BYTES, Workspace, document_key, text_bytes
from termtide.llm.words import hash_values
from termtide.operators.blocks import array_literal
from termtide.session import get_parallelism
from termtide.sources.file_tasks import FileSystems, new_file
from termtide.sources.folders import Folder

MANIFEST_FILE = "manifest.json"
_SLOT_BATCH_SIZE = 512
_CHECKSUM_MODULUS = 1 << 63
_SEQUENCES_SCHEMA = "slot BIGINT, shard BIGINT, byte_offset BIGINT, sequence_id BIGINT, n_tokens BIGINT, token_ids BINARY"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata that identifies the exact shard contents, stored alongside the shards as the manifest."""

    key: str
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    separator: int
    n_tokens: int
    checksum: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def order(self) -> FeistelPermutation:
        """The permutation whose ``forward`` maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.key)


@dataclass(frozen=True)
class TokenShards:
    """Reader and writer for the token shards in one folder."""

    folder: str
    layout: ShardLayout

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        codec: BytePairCodec,
        key: str,
        separator: str = "<|endoftext|>",
        sequence_length: int = 2048,
        shard_sequences: int = 4096,
        turns: int = 4,
    ) -> TokenShards:
        """Tokenise all texts and write any missing shards, so rerunning an interrupted job resumes it.

        The output depends only on the documents and arguments, not on partitioning. A folder initialised with different
        inputs raises ``FileExistsError``. The last sequence is padded with separators. A null or empty text yields just
        a separator, duplicate rows are kept, texts with the same id are ordered by hash, null ids sort last, other
        columns are ignored, and empty input produces no shards. ``turns`` is the number of write passes; only one
        pass's share of the tokens is held in shuffle files at a time.
        """
        if min(sequence_length, shard_sequences, turns) < 1:
            raise ValueError("lengths and counts are positive")
        spark = docs.sparkSession
        target = Folder(docs.sparkSession, folder)
        token_bytes = 2 if len(codec.merges) <= 1 << 16 else 4
        separator_id = codec.merges.special[separator.encode()]
        with Workspace(spark) as workspace:
            stream, n_tokens, checksum = _build_token_stream(
                docs, codec, separator_id, token_bytes, workspace
            )
            layout = ShardLayout(
                key,
                sequence_length,
                shard_sequences,
                token_bytes,
                separator_id,
                n_tokens,
                checksum,
            )
            shards = cls(target.uri, layout)
            existing_files = set(target.names())
            if MANIFEST_FILE not in existing_files and all(
                name.startswith(".") for name in existing_files
            ):
                with new_file(
                    *FileSystems().split(f"{target.uri}/{MANIFEST_FILE}")
                ) as manifest:
                    manifest.write(json.dumps(asdict(layout), indent=2).encode())
            elif (
                MANIFEST_FILE not in existing_files or cls.open(spark, folder) != shards
            ):
                raise FileExistsError(
                    f"{folder} holds something other than these shards"
                )

            missing = [
                shard
                for shard in range(layout.n_shards)
                if _shard_file_name(shard) not in existing_files
            ]
            for target_shards in filter(
                len, np.array_split(np.array(missing, np.int64), turns)
            ):
                # Consecutive shards go to the same task, so each task writes one range of slots in order.
                n_tasks = min(len(target_shards), get_parallelism(spark))
                fragments = stream.mapInArrow(
                    partial(shards._cut, target_shards, n_tasks),
                    "task INT, at BIGINT, ids BINARY",
                )
                partitioned = fragments.repartitionById(
                    n_tasks, "task"
                ).sortWithinPartitions("at")
                workspace.materialize(
                    partitioned.mapInArrow(shards._save, "shard BIGINT")
                )
        return shards

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        """Open the shards in a folder by reading its manifest."""
        uri = Folder(spark, folder).uri
        fs, path = FileSystems().split(f"{uri}/{MANIFEST_FILE}")
        with fs.open_input_stream(path) as manifest:
            return cls(uri, ShardLayout(**json.loads(manifest.read())))

    def batches(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield batches of training sequences from ``first_slot``, using one seek per shard and sequential reads."""
        layout = self.layout
        filesystems = FileSystems()
        slot = first_slot
        end_slot = (
            layout.n_sequences
            if end_slot is None
            else min(end_slot, layout.n_sequences)
        )
        while slot < end_slot:
            shard, row = divmod(slot, layout.shard_sequences)
            fs, path = filesystems.split(f"{self.folder}/{_shard_file_name(shard)}")
            with fs.open_input_file(path) as source:
                source.seek(row * layout.stride)
                while count := min(
                    _SLOT_BATCH_SIZE,
                    end_slot - slot,
                    (shard + 1) * layout.shard_sequences - slot,
                ):
                    ids = np.frombuffer(
                        source.read(count * layout.stride), f"<u{layout.token_bytes}"
                    )
                    yield ids.reshape(count, layout.sequence_length)
                    slot += count

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Return one row per slot from ``first_slot``: location, sequence id, unpadded length and packed token ids."""
        end = max(first_slot, self.layout.n_sequences)
        batch_starts = spark.range(
            first_slot, end, _SLOT_BATCH_SIZE, numPartitions=get_parallelism(spark)
        )
        return batch_starts.mapInArrow(self._load, _SEQUENCES_SCHEMA)

    def _cut(
        self, target_shards: np.ndarray, n_tasks: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split stream chunks at sequence boundaries. ``at`` is each fragment's token offset in slot order."""
        layout = self.layout
        length = self.layout.sequence_length
        for batch in batches:
            data, offsets = flatten_binary(batch["ids"])
            for start, chunk in zip(
                batch["start"].to_pylist(), np.split(data, offsets[1:-1])
            ):
                ids = chunk.view(f"<u{layout.token_bytes}")
                if start + len(ids) == layout.n_tokens:
                    ids = np.pad(
                        ids,
                        (0, -layout.n_tokens % length),
                        constant_values=layout.separator,
                    )
                splits = np.union1d(
                    np.arange(-start % length, len(ids), length), [0, len(ids)]
                )
                sequence_ids, positions = np.divmod(start + splits[:-1], length)
                slots = layout.order.forward(sequence_ids)
                shards = slots // layout.shard_sequences
                tasks = (
                    np.searchsorted(target_shards, shards)
                    * n_tasks
                    // len(target_shards)
                ).astype(np.int32)
                fragments = pa.record_batch(
                    {
                        "task": tasks,
                        "at": slots * length + positions,
                        "ids": to_binary_array(ids, splits),
                    }
                )
                yield fragments.filter(np.isin(shards, target_shards))

    def _save(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_shard_chunks() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                shards = batch["at"].to_numpy() // (
                    self.layout.sequence_length * self.layout.shard_sequences
                )
                for start, stop in pairwise([*find_run_starts(shards), len(shards)]):
                    yield int(shards[start]), flatten_binary(batch["ids"][start:stop])[
                        0
                    ]

        for shard, shard_chunks in groupby(
            iter_shard_chunks(), key=lambda chunk: chunk[0]
        ):
            with new_file(
                *FileSystems().split(f"{self.folder}/{_shard_file_name(shard)}")
            ) as target:
                for _, data in shard_chunks:
                    target.write(data)
            yield pa.record_batch({"shard": [shard]})

    def _load(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = self.layout
        length = self.layout.sequence_length
        for first_slot in (
            slot for batch in batches for slot in batch["id"].to_pylist()
        ):
            ids = np.concatenate(
                list(self.batches(first_slot, first_slot + _SLOT_BATCH_SIZE))
            )
            slots = first_slot + np.arange(len(ids))
            sequence_ids = layout.order.backward(slots)
            yield pa.record_batch(
                {
                    "slot": slots,
                    "shard": slots // layout.shard_sequences,
                    "byte_offset": slots % layout.shard_sequences * layout.stride,
                    "sequence_id": sequence_ids,
                    "n_tokens": np.minimum(
                        length, layout.n_tokens - sequence_ids * length
                    ),
                    "token_ids": to_binary_array(
                        ids.ravel(), np.arange(len(ids) + 1) * length
                    ),
                }
            )


def _build_token_stream(
    docs: DataFrame,
    codec: BytePairCodec,
    separator_id: int,
    token_bytes: int,
    workspace: Workspace,
) -> tuple[DataFrame, int, int]:
    """Return the stream chunks (``start`` and packed ``ids``), the token count and a checksum of the documents."""

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], CHUNK_BYTES)
        ):
            tokens = codec.tokens_of(rows["text"])
            ids = np.where(tokens == END_TOKEN, separator_id, tokens).astype(
                f"<u{token_bytes}"
            )
            hashes = hash_values(
                np.split(ids, np.flatnonzero(tokens == END_TOKEN)[:-1] + 1)
            )
            checksum = (
                int(mix64(hashes ^ mix64(rows["id"].to_numpy())).sum())
                % _CHECKSUM_MODULUS
            )
            metadata = {
                "part": [partition_id],
                "start": [start],
                "size": [len(ids)],
                "checksum": [checksum],
            }
            yield pa.record_batch(
                metadata | {"ids": to_binary_array(ids, [0, len(ids)])}
            )
            start += len(ids)

    texts = docs.select(*document_key(), text_bytes().alias("text"))
    # Rows with the same id and version are identical, so salting by source partition cannot change the stream.
    partitioned = texts.withColumn("source", F.spark_partition_id()).repartitionByRange(
        "id", "version", "source"
    )
    ordered = partitioned.sortWithinPartitions("id", "version").select("id", "text")
    schema = "part BIGINT, start BIGINT, size BIGINT, checksum BIGINT, ids BINARY"
    stream = workspace.materialize(ordered.mapInArrow(tokenise, schema))

    partition_stats = (
        stream.groupBy("part")
        .agg(F.sum("size"), F.sum(F.col("checksum").cast("decimal(20)")))
        .collect()
    )
    sizes = {partition_id: size for partition_id, size, _ in partition_stats}
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    start = F.get(
        array_literal(offsets, LongType()), F.col("part").cast("int")
    ) + F.col("start")
    checksum = (
        sum(int(checksum) for *_, checksum in partition_stats) % _CHECKSUM_MODULUS
    )
    return stream.select(start.alias("start"), "ids"), offsets[-1], checksum


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"
