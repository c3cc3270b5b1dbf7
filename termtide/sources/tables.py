"""Output tables, stored as plain folders that any Parquet reader can read.

A log table has one ``delivery=<number>-<name>`` partition per batch. Each batch is written to a hidden staging
folder and committed atomically by renaming it. Writing the same batch name again is a no-op, which makes
replays idempotent. Committed files are never overwritten or deleted. A table supports one writer at a time
and, like a streaming checkpoint, requires a file system with atomic folder renames.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termtide.operators.joins import filter_by_keys
from termtide.sources.folders import Folder, OwnFolder

_NAME_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_PARTITION_PATTERN = re.compile(rf"delivery=(\d+)-({_NAME_PATTERN.pattern})", re.ASCII)
_VERSION_PREFIX = "_edition-"
_BUCKET = "bucket"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_number_from_path(file_path: Column) -> Column:
    """Extract the batch number from the path of a log table file, or return 0 for any other file."""
    # This runs for every row, so apply the regex only to the start of the folder name.
    folder_prefix = F.substring(F.substring_index(file_path, "/", -2), 1, 32)
    digits = F.concat(
        F.lit("0"), F.regexp_extract(folder_prefix, r"^delivery=(\d+)-[^/]", 1)
    )
    return F.coalesce(digits.try_cast("long"), F.lit(0))


class _Partition(NamedTuple):
    number: int
    delivery: str
    folder: str


class LogTable:
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._file_format = file_format
        self._folder = Folder(spark, path)
        self._as_written: tuple[int | None, list[_Partition]] = (None, [])

    def deliveries(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [partition.delivery for partition in self._partitions()]

    def write(self, df: DataFrame | None, batch_name: str) -> None:
        """Publish rows under a delivery name, unless that was done before. ``None`` stands for no rows."""
        if not _NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"a delivery name holds only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        existing = self._partitions()
        if any(partition.delivery == batch_name for partition in existing):
            return
        batch_number = existing[-1].number + 1 if existing else 1
        df = self._to_store(df, batch_number, existing)
        new_partition = _Partition(
            batch_number,
            batch_name,
            f"{self.path}/delivery={batch_number:010d}-{batch_name}",
        )
        staging = OwnFolder(self.spark, self.path, "_staged")
        try:
            if df is not None:
                self._writer(df).format(self._file_format).mode("append").save(
                    staging.uri
                )
            staging.move_to(new_partition.folder)
        except Exception:
            staging.remove()
            raise
        self._as_written = (self._folder.modified_at(), [*existing, new_partition])

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state before the named batch."""
        return self._load(self.folders(before))

    def read_delivery(self, batch_name: str) -> DataFrame:
        """The rows stored under one delivery name, if any."""
        return self._load(
            [
                partition.folder
                for partition in self._partitions()
                if partition.delivery == batch_name
            ]
        )

    def folders(self, before: str | None = None) -> list[str]:
        """Return the partition folders that ``read`` scans."""
        partitions = list(
            takewhile(
                lambda partition: partition.delivery != before, self._partitions()
            )
        )
        return [partition.folder for partition in self._needed(partitions)]

    def superseded_folders(self) -> list[str]:
        """Return the folders that are safe to archive because neither reads nor a last-batch replay need them."""
        partitions = self._partitions()
        in_use = {*self._needed(partitions), *self._needed(partitions[:-1])}
        return [partition.folder for partition in partitions if partition not in in_use]

    def _needed(self, partitions: list[_Partition]) -> list[_Partition]:
        return partitions

    def _to_store(
        self, df: DataFrame | None, batch_number: int, existing: list[_Partition]
    ) -> DataFrame | None:
        return None if df is None else _cast_to_schema(df, self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _partitions(self) -> list[_Partition]:
        """List the partitions, reusing the list cached by the last write unless the folder has changed since."""
        cached_mtime, cached_partitions = self._as_written
        if cached_mtime and cached_mtime == self._folder.modified_at():
            return cached_partitions
        matches = filter(None, map(_PARTITION_PATTERN.fullmatch, self._folder.names()))
        return [
            _Partition(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*columns).filter(F.lit(False))
        return (
            self.spark.read.schema(self.schema).format(self._file_format).load(folders)
        )


class SnapshotTable(LogTable):
    """A table where each batch is a full snapshot that supersedes the previous one."""

    def _needed(self, partitions: list[_Partition]) -> list[_Partition]:
        return partitions[-1:]


class MergedTable(LogTable):
    """A merge-on-read table with one row per key, updated by batches that contain one row per changed key.

    ``merge`` reduces rows from multiple batches to one per key, and can be omitted if keys never repeat.
    It must be commutative and associative, like a sum or a maximum.

    Every ``fold``-th batch is compacted with the batches since the previous compaction, every ``fold``-th
    compacted batch is compacted in the same way, and so on. Both the number of folders to read and the number
    of times a row is rewritten therefore grow logarithmically with the number of batches.

    If a lookup ``key`` is given, rows are clustered by its hash. Parquet can then skip row groups that
    contain none of the requested keys, so a small batch reads only a small part of a large table.
    """

    fold = 16
    buckets = 1 << 16
    row_group_bytes = 1 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._key = key

    def read(
        self, before: str | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the merged table. If ``keys`` is given, filter to those keys before merging."""
        folders = self.folders(before)
        df = (
            filter_by_keys(self._near(keys, folders), keys)
            if folders and keys is not None
            else self._load(folders)
        )
        return self._merge(df) if len(folders) > 1 else df

    def _near(self, keys: DataFrame, folders: list[str]) -> DataFrame:
        """Read the buckets that ``keys`` hash to. A table with few row groups is scanned in full, which is faster."""
        if (
            not self._key
            or sum(Folder(self.spark, folder).size() for folder in folders)
            < 16 * self.row_group_bytes
        ):
            return self._load(folders)
        (bucket_ids,) = keys.agg(F.collect_set(self._bucket())).first()
        df = self.spark.read.schema(f"{self.schema.toDDL()}, {_BUCKET} BIGINT").parquet(
            *folders
        )
        return df.filter(
            f"{_BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        ).drop(_BUCKET)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self._key), F.lit(self.buckets))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._key:
            return df.write
        bucketed_df = (
            df.withColumn(_BUCKET, self._bucket())
            .repartition(_BUCKET)
            .sortWithinPartitions(_BUCKET)
        )
        return bucketed_df.write.option("parquet.block.size", self.row_group_bytes)

    def _needed(self, partitions: list[_Partition]) -> list[_Partition]:
        partitions_by_number = {partition.number: partition for partition in partitions}
        active_partitions = []
        batch_number = max(partitions_by_number, default=0)
        while batch_number:
            if batch_number not in partitions_by_number:
                raise FileNotFoundError(
                    f"{self.path} lacks its delivery number {batch_number}"
                )
            active_partitions.append(partitions_by_number[batch_number])
            batch_number -= self._span(batch_number)
        return active_partitions

    def _to_store(
        self, df: DataFrame | None, batch_number: int, existing: list[_Partition]
    ) -> DataFrame | None:
        df = super()._to_store(df, batch_number, existing)
        span_start = batch_number - self._span(batch_number) + 1
        to_compact = [
            partition.folder
            for partition in self._needed(existing)
            if partition.number >= span_start
        ]
        if not to_compact:
            return df
        return self._merge(
            self._load(to_compact)
            if df is None
            else self._load(to_compact).unionByName(df)
        )

    def _span(self, batch_number: int) -> int:
        """Return how many batches the partition with this batch number covers."""
        span = 1
        while batch_number % (span * self.fold) == 0:
            span *= self.fold
        return span


class ErrorTable(LogTable):
    """A dead-letter table. A retry batch supersedes all earlier batches and holds the messages that still fail."""

    retry_prefix = "retry-"

    def set_aside_superseded(self) -> None:
        """Archive the batches before the last retry to ``<path>-earlier`` so external readers do not see them."""
        partitions = self._partitions()
        for partition in partitions[: len(partitions) - len(self._needed(partitions))]:
            _archive_folder(
                self.spark,
                partition.folder,
                self.path,
                partition.folder.rpartition("/")[2],
            )

    def _needed(self, partitions: list[_Partition]) -> list[_Partition]:
        retries = (
            i
            for i, partition in enumerate(partitions)
            if partition.delivery.startswith(self.retry_prefix)
        )
        return partitions[max(retries, default=0) :]


class PublishedTable:
    """A plain folder that contains only the current version of a table.

    A new version is written in full to a sibling staging folder and then swapped in, while the old one is archived
    to ``<path>-earlier``. The path is left missing only if the process is killed between those two renames. In that
    case ``read`` falls back to the old version, and publishing again repairs the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._file_format = file_format
        self._earlier = Folder(spark, f"{self.path}-earlier")

    def publish(self, df: DataFrame, edition: str) -> None:
        """Replace the table unless it is already at version ``edition``. Fail if the folder holds unrelated data."""
        folder = Folder(self.spark, self.path)
        version_marker = f"{_VERSION_PREFIX}{edition}"
        names = folder.names()
        if version_marker in names:
            return
        if names and not any(name.startswith(_VERSION_PREFIX) for name in names):
            raise FileExistsError(
                f"{self.path} holds something other than a published table"
            )
        staging = OwnFolder(self.spark, folder.uri.rpartition("/")[0], "_staged")
        archived = None
        try:
            _cast_to_schema(df, self.schema).write.format(self._file_format).mode(
                "append"
            ).save(staging.uri)
            Folder(self.spark, f"{staging.uri}/{version_marker}").create()
            if folder.exists():
                archive_number = (
                    max(map(int, filter(str.isdigit, self._earlier.names())), default=0)
                    + 1
                )
                archived = _archive_folder(
                    self.spark, self.path, self.path, f"{archive_number:010d}"
                )
            staging.move_to(self.path)
        except Exception:
            staging.remove()
            if archived:
                archived.move_to(self.path)
            raise

    def read(self) -> DataFrame:
        """Read the current version. Consume the result before the next version is published."""
        archived_versions = (
            [] if Folder(self.spark, self.path).exists() else self._earlier.names()
        )
        path = (
            f"{self._earlier.uri}/{archived_versions[-1]}"
            if archived_versions
            else self.path
        )
        return self.spark.read.schema(self.schema).format(self._file_format).load(path)


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def _archive_folder(
    spark: SparkSession, folder: str, table_path: str, name: str
) -> Folder:
    Folder(spark, f"{table_path}-earlier").create()
    Folder(spark, folder).move_to(f"{table_path}-earlier/{name}")
    return Folder(spark, f"{table_path}-earlier/{name}")
