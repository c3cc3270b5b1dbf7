"""Object stores backed by file trees, buckets, or tables that pack many small objects together."""

from __future__ import annotations

import operator
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.uris import SCHEME
from termtide.operators.joins import join_skewed, filter_by_keys
from termtide.session import get_parallelism
from termtide.sources import file_tasks
from termtide.sources.file_tasks import (
    LISTING,
    LOCATION,
    MISSING,
    UNREADABLE,
    S3Options,
)
from termtide.sources.folders import Folder
from termtide.sources.scratch import ScratchFolder

cloudpickle.register_pickle_by_value(file_tasks)

NO_URI = "no_uri"
MALFORMED = "malformed"
_CHECKED_URI = "_checked_uri"

# Matches the scheme and authority that precede the object key in supported URIs.
ROOT_PATTERN = r"(?:s3a?|gs|hdfs|abfss?)://[^/]+|file:(?://)?(?=/)"
# Guards against path traversal: a file system would resolve "//", "/./" and "/../" to a different file.
_UNSAFE_SEGMENT_PATTERN = r"(?:\A|/)\.{0,2}/"


def absolute(folder: str) -> str:
    """Return a folder's full URI without a trailing slash. Bare paths resolve against Spark's default file system.

    File systems that tasks cannot access are rejected, so nothing is accidentally written to an executor's local disk.
    """
    uri = folder
    if not re.match(rf"{ROOT_PATTERN}|(?!hdfs:)[A-Za-z][\w+.-]*:", folder):
        uri = Folder(SparkSession.active(), folder).uri
    if not re.match(ROOT_PATTERN, uri):
        raise ValueError(f"tasks cannot reach the file system of {uri}")
    return uri.rstrip("/")


class ObjectStore(ABC):
    """Base class for stores of objects addressed by URI."""

    @abstractmethod
    def list(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Return ``uri``, ``size_bytes`` and ``modified_at`` for each object whose URI starts with the prefix."""

    def fetch(self, df: DataFrame, uri_col: str) -> DataFrame:
        """Fetch the object in ``uri_col`` for each message, adding its ``content`` or a failure ``reason``."""
        is_valid = F.col(uri_col).rlike(rf"(?s)\A(?:{ROOT_PATTERN})/.")
        reason = (
            F.when(F.col(uri_col).isNull(), NO_URI)
            .when(~is_valid, MALFORMED)
            .otherwise(F.col("reason"))
        )
        fetched_df = self._fetch(
            df.withColumn(_CHECKED_URI, F.when(is_valid, F.col(uri_col))), _CHECKED_URI
        )
        return fetched_df.drop(_CHECKED_URI).withColumn("reason", reason)

    @abstractmethod
    def _fetch(self, df: DataFrame, uri_col: str) -> DataFrame:
        """Implement ``fetch`` after URI validation, reporting only missing and unreadable objects."""


class TableStore(ObjectStore):
    """An object store backed by a table with ``uri`` and ``content``. Fetching is a join, with no Python workers.

    Listing also reads ``size_bytes`` and ``modified_at`` but not ``content``, so a bucket inventory
    report is sufficient for listing.
    """

    def __init__(self, objects_df: DataFrame):
        self._objects = objects_df

    def list(self, spark: SparkSession, prefix: str) -> DataFrame:
        return self._objects.filter(F.col("uri").startswith(prefix)).select(
            "uri", "size_bytes", "modified_at"
        )

    def _fetch(self, df: DataFrame, uri_col: str) -> DataFrame:
        objects_df = self._objects.select(
            F.col("uri").alias(uri_col), "content", F.lit(UNREADABLE).alias("reason")
        )
        requested_df = filter_by_keys(objects_df, df.select(uri_col).distinct())
        fetched_df = join_skewed(
            df, requested_df, [uri_col], spread_by=["seq"], how="left", small=False
        )
        return fetched_df.withColumn(
            "reason",
            F.when(F.col("content").isNull(), F.coalesce("reason", F.lit(MISSING))),
        )


class FileStore(ObjectStore):
    """An object store with one file per object, on a shared file system or in a bucket. File I/O runs on executors.

    Without a ``root``, a URI is the file's location. Any message producer can supply a URI, so ``file:`` URIs
    are only allowed under the ``mounted`` folders. With a root, ``s3://<bucket>/<key>`` maps to
    ``<root>/<bucket>/<key>``, and no other store can be addressed.
    """

    # Maximum number of mounted files that one task stats before the rest are redistributed across all tasks.
    files_per_task = 20_000

    def __init__(
        self,
        root: str | None = None,
        mounted: Sequence[str] = (),
        s3: S3Options | None = None,
    ):
        self._root = None if root is None else f"{absolute(root)}/"
        local_paths = (
            uri.removeprefix("file:")
            for uri in map(absolute, mounted)
            if uri.startswith("file:")
        )
        self._mounted = [f"{path}/".lstrip("/") for path in local_paths]
        self._s3 = s3

    def list(self, spark: SparkSession, prefix: str) -> DataFrame:
        """List the objects under a prefix by walking the tree in multiple passes.

        Each task lists a bounded number of folders and returns the rest, which the next pass redistributes
        across all tasks. This prevents skew from large subtrees and large flat folders.
        """
        scratch = ScratchFolder(spark)
        listing_dfs = []
        max_folders = 8
        seed_cols = self._locate_prefix(F.lit(prefix)).alias(LOCATION), F.lit(
            True
        ).alias("is_prefix")
        pending_df = spark.range(1, numPartitions=1).select(*seed_cols).dropna()
        num_pending = 1
        while num_pending:
            walk = partial(
                file_tasks.list_prefixes,
                folders=max_folders,
                files=self.files_per_task,
                s3=self._s3,
            )
            entries_df = pending_df.repartition(
                min(num_pending, get_parallelism(spark))
            ).mapInArrow(walk, LISTING)
            listing_dfs.append(scratch.materialize(entries_df))
            pending_df = (
                listing_dfs[-1]
                .filter(F.col("size_bytes").isNull())
                .select(LOCATION, "is_prefix")
            )
            num_pending = pending_df.count()
            max_folders = 1024
        files_df = reduce(DataFrame.union, listing_dfs)
        uri = self._identify(F.col(LOCATION)).alias("uri")
        return files_df.select(uri, "size_bytes", "modified_at").dropna(
            subset=["uri", "size_bytes"]
        )

    def put(self, df: DataFrame) -> int:
        """Write each ``content`` to its ``uri``, skipping existing objects, and return the number written."""
        uri_error = F.raise_error(F.format_string("%s lies outside the store", "uri"))
        return self._write(
            df.select(
                F.coalesce(self._locate(F.col("uri")), uri_error).alias(LOCATION),
                "content",
            )
        )

    def _fetch(self, df: DataFrame, uri_col: str) -> DataFrame:
        # Repartition round-robin rather than by URI, so a frequently referenced object does not cause skew.
        located_df = df.repartition(get_parallelism(df.sparkSession)).withColumn(
            LOCATION, self._locate(F.col(uri_col))
        )
        result_cols = {
            "content": F.lit(None).cast("binary"),
            "reason": F.lit(None).cast("string"),
        }
        schema = located_df.withColumns(result_cols).schema
        read_files = partial(file_tasks.read_files, s3=self._s3)
        return (
            located_df.sortWithinPartitions(LOCATION)
            .mapInArrow(read_files, schema)
            .drop(LOCATION)
        )

    def _write(self, located_df: DataFrame) -> int:
        counts_df = located_df.mapInArrow(
            partial(file_tasks.write_files, s3=self._s3), "written BIGINT"
        )
        return counts_df.agg(F.sum("written")).first()[0] or 0

    def _locate_prefix(self, uri: Column) -> Column:
        if self._root is None:
            return uri
        relative_path = F.substr(uri, F.lit(len(SCHEME) + 1))
        is_under_root = uri.startswith(SCHEME) & ~relative_path.rlike(
            _UNSAFE_SEGMENT_PATTERN
        )
        return F.when(is_under_root, F.concat(F.lit(self._root), relative_path))

    def _locate(self, uri: Column) -> Column:
        path = F.regexp_replace(uri, r"\Afile:/+", "")
        is_mounted = reduce(
            operator.or_,
            (path.startswith(folder) for folder in self._mounted),
            F.lit(False),
        )
        local_uri = F.when(is_mounted & ~path.rlike(_UNSAFE_SEGMENT_PATTERN), uri)
        return F.when(uri.startswith("file:"), local_uri).otherwise(
            self._locate_prefix(uri)
        )

    def _identify(self, location: Column) -> Column:
        if self._root is None:
            return location
        return F.concat(F.lit(SCHEME), F.substr(location, F.lit(len(self._root) + 1)))


class MirrorStore(FileStore):
    """Mirrors whole buckets in a file tree, using escaped file names.

    Buckets allow keys that file systems do not: ``a`` alongside ``a/b``, ``a/``, ``a//b``, ``..`` and very long
    names. Each URI is therefore percent-encoded, split into folders after each slash and every 200 characters,
    and terminated with ``~``. The encoding preserves prefixes, so listings can still prune by prefix.
    """

    _END = "~"

    def __init__(self, root: str):
        super().__init__(root)

    def put(self, df: DataFrame) -> int:
        """Copy objects into the mirror. Null content is stored as a folder, so the object is listed but unreadable."""
        placeholder = F.when(F.col("content").isNull(), f"/{self._END}").otherwise("")
        location = F.concat(self._locate(F.col("uri")), placeholder).alias(LOCATION)
        located_df = df.select(
            location, F.coalesce("content", F.lit(b"")).alias("content")
        )
        return self._write(located_df)

    def _locate_prefix(self, uri: Column) -> Column:
        return F.concat(
            F.lit(self._root),
            F.regexp_replace(F.url_encode(uri), r"\G(?:.{0,197}?%2F|.{200})", "$0/"),
        )

    def _locate(self, uri: Column) -> Column:
        return F.concat(self._locate_prefix(uri), F.lit(self._END))

    def _identify(self, location: Column) -> Column:
        encoded_uri = F.translate(
            F.substr(location, F.lit(len(self._root) + 1)), f"/{self._END}", ""
        )
        return F.when(location.endswith(self._END), F.try_url_decode(encoded_uri))
