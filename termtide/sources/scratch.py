"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from termtide.session import is_local
from termtide.sources.folders import OwnFolder
from termtide.sources.tables import write_table

SHARED_FOLDER = "spark.checkpoint.dir"


class ScratchFolder:
    """A private temporary folder under ``spark.checkpoint.dir``.

    When used as a context manager, it is deleted on exit. Otherwise it is deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnFolder(spark, _get_checkpoint_dir(spark), "termtide")
        self._folder.remove_at_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and every table in it."""
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the folder."""
        return f"{self._folder.uri}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet to truncate its lineage. Unlike a checkpoint, this allows column pruning."""
        return write_table(df, self.path(f"table-{next(self._numbers)}"))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary table that is kept until the application ends."""
    return ScratchFolder(df.sparkSession).materialize(df)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termtide-"))
    return sc.getCheckpointDir()
