"""Spark session setup and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# 1.75 MiB, so a batch usually stays below 2 MiB even with the row that crosses the limit.
_SMALL_BATCH_BYTES = 7 << 18


def build_session(
    app_name: str = "termtide", master: str | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing and the shared directory come from the cluster config."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(_SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use when the library repartitions data explicitly.

    This is ``spark.sql.shuffle.partitions``, with the core count as a lower bound. A local session
    that does not set the option gets one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        return num_cores
    return max(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input that has fewer files than cores. Other inputs are not shuffled."""
    spark = df.sparkSession
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(get_parallelism(spark))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about 2 MB, unless a limit is already configured.

    Each task holds several off-heap copies of a batch, in the JVM and in its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _SMALL_BATCH_BYTES)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_arrow_batches`` to the actions that run within a ``with`` block."""
    was_limited = spark.conf.get(_BATCH_BYTES, None) is not None
    limit_arrow_batches(spark)
    try:
        yield
    finally:
        if not was_limited:
            spark.conf.unset(_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all to finish and raise the first failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [pool.submit(wrap_target(action)) for action in actions]:
            future.result()
