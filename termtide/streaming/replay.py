"""Replay stored logs as streams to rebuild a streaming job's tables from history."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.jobs.base import Job
from termtide.sources.folders import Folder
from termtide.sources.scratch import ScratchFolder
from termtide.streaming.runner import drain, read_stream


class LogReplayer:
    """Splits each log into ``stretches`` segments by ``seq`` range and emits one segment per log at a time."""

    def __init__(self, spark: SparkSession, stretches: int = 3):
        self._spark = spark
        self._stretches = stretches
        self._scratch = ScratchFolder(spark)
        self._logs: list[str] = []

    def stream(self, log_df: DataFrame) -> DataFrame:
        """Stage a log for replay and return the stream that will emit its rows, preserving message identity."""
        path = self._scratch.path(f"log-{len(self._logs)}")
        self._logs.append(path)
        probabilities = [index / self._stretches for index in range(1, self._stretches)]
        boundaries = log_df.approxQuantile("seq", probabilities, relativeError=0.01)
        segment_index = sum(
            ((F.col("seq") > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        log_df.withColumn("stretch", segment_index).write.partitionBy(
            "stretch"
        ).parquet(f"{path}/waiting")
        Folder(self._spark, f"{path}/released").create()
        return read_stream(self._spark, [f"{path}/released"], log_df.schema).select(
            *log_df.columns
        )

    def releases(self) -> Iterator[int]:
        """Move each log's next segment into its source directory, all files at once, and yield the segment index."""
        for index in range(self._stretches):
            for path in self._logs:
                if f"stretch={index}" in Folder(self._spark, f"{path}/waiting").names():
                    Folder(self._spark, f"{path}/waiting/stretch={index}").move_to(
                        f"{path}/released/{index}"
                    )
            yield index


def replay(log_df: DataFrame, job: Job, stretches: int = 3) -> None:
    """Stream a log through a job in ``seq`` order, stopping and resuming the query after each segment."""
    replayer = LogReplayer(job.spark, stretches)
    stream = replayer.stream(log_df)
    for _ in replayer.releases():
        drain(job, stream, publish=False)
    job.publish()
