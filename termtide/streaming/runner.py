"""Run any job as a Structured Streaming query, with one ``Job.deliver`` call per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from termtide import schemas
from termtide.jobs.base import Job
from termtide.sources.folders import Folder
from termtide.sources.kafka import producer, to_kafka
from termtide.sources.origins import prepend_origin
from termtide.sources.tables import LogTable, batch_number_from_path

_FILES = "path STRING NOT NULL, modificationTime TIMESTAMP NOT NULL, length BIGINT NOT NULL, content BINARY"
_ALL_FILES = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession, inputs: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet files from all input directories as one stream with ``origin`` and ``turn`` columns.

    Each micro-batch reads all new files, so it never splits an upstream batch. Files are read regardless of age.
    """
    reader = spark.readStream.schema(_with_origin(schema)).options(**_ALL_FILES)
    return reduce(
        DataFrame.unionByName,
        (_with_source_metadata(reader.parquet(path), path) for path in inputs),
    )


def read_table_stream(table: LogTable) -> DataFrame:
    """Read an upstream job's output as a stream, which may start before that job has written anything."""
    Folder(table.spark, table.path).create()
    return read_stream(table.spark, [table.path], table.schema)


def start_writer(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a writer with a trigger interval such as ``"30 seconds"``, or with ``availableNow`` if none is given."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_query(
    stream: DataFrame,
    sink: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to a sink, at the given trigger interval or until caught up.

    On restart, Spark replays the uncommitted micro-batch with the same rows and batch ID. The ID passed to the
    sink is prefixed with the query ID, so it never collides with IDs from batch runs or from streams that use
    a different checkpoint.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, f"{query_id.result()}-{batch_id}")

    query = start_writer(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )
    query_id.set_result(query.id)
    return query


def start(job: Job, stream: DataFrame, every: str | None = None) -> StreamingQuery:
    """Run a job on a stream, checkpointing in the job's state directory. Keyed outputs are not published."""
    return start_query(stream, job.deliver, _checkpoint(job, "checkpoint"), every)


def start_rate_limited_query(
    job: Job,
    inputs: Sequence[str],
    schema: StructType | str,
    max_deliveries: int,
    every: str | None = None,
) -> StreamingQuery:
    """Run a job on upstream job outputs, reading at most ``max_deliveries`` batches from each per micro-batch.

    Files within a batch are unordered, so limiting by file count would change the arrival order. The stream
    therefore tracks only the first file of each batch and uses it as a marker to read the whole batch.
    """
    spark = job.spark
    for path in inputs:
        if any(
            not name.startswith(("delivery=", "_", "."))
            for name in Folder(spark, path).names()
        ):
            raise ValueError(
                f"{path} is no job's output, so it has no deliveries to count"
            )
    options = _ALL_FILES | {
        "pathGlobFilter": "part-00000-*c000*",
        "maxFilesPerTrigger": max_deliveries,
    }
    reader = spark.readStream.format("binaryFile").schema(_FILES).options(**options)
    marker_files = reduce(
        DataFrame.union,
        (reader.load(path).select(F.lit(path), "path") for path in inputs),
    )

    def process_batch(files_df: DataFrame, batch_id: str) -> None:
        read_parquet = spark.read.schema(_with_origin(schema)).parquet
        dfs = [
            _with_source_metadata(read_parquet(file.rpartition("/")[0]), path)
            for path, file in files_df.collect()
        ]
        if dfs:
            job.deliver(reduce(DataFrame.unionByName, dfs), batch_id)

    return start_query(
        marker_files, process_batch, _checkpoint(job, "bounded-checkpoint"), every
    )


def forward(
    table: LogTable, brokers: str, topic: str, every: str | None = None
) -> StreamingQuery:
    """Stream a job's output to a Kafka topic with at-least-once delivery, checkpointing next to the table."""
    Folder(table.spark, table.path).create()
    stream = (
        table.spark.readStream.schema(table.schema)
        .options(**_ALL_FILES)
        .parquet(table.path)
    )
    return start_writer(
        producer(to_kafka(stream, table.schema), brokers, topic),
        f"{table.path}-sent/{topic}",
        every,
    )


def drain(job: Job, stream: DataFrame, publish: bool = True) -> None:
    """Process all data that has arrived since the job last ran, then stop and optionally publish the results."""
    start(job, stream).awaitTermination()
    if publish:
        job.publish()


def _checkpoint(job: Job, name: str) -> str:
    """Return the checkpoint path. Switching stream type reprocesses all input, so it requires a deduplicating job."""
    existing = {
        entry
        for entry in Folder(job.spark, job.state_path("")).names()
        if entry.endswith("checkpoint")
    }
    if existing - {name} and not job.drops_copies:
        raise ValueError(
            f"{job.output} cannot switch between bounded and unbounded batches"
        )
    return job.state_path(name)


def _with_origin(schema: StructType | str) -> StructType:
    fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    return StructType(
        [
            *(field for field in fields if field.name != "origin"),
            *StructType.fromDDL(schemas.ORIGIN),
        ]
    )


def _with_source_metadata(messages: DataFrame, path: str) -> DataFrame:
    with_batch_number = messages.withColumn(
        "turn", batch_number_from_path(F.col("_metadata.file_path"))
    )
    return prepend_origin(with_batch_number, Folder(messages.sparkSession, path).uri)
