"""Command-line interface with subcommands for jobs, job chains and built-in queries."""

from __future__ import annotations

import argparse
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from termtide import schemas
from termtide.jobs.base import Job, IncompleteBatchError
from termtide.jobs.chains import index_bucket, score_bucket
from termtide.jobs.discover import discover
from termtide.jobs.index import IndexJob, export_index
from termtide.jobs.load import LoadJob
from termtide.jobs.measure import MeasureJob
from termtide.jobs.messages import MessageFormat
from termtide.jobs.score import ScoreJob, TermFrequencyJob, TermScoreJob
from termtide.plans import all_queries
from termtide.plans.inputs import OUTPUT_DIR
from termtide.session import build_session
from termtide.sources.file_tasks import S3Options
from termtide.sources.folders import Folder
from termtide.sources.kafka import from_kafka, subscribe
from termtide.sources.objects import FileStore, ObjectStore, TableStore
from termtide.sources.payloads import DEFAULT_MAX_BYTES, PayloadStore
from termtide.sources.tables import LogTable
from termtide.streaming.runner import (
    forward,
    read_stream,
    start,
    start_rate_limited_query,
)
from termtide.streaming.system import StreamingPipeline


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        if bool(options.brokers) != bool(options.input_topics or options.output_topic):
            raise ValueError(
                "--brokers goes together with --input-topics or --output-topic"
            )
        options.run(
            build_session(f"termtide {options.command}", options.master), options
        )
    except (
        ValueError,
        OSError,
        IncompleteBatchError,
        AnalysisException,
        StreamingQueryException,
    ) as exc:
        print(f"termtide {options.command}: {exc}", file=sys.stderr)
        return 1
    return 0


def _discover(spark: SparkSession, options: Namespace) -> None:
    """Add the objects under a path to a manifest."""
    manifest = discover(
        spark,
        _objects(spark, options),
        options.path,
        options.output,
        options.filter,
        options.resend,
    )
    _await_queries(spark, [], {"": manifest}, options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Replace announced URIs by the texts of their objects."""
    payload_store = _payloads(spark, options) if options.offload else None
    job = LoadJob(
        spark,
        options.output,
        _objects(spark, options),
        options.as_document,
        payload_store,
        options.strict,
    )
    _run_streaming_job(job, schemas.URIS, options)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score arriving texts with online TF-IDF."""
    fmt = _form(spark, options)
    _run_streaming_job(
        ScoreJob(spark, options.output, fmt, options.strict), fmt.schema, options
    )


def _count_terms(spark: SparkSession, options: Namespace) -> None:
    """The first stage of scoring alone: count arrivals and write their term frequencies."""
    fmt = _form(spark, options)
    _run_streaming_job(
        TermFrequencyJob(spark, options.output, fmt, options.strict),
        fmt.schema,
        options,
    )


def _score_terms(spark: SparkSession, options: Namespace) -> None:
    """The second stage of scoring alone: score term frequencies."""
    _run_streaming_job(
        TermScoreJob(spark, options.output), schemas.TERM_FREQUENCIES, options
    )


def _measure(spark: SparkSession, options: Namespace) -> None:
    """Report the length of each text."""
    fmt = _form(spark, options)
    _run_streaming_job(
        MeasureJob(spark, options.output, fmt, options.strict), fmt.schema, options
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Keep the latest document of every key."""
    fmt = _form(spark, options)
    _run_streaming_job(
        IndexJob(spark, options.output, fmt, options.strict), fmt.schema, options
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write an index as JSON lines and print the folder that holds them."""
    documents = IndexJob(spark, options.index).documents
    if not documents.deliveries():
        raise ValueError(f"there is no index at {options.index}")
    print(export_index(documents.read(), options.output).path)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write the index or the most important terms of a running job as a plain table with one row per key."""
    job = {"index": IndexJob, "score": ScoreJob}[options.job](spark, options.output)
    if not job.logs()[""].deliveries():
        raise ValueError(f"no {options.job} job has written to {options.output}")
    job.publish()


def _score_bucket(spark: SparkSession, options: Namespace) -> None:
    """Discover, load and score the objects under a path."""
    object_store = _objects(spark, options)
    payload_store = _payloads(spark, options)
    scorer = score_bucket(
        spark, object_store, options.path, options.output, payload_store, options.filter
    )
    _await_queries(spark, [], scorer.logs(), options)


def _index_bucket(spark: SparkSession, options: Namespace) -> None:
    """Discover, load, index and measure the objects under a path."""
    object_store = _objects(spark, options)
    payload_store = _payloads(spark, options)
    index, measure = index_bucket(
        spark, object_store, options.path, options.output, payload_store, options.filter
    )
    _await_queries(spark, [], index.logs() | {"-lengths": measure.lengths}, options)


def _system(spark: SparkSession, options: Namespace) -> None:
    """Load announced objects once, and score, measure and index them."""
    pipeline = StreamingPipeline(
        spark, options.output, _objects(spark, options), _payloads(spark, options)
    )
    uri_stream = _read_messages(spark, schemas.URIS, options)
    if not options.every:
        pipeline.drain(uri_stream)
    queries = pipeline.start(uri_stream, options.every) if options.every else []
    _await_queries(
        spark,
        queries,
        pipeline.score.logs() | {"-lengths": pipeline.measure.lengths},
        options,
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    if options.keep_tables:
        spark.conf.set(OUTPUT_DIR, options.keep_tables)
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)


def _run_streaming_job(job: Job, schema: str, options: Namespace) -> None:
    messages = _read_messages(job.spark, schema, options)
    if options.max_deliveries and (options.input_topics or options.topic):
        raise ValueError(
            "--max-deliveries counts the deliveries of whole input folders, not of topics"
        )
    if options.retry:
        job.retry()
    if options.max_deliveries:
        query = start_rate_limited_query(
            job, options.input, schema, options.max_deliveries, options.every
        )
    else:
        query = start(job, messages, options.every)
    _await_queries(job.spark, [query], job.logs(), options)
    job.publish()


def _await_queries(
    spark: SparkSession,
    running: list[StreamingQuery],
    logs: dict[str, LogTable],
    options: Namespace,
) -> None:
    """Wait for the queries to finish (indefinitely with ``--every``) and forward their output to ``--output-topic``."""
    for query in [] if options.every else running:
        query.awaitTermination()
    for suffix, table in logs.items() if options.output_topic else ():
        kafka_query = forward(
            table, options.brokers, options.output_topic + suffix, options.every
        )
        if not options.every:
            kafka_query.awaitTermination()
    if options.every:
        spark.streams.awaitAnyTermination()


def _read_messages(spark: SparkSession, schema: str, options: Namespace) -> DataFrame:
    if options.input_topics:
        return from_kafka(
            subscribe(spark, options.brokers, options.input_topics),
            options.input_topics,
            schema,
        )
    schema = f"{schema}, topic STRING" if options.topic else schema
    messages = read_stream(spark, options.input, schema)
    for path in options.input:
        _require_columns(spark, path, StructType.fromDDL(schema).names)
    return (
        messages.filter(F.col("topic").isin(options.topic))
        if options.topic
        else messages
    )


def _require_columns(spark: SparkSession, path: str, names: Sequence[str]) -> None:
    """Raise if the input is missing required columns, which Spark would otherwise silently read as nulls."""
    try:
        missing = set(names) - set(
            spark.read.parquet(path, recursiveFileLookup=True).columns
        )
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing:
        raise ValueError(
            f"{path} has no column {min(missing)}; check --as-document and --offload"
        )


def _objects(spark: SparkSession, options: Namespace) -> ObjectStore:
    if options.store_table:
        return TableStore(spark.read.parquet(options.store_table))
    return _files(spark, options)


def _files(spark: SparkSession, options: Namespace) -> FileStore:
    """Build a file store that allows ``--allow-files``, the listed directory and each input's payload directory."""
    allowed_dirs = [
        *options.allow_files,
        *(f"{path.rstrip('/')}-payloads" for path in options.input if path),
    ]
    if options.path and options.path.startswith("file:"):
        allowed_dirs.append(options.path.rpartition("/")[0] + "/")
    local_uris = [
        uri
        for uri in (Folder(spark, folder).uri for folder in allowed_dirs)
        if uri.startswith("file:")
    ]

    settings = (
        json.loads(Path(options.s3_credentials).read_text())
        if options.s3_credentials
        else {}
    )
    settings |= {
        "endpoint": options.s3_endpoint,
        "region": options.s3_region,
        "path_style": options.s3_path_style,
    }
    return FileStore(
        options.store_root,
        local_uris,
        S3Options(**settings) if any(settings.values()) else None,
    )


def _payloads(spark: SparkSession, options: Namespace) -> PayloadStore:
    base_path = options.payload_path or f"{options.output.rstrip('/')}-payloads"
    is_s3 = base_path.startswith(("s3://", "s3a://"))
    return PayloadStore(
        base_path, options.max_bytes, _files(spark, options) if is_s3 else None
    )


def _form(spark: SparkSession, options: Namespace) -> MessageFormat:
    return MessageFormat(
        options.as_document, _objects(spark, options) if options.offload else None
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="termtide",
        description="Discover, load, score, measure and index texts on Spark.",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.set_defaults(
        input=[],
        input_topics=None,
        output_topic=None,
        brokers=None,
        path=None,
        every=None,
        retry=None,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=handler is not _query, help="folder to write to"
        )
        subparser.set_defaults(run=handler)
        return subparser

    discover_parser = add_command("discover", _discover)
    _add_listing_args(discover_parser)
    discover_parser.add_argument(
        "--resend",
        action="store_true",
        help="also announce objects that the manifest has",
    )

    load_parser = add_command("load", _load)
    _add_input_args(load_parser)
    _add_format_args(load_parser, as_document=False, offload=False)
    _add_offload_args(load_parser)

    for name, handler, default_input, as_document, offload in (
        ("score", _score, None, False, False),
        ("count-terms", _count_terms, None, False, False),
        ("measure", _measure, "texts", False, True),
        ("index", _index, "documents", True, True),
    ):
        consumer_parser = add_command(name, handler)
        _add_input_args(consumer_parser, default_input)
        _add_format_args(consumer_parser, as_document, offload)

    _add_input_args(add_command("score-terms", _score_terms))
    add_command("publish", _publish).add_argument(
        "job", choices=["index", "score"], help="the job that writes to --output"
    )
    add_command("export", _export).add_argument(
        "--index", required=True, help="output folder of the index job"
    )

    for chain_parser in (
        add_command("score-bucket", _score_bucket),
        add_command("index-bucket", _index_bucket),
    ):
        _add_listing_args(chain_parser)
        _add_offload_args(chain_parser)

    system_parser = add_command("system", _system)
    _add_input_args(system_parser, bounded=False)
    _add_offload_args(system_parser)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with the dataset's tables"
    )
    query_parser.add_argument(
        "--keep-tables",
        metavar="FOLDER",
        help="keep the tables and models that the query writes",
    )
    return parser


def _add_store_args(parser: ArgumentParser) -> None:
    store_group = parser.add_mutually_exclusive_group()
    store_group.add_argument(
        "--store-root", help="find s3://<bucket>/<key> at <root>/<bucket>/<key>"
    )
    store_group.add_argument(
        "--store-table",
        help="find objects in a Parquet table with the columns uri and content",
    )
    parser.add_argument(
        "--allow-files",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="serve file: URIs below these",
    )
    parser.add_argument(
        "--s3-endpoint", metavar="URL", help="address of a store that speaks S3"
    )
    parser.add_argument("--s3-region", help="region of the store")
    parser.add_argument(
        "--s3-path-style",
        action="store_true",
        help="name the bucket in the path, not in the host",
    )
    parser.add_argument(
        "--s3-credentials",
        metavar="FILE",
        help="JSON with access_key, secret_key and session_token",
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--output-topic",
        help="also send the outputs to this topic and to those named after it",
    )


def _add_listing_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--path",
        required=True,
        help="s3://bucket/prefix, file:///folder/prefix or the like",
    )
    parser.add_argument(
        "--filter",
        default="",
        help="Java regular expression to find in keys (default: all)",
    )
    _add_store_args(parser)


def _add_input_args(
    parser: ArgumentParser, default: str | None = None, bounded: bool = True
) -> None:
    input_help = "Parquet folders to read" + (
        f" (default: {default})" if default else ""
    )
    source_group = parser.add_mutually_exclusive_group(required=default is None)
    source_group.add_argument("--input", nargs="+", default=[default], help=input_help)
    source_group.add_argument(
        "--input-topics", nargs="+", help="topics to read from --brokers"
    )
    parser.add_argument(
        "--topic",
        nargs="+",
        help="read only the rows with these values in the column topic",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '30 seconds' (default: catch up)",
    )
    if bounded:
        parser.add_argument(
            "--max-deliveries",
            type=int,
            help="most deliveries of another job per input and batch",
        )
    _add_store_args(parser)


def _add_format_args(parser: ArgumentParser, as_document: bool, offload: bool) -> None:
    bool_action = argparse.BooleanOptionalAction
    parser.add_argument(
        "--as-document",
        action=bool_action,
        default=as_document,
        help="records (default: %(default)s)",
    )
    parser.add_argument(
        "--offload",
        action=bool_action,
        default=offload,
        help="envelopes (default: %(default)s)",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at an unreadable object"
    )
    parser.add_argument(
        "--retry", action="store_true", help="first try the rejected messages again"
    )


def _add_offload_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--payload-path",
        help="base path of offloaded values (default: <output>-payloads)",
    )
    parser.add_argument(
        "--max-bytes",
        type=int,
        default=DEFAULT_MAX_BYTES,
        help="largest value to keep inline",
    )
