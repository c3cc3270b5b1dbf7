"""End-to-end job chains. Each stage reads what the previous stage wrote under ``output``.

Chains are safe to rerun at any time: they resume interrupted work and pick up new objects without
double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termtide import schemas
from termtide.jobs.base import Job
from termtide.jobs.discover import discover, discover_per_request
from termtide.jobs.index import IndexJob
from termtide.jobs.load import LoadJob
from termtide.jobs.measure import MeasureJob
from termtide.jobs.score import ScoreJob
from termtide.session import run_concurrently
from termtide.sources.objects import ObjectStore
from termtide.sources.payloads import PayloadStore
from termtide.sources.tables import LogTable
from termtide.streaming.runner import drain, read_stream


def score_bucket(
    spark: SparkSession,
    store: ObjectStore,
    path: str,
    output: str,
    payloads: PayloadStore,
    key_filter: str = "",
) -> ScoreJob:
    """Discover the objects under a path, load them as offloaded records and score them in URI order."""
    manifest = discover(spark, store, path, f"{output}/uris", key_filter)
    loader = LoadJob(
        spark, f"{output}/documents", store, as_document=True, payloads=payloads
    )
    scorer = ScoreJob(spark, f"{output}/scores", loader.format)
    _run_chain(manifest, loader, scorer)
    return scorer


def score_requests(
    store: ObjectStore, requests: DataFrame, output: str
) -> tuple[DataFrame, ScoreJob]:
    """Discover, load and score the objects for each request, and return the manifest entries and the scoring job.

    An object matched by multiple requests is loaded and scored once per request.
    """
    spark = requests.sparkSession
    manifest_df = discover_per_request(store, requests, f"{output}/uris")
    loader = LoadJob(spark, f"{output}/texts", store)
    scorer = ScoreJob(spark, f"{output}/scores")
    drain(loader, read_stream(spark, [f"{output}/uris"], schemas.URIS))
    scorer.catch_up(loader.messages)
    return manifest_df, scorer


def index_bucket(
    spark: SparkSession,
    store: ObjectStore,
    path: str,
    output: str,
    payloads: PayloadStore,
    key_filter: str = "",
) -> tuple[IndexJob, MeasureJob]:
    """Discover the objects under a path, index them as records and measure their text lengths."""
    manifest = discover(spark, store, path, f"{output}/uris", key_filter)
    record_loader = LoadJob(
        spark, f"{output}/documents", store, as_document=True, payloads=payloads
    )
    text_loader = LoadJob(spark, f"{output}/texts", store, payloads=payloads)
    index = IndexJob(spark, f"{output}/index", record_loader.format)
    measure = MeasureJob(spark, f"{output}/report", text_loader.format)
    run_concurrently(
        spark,
        lambda: _run_chain(manifest, record_loader, index),
        lambda: _run_chain(manifest, text_loader, measure),
    )
    return index, measure


def _run_chain(manifest: LogTable, loader: LoadJob, consumer: Job) -> None:
    loader.catch_up(manifest)
    consumer.catch_up(loader.messages)
