"""Streaming pipeline that loads announced objects once and feeds the scoring, report and index jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.jobs.index import IndexJob
from termtide.jobs.load import LoadJob
from termtide.jobs.measure import MeasureJob
from termtide.jobs.score import ScoreJob
from termtide.session import run_concurrently
from termtide.sources.objects import ObjectStore
from termtide.sources.payloads import PayloadStore
from termtide.streaming.runner import drain, read_table_stream, start


class StreamingPipeline:
    """Runs four streaming queries that write under ``output``. Each resumes independently from its own checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        object_store: ObjectStore,
        payloads: PayloadStore,
    ):
        self.load = LoadJob(
            spark,
            f"{output}/documents",
            object_store,
            as_document=True,
            payloads=payloads,
        )
        self.score = ScoreJob(spark, f"{output}/scores", self.load.format)
        self.measure = MeasureJob(spark, f"{output}/report", self.load.format)
        self.index = IndexJob(spark, f"{output}/index", self.load.format)
        self._consumers = (self.score, self.measure, self.index)

    def start(self, announcements: DataFrame, every: str) -> list[StreamingQuery]:
        """Start all four queries with the given trigger interval. They run until stopped."""
        documents = read_table_stream(self.load.messages)
        return [
            start(self.load, announcements, every),
            *(start(job, documents, every) for job in self._consumers),
        ]

    def drain(self, announcements: DataFrame) -> None:
        """Process all available announcements through every stage, then stop."""
        drain(self.load, announcements)
        documents = read_table_stream(self.load.messages)
        run_concurrently(
            self.load.spark,
            *(partial(drain, job, documents) for job in self._consumers),
        )

    def overview(self) -> DataFrame:
        """Return each key's arrival count, the ``last_seq`` and length of its latest text, and its top term."""
        arrival_counts = (
            self.score.document_counts.read()
            .groupBy("doc_key")
            .agg(F.count("*").alias("arrivals"))
        )
        latest_docs = self.index.documents.read().join(
            self.measure.lengths.read(), list(schemas.MESSAGE_ID)
        )
        latest_docs = latest_docs.select(
            "doc_key", F.col("seq").alias("last_seq"), "n_chars"
        )
        return arrival_counts.join(latest_docs, "doc_key").join(
            self.score.top_terms.read(), "doc_key", "left"
        )
