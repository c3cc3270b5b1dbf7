"""Streaming jobs that incrementally maintain tables. They use no watermarks, so late rows are never dropped.

Unbounded state is stored in tables that are read by key or by range, rather than in executor memory.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termtide import schemas
from termtide.functions.times import to_microseconds, period_number, utc_hour
from termtide.jobs.base import Job
from termtide.jobs.messages import deduplicate_messages
from termtide.operators.corpus import get_latest_documents, filter_document_versions
from termtide.operators.joins import join_as_of, join_skewed
from termtide.operators.ranking import latest_per_key, sum_per_key
from termtide.operators.scoring import filter_keyed_messages, explode_term_counts
from termtide.operators.search import match_all_terms
from termtide.operators.versions import filter_newer_versions
from termtide.session import ensure_min_partitions
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable, MergedTable, SnapshotTable
from termtide.streaming.runner import start_query


class CorpusSizeJob:
    """Counts keyed messages with a streaming aggregation and publishes the total after every micro-batch."""

    def __init__(self, spark: SparkSession, output: str):
        self._published = SnapshotTable(spark, output, "document_count BIGINT")
        self._checkpoint = f"{output}-state/checkpoint"

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the count query, running at the given trigger interval or until caught up."""
        count_df = filter_keyed_messages(messages).agg(
            F.count("*").alias("document_count")
        )
        return start_query(
            count_df, self._publish, self._checkpoint, every, output_mode="complete"
        )

    def current(self) -> DataFrame:
        """Return one row with the last published ``document_count``, or 0 before the first batch."""
        return self._published.read().agg(
            F.coalesce(F.max("document_count"), F.lit(0)).alias("document_count")
        )

    def _publish(self, count_df: DataFrame, batch_id: str) -> None:
        # Materialize first: Spark commits aggregation state only if the rows are read, which a retried write skips.
        with ScratchFolder(self._published.spark) as scratch:
            self._published.write(scratch.materialize(count_df), batch_id)


class VocabularyJob(Job):
    """Maintains document frequency (``df``) and ``occurrences`` per term over each document's latest version.

    A new version adds its own term counts and subtracts those of the version it replaces.
    """

    drops_copies = False

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.vocabulary = MergedTable(
            spark, self.output, "term STRING, df BIGINT, occurrences BIGINT", self._net
        )
        self._documents = MergedTable(
            spark,
            self.state_path("documents"),
            schemas.INDEX,
            latest_per_key,
            ["doc_key"],
        )

    @staticmethod
    def _net(deltas: DataFrame) -> DataFrame:
        return sum_per_key(deltas, ["term"]).filter("df != 0 OR occurrences != 0")

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return get_latest_documents(messages)

    def _write(
        self, batch_df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        stored = self._documents.read(before=batch_id, keys=batch_df.select("doc_key"))
        added = scratch.materialize(filter_newer_versions(batch_df, stored))
        replaced = self._documents.read(before=batch_id, keys=added.select("doc_key"))
        signed_texts = added.select("text", F.lit(1).alias("sign")).union(
            replaced.select("text", F.lit(-1))
        )
        deltas = explode_term_counts(ensure_min_partitions(signed_texts)).select(
            "term",
            F.col("sign").alias("df"),
            (F.col("sign") * F.col("term_count")).alias("occurrences"),
        )
        self._write_all(
            batch_id, {self.vocabulary: self._net(deltas), self._documents: added}
        )


class AlertJob(Job):
    """Appends a row to ``alerts`` the first time a document matches all terms of a saved search."""

    drops_copies = False

    def __init__(self, spark: SparkSession, output: str, searches: DataFrame):
        super().__init__(spark, output)
        self.alerts = LogTable(
            spark, self.output, "search_id BIGINT, doc_key STRING, seq BIGINT"
        )
        state_schema = "search_id BIGINT, doc_key STRING"
        self._raised = MergedTable(
            spark, self.state_path("raised"), state_schema, key=["doc_key"]
        )
        self._searches = searches

    def _prepare(self, messages: DataFrame) -> DataFrame:
        matches = match_all_terms(
            deduplicate_messages(filter_document_versions(messages)), self._searches
        )
        return matches.groupBy("search_id", "doc_key").agg(F.min("seq").alias("seq"))

    def _write(
        self, batch_df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        existing_alerts = self._raised.read(before=batch_id, keys=batch_df.drop("seq"))
        new_alerts = batch_df.join(
            existing_alerts, existing_alerts.columns, "left_anti"
        )
        self._write_all(batch_id, {self.alerts: new_alerts, self._raised: new_alerts})


class TrafficJob(Job):
    """Aggregates an envelope log into message, pointer and inline byte counts per topic and UTC hour."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = MergedTable(
            spark,
            self.output,
            "topic STRING, hour_start TIMESTAMP, n_messages BIGINT, n_inline BIGINT, n_pointers BIGINT, "
            "inline_bytes BIGINT",
            partial(sum_per_key, keys=["topic", "hour_start"]),
        )

    def deliver(self, messages: DataFrame, batch_id: str) -> None:
        """Process one batch, replacing payloads with their sizes before deduplication."""
        messages_with_size = messages.withColumn(
            "n_bytes", F.octet_length("payload")
        ).drop("payload")
        super().deliver(messages_with_size, batch_id)

    def _write(
        self, batch_df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        totals = batch_df.groupBy("topic", utc_hour("sent_at").alias("hour_start")).agg(
            F.count("*").alias("n_messages"),
            F.count("n_bytes").alias("n_inline"),
            F.count_if(
                F.col("n_bytes").isNull() & F.col("payload_uri").isNotNull()
            ).alias("n_pointers"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("inline_bytes"),
        )
        self.totals.write(totals, batch_id)


class LatencyJob(Job):
    """Matches each announcement to the first subsequent load of the same key ``within`` the time limit.

    ``delivery_seq`` and ``latency_us`` are null until there is a match. Either side may arrive late or out of
    order, so an announcement's row is updated whenever an earlier load arrives. An as-of join is used because
    a stream-stream join would produce every pair of a hot key's messages in the interval.
    """

    drops_copies = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        within: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, output)
        self.latencies = MergedTable(
            spark,
            self.output,
            "seq BIGINT, doc_key STRING, delivery_seq BIGINT, latency_us BIGINT",
            self._fastest,
        )
        self._events = MergedTable(
            spark,
            self.state_path("events"),
            "doc_key STRING, period BIGINT, sent_us BIGINT, seq BIGINT, loaded BOOLEAN",
        )
        self._within = within

    @staticmethod
    def events(announcements: DataFrame, loads: DataFrame) -> DataFrame:
        """Union two logs or streams with ``seq``, ``doc_key`` and ``sent_at`` to build the job's input."""

        def tag_events(messages: DataFrame, is_load: bool) -> DataFrame:
            return messages.select(
                "seq", "doc_key", "sent_at", F.lit(is_load).alias("loaded")
            )

        return tag_events(announcements, False).union(tag_events(loads, True))

    @staticmethod
    def _fastest(matches: DataFrame) -> DataFrame:
        match = F.when(
            F.col("latency_us").isNotNull(), F.struct("latency_us", "delivery_seq")
        )
        earliest_matches = matches.groupBy("seq", "doc_key").agg(
            F.min(match).alias("match")
        )
        return earliest_matches.select(
            "seq", "doc_key", "match.delivery_seq", "match.latency_us"
        )

    def _prepare(self, messages: DataFrame) -> DataFrame:
        time_columns = {
            "period": period_number("sent_at", self._within),
            "sent_us": F.unix_micros("sent_at"),
        }
        return (
            filter_keyed_messages(messages)
            .withColumns(time_columns)
            .select(*self._events.schema.names)
            .distinct()
        )

    def _write(
        self, batch_df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        events = batch_df
        if self._events.folders(before=batch_id):
            events = scratch.materialize(
                batch_df.unionByName(self._stored_near(batch_df, batch_id)).distinct()
            )
        events = events.drop("period")
        announcements = events.filter("NOT loaded")
        loads = events.filter("loaded")
        latency = F.col("event.sent_us") - F.col("sent_us")
        within_limit = latency <= to_microseconds(self._within)
        matches = join_as_of(
            announcements, loads, "sent_us", on=["doc_key"], forward=True
        ).withColumns(
            {
                "delivery_seq": F.when(within_limit, F.col("event.seq")),
                "latency_us": F.when(within_limit, latency),
            }
        )
        self._write_all(batch_id, {self.latencies: matches, self._events: batch_df})

    def _stored_near(self, events: DataFrame, batch_id: str) -> DataFrame:
        """Return stored events from the other side of the join, in the periods where a new event could match."""
        adjacent_period = F.col("period") + F.when(F.col("loaded"), -1).otherwise(1)
        periods = F.explode(F.array("period", adjacent_period)).alias("period")
        join_keys = events.select(
            "doc_key", periods, (~F.col("loaded")).alias("loaded")
        ).distinct()
        min_period, max_period = events.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        stored = self._events.read(before=batch_id).filter(
            F.col("period").between(min_period, max_period)
        )
        return join_skewed(stored, join_keys, join_keys.columns, spread_by=["seq"])
