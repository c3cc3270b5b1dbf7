"""Base classes that give jobs exactly-once semantics, even when messages or batches are replayed."""

from __future__ import annotations

import hashlib
import uuid
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.messages import (
    filter_accepted,
    filter_rejected,
    require_readable,
    deduplicate_messages,
)
from termtide.operators.joins import fits_broadcast
from termtide.session import run_concurrently
from termtide.sources.folders import Folder
from termtide.sources.objects import MISSING, UNREADABLE
from termtide.sources.origins import prepend_origin, with_defaults
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import ErrorTable, LogTable, MergedTable, PublishedTable


class IncompleteBatchError(RuntimeError):
    """Raised when a job receives a new batch while an earlier one is only partially written."""


class Job(ABC):
    """Base class for jobs that process named message batches (deliveries) in batch or streaming mode.

    Tables are stored at ``output`` and sibling paths, and state under ``<output>-state``. Each batch is computed
    from the state that preceded it, and each table skips batch ids it has already written, so an interrupted
    batch can be replayed safely. Message ids are recorded last, which commits the batch.

    Keyed outputs are stored as changelogs in the job state. ``publish`` writes snapshots for downstream readers.
    """

    # Jobs can skip deduplication if their input is already unique or duplicates are harmless.
    drops_copies = True

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self._begun = LogTable(spark, self.state_path("begun"), schemas.MESSAGE_IDS)
        self._seen = MergedTable(spark, self.state_path("seen"), schemas.MESSAGE_IDS)
        self._publications: list[tuple[MergedTable, PublishedTable]] = []

    def apply(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Process a single batch and publish the results."""
        self.deliver(messages, batch_id or uuid.uuid4().hex)
        self.publish()

    def deliver(self, messages: DataFrame, batch_id: str) -> None:
        """Process one batch. A replay must use the same rows and the same batch id.

        After the first batch, a batch with no new messages is a no-op.
        """
        committed, incomplete = self._progress(batch_id)
        if batch_id in committed:
            return
        messages = with_defaults(messages).withColumn(
            "seq", F.coalesce("seq", F.raise_error("a message has no seq"))
        )
        with ScratchFolder(self.spark) as scratch:
            df = scratch.materialize(
                self._prepare(self._unseen(messages) if self.drops_copies else messages)
            )
            if incomplete or not committed or not df.isEmpty():
                self._commit(
                    df, batch_id, scratch, new_ids=df if self.drops_copies else None
                )

    def catch_up(self, *sources: LogTable) -> None:
        """Process the pending batches of each upstream table in turn, then publish the results."""
        for source in sources:
            source_uri = Folder(self.spark, source.path).uri
            committed = set(self._progress()[0])
            for source_batch_id in source.deliveries():
                # Batch ids are only unique within a table, so include the source URI.
                batch_id = hashlib.sha256(
                    f"{source_uri}/{source_batch_id}".encode()
                ).hexdigest()[:32]
                if batch_id not in committed:
                    self.deliver(
                        prepend_origin(
                            source.read_delivery(source_batch_id), source_uri
                        ),
                        batch_id,
                    )
        self.publish()

    def publish(self) -> None:
        """Write a snapshot with one row per key for each keyed output that has changed."""
        for changelog, table in self._publications:
            table.publish(
                changelog.read(), edition="".join(changelog.deliveries()[-1:])
            )

    def logs(self) -> dict[str, LogTable]:
        """Return the output logs that can be forwarded to a message broker, keyed by name suffix."""
        return {}

    def state_path(self, name: str) -> str:
        """Return the path for ``name`` in the job's state directory."""
        return f"{self.output}-state/{name}"

    def _prepare(self, messages: DataFrame) -> DataFrame:
        """Apply the steps that should run once and be materialized, such as fetching objects."""
        return messages

    def _check(self, df: DataFrame) -> None:
        """Validate the prepared rows, raising to abort the batch before anything is written."""

    @abstractmethod
    def _write(self, df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        """Update the job's tables from the prepared rows."""

    def _keyed_output(
        self, changelog: MergedTable, suffix: str, schema: str
    ) -> PublishedTable:
        self._publications.append(
            (changelog, PublishedTable(self.spark, self.output + suffix, schema))
        )
        return self._publications[-1][1]

    def _progress(
        self, next_batch_id: str | None = None
    ) -> tuple[list[str], str | None]:
        """Return the committed batch ids and any incomplete one. Raise if a new batch starts before it is replayed."""
        started = self._begun.deliveries()
        if started[-1:] == self._seen.deliveries()[-1:]:
            return started, None
        if next_batch_id and next_batch_id not in started:
            raise IncompleteBatchError(
                f"repeat delivery {started[-1]!r} of {self.output} first"
            )
        return started[:-1], started[-1]

    def _commit(
        self,
        df: DataFrame,
        batch_id: str,
        scratch: ScratchFolder,
        new_ids: DataFrame | None,
    ) -> None:
        self._check(df)
        self._begun.write(None, batch_id)
        self._write(df, batch_id, scratch)
        self._seen.write(new_ids, batch_id)

    def _write_all(self, batch_id: str, changes: dict[LogTable, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            *(partial(table.write, df, batch_id) for table, df in changes.items()),
        )

    def _unseen(self, messages: DataFrame) -> DataFrame:
        """Deduplicate messages and drop those already processed.

        Values are shuffled only if the batch has duplicate ids or the recorded ids in its ``seq`` range are too
        large to broadcast. Parquet statistics prune recorded ids outside that range.
        """
        id_counts = messages.groupBy(*schemas.MESSAGE_ID).count()
        min_seq, max_seq, has_duplicates = id_counts.agg(
            F.min("seq"), F.max("seq"), F.max("count") > 1
        ).first()
        if has_duplicates:
            messages = deduplicate_messages(messages)
        if not self._seen.folders():
            return messages
        seen = self._seen.read().filter(F.col("seq").between(min_seq, max_seq))
        seen = seen.toDF(*(f"seen_{name}" for name in seen.columns))
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"seen_{name}")) for name in schemas.MESSAGE_ID
        ]
        return messages.join(
            F.broadcast(seen) if fits_broadcast(seen) else seen,
            join_condition,
            "left_anti",
        )


class ValidatingJob(Job):
    """A job whose prepared rows have ``uri`` and ``reason`` columns. Rows with a rejection reason go to ``errors``.

    With ``strict``, an unreadable object fails the job before any part of its batch is written.
    """

    def __init__(self, spark: SparkSession, output: str, strict: bool):
        super().__init__(spark, output)
        self.errors = ErrorTable(spark, f"{self.output}-errors", schemas.REJECTIONS)
        self._strict = strict

    def retry(self) -> None:
        """Reprocess ``errors`` caused by missing or unreadable objects. Recovered rows are treated as late arrivals.

        Afterwards ``errors`` holds only the rows that are still rejected, with their current reason. A retry with
        no changes commits nothing, and an interrupted retry is completed by the next call.
        """
        batch_id = f"{self.errors.retry_prefix}{len(self._progress()[0])}"
        _, incomplete = self._progress(batch_id)
        errors = with_defaults(self.errors.read(before=batch_id))
        retryable = F.col("reason").isin(MISSING, UNREADABLE)
        if not errors.filter(retryable).isEmpty():
            pointer_columns = {
                "payload": F.lit(None).cast("binary"),
                "payload_uri": F.col("uri"),
            }
            retried = self._prepare(
                errors.filter(retryable).withColumns(pointer_columns)
            )
            with ScratchFolder(self.spark) as scratch:
                df = scratch.materialize(
                    retried.unionByName(
                        errors.filter(~retryable), allowMissingColumns=True
                    )
                )
                if (
                    incomplete
                    or not df.select(*errors.columns).exceptAll(errors).isEmpty()
                ):
                    self._commit(df, batch_id, scratch, new_ids=None)
        self.errors.set_aside_superseded()
        self.publish()

    def _check(self, df: DataFrame) -> None:
        if self._strict:
            require_readable(df)

    def _write(self, df: DataFrame, batch_id: str, scratch: ScratchFolder) -> None:
        run_concurrently(
            self.spark,
            partial(self._write_accepted, filter_accepted(df), batch_id, scratch),
            partial(self.errors.write, filter_rejected(df), batch_id),
        )

    @abstractmethod
    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        """Update the job's tables from the rows that have no rejection reason."""
