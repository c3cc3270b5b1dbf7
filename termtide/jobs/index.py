"""Index job: upsert the latest document for each key and publish the result for a search engine."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.base import ValidatingJob
from termtide.jobs.messages import NO_KEY, PLAIN_RECORDS, MessageFormat, mark_rejected
from termtide.operators.corpus import Corpus
from termtide.operators.ranking import greatest_per_key, latest_per_key
from termtide.operators.search import build_posting_blocks
from termtide.session import run_concurrently
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable, MergedTable, PublishedTable

_REVISIONS_SCHEMA = f"{schemas.INDEX}, {schemas.ORIGIN}, revision BIGINT"


class IndexJob(ValidatingJob):
    """Upserts documents by key into ``documents``, and publishes them as the ``index`` at ``output``.

    Within an input the highest ``seq`` wins, so late or redelivered messages never overwrite newer data.
    Sequence numbers are independent across inputs, so conflicts between inputs are resolved by arrival order.
    Messages with a null value are skipped and other invalid messages go to ``errors``. Neither deletes a document.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        message_format: MessageFormat = PLAIN_RECORDS,
        strict: bool = False,
    ):
        super().__init__(spark, output, strict)
        keep_latest = partial(greatest_per_key, keys=["doc_key"], by=["revision"])
        self.documents = MergedTable(
            spark,
            self.state_path("documents"),
            _REVISIONS_SCHEMA,
            keep_latest,
            key=["doc_key"],
        )
        self.index = self._keyed_output(self.documents, "", schemas.INDEX)
        self._form = message_format

    def logs(self) -> dict[str, LogTable]:
        return {"": self.documents}

    def changes_since(self, batch_id: str) -> DataFrame:
        """Return the index with each key's ``action`` from a batch onward: ``inserted``, ``updated`` or ``kept``."""
        previous_df = self.documents.read(before=batch_id).select(
            "doc_key", F.col("revision").alias("earlier")
        )
        action = (
            F.when(F.col("earlier").isNull(), "inserted")
            .when(F.col("revision") > F.col("earlier"), "updated")
            .otherwise("kept")
        )
        joined_df = self.documents.read().join(previous_df, "doc_key", "left")
        return joined_df.select(*self.index.schema.names, action.alias("action"))

    def _prepare(self, messages: DataFrame) -> DataFrame:
        return mark_rejected(
            self._form.decode(messages), "doc_key IS NULL AND text IS NOT NULL", NO_KEY
        )

    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        versions_df = df.filter(F.col("text").isNotNull())
        latest_df = latest_per_key(versions_df, ["doc_key", "origin"])
        if versions_df.agg(F.min("origin") < F.max("origin")).first()[0]:
            latest_df = greatest_per_key(
                latest_df, ["doc_key"], ["turn", "seq", "origin"]
            )

        stored_df = self.documents.read(
            before=batch_id, keys=df.select("doc_key").distinct()
        )
        revisions_df = stored_df.select(
            "doc_key", F.struct("seq", "origin", "revision").alias("stored")
        )
        upserts_df = latest_df.join(revisions_df, "doc_key", "left").filter(
            "NOT origin <=> stored.origin OR seq > stored.seq"
        )
        self.documents.write(
            upserts_df.withColumn(
                "revision", F.coalesce("stored.revision", F.lit(0)) + 1
            ),
            batch_id,
        )


def export_index(documents: DataFrame, output: str) -> PublishedTable:
    """Write documents as JSON lines with ``id``, ``version`` and ``text``, fully replacing any previous export."""
    export = PublishedTable(
        documents.sparkSession, output, schemas.INDEX_EXPORT, file_format="json"
    )
    export.publish(
        documents.withColumnsRenamed({"doc_key": "id", "seq": "version"}),
        edition=uuid.uuid4().hex,
    )
    return export


def write_inverted_index(
    corpus: Corpus, output: str, block_size: int = 128
) -> DataFrame:
    """Write and return ``<output>/postings``. Also write ``<output>/documents``, mapping ``seq`` to ``doc_key``."""
    spark = corpus.documents.sparkSession
    postings = build_posting_blocks(corpus, block_size)
    run_concurrently(
        spark,
        lambda: postings.write.parquet(f"{output}/postings"),
        lambda: corpus.documents.select("seq", "doc_key").write.parquet(
            f"{output}/documents"
        ),
    )
    return spark.read.schema(postings.schema).parquet(f"{output}/postings")
