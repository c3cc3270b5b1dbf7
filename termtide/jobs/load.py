"""Load job: replace each message's URI with the text of the referenced object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.functions.records import as_record, encode_record
from termtide.functions.text import decode_text
from termtide.jobs.base import ValidatingJob
from termtide.jobs.messages import MessageFormat
from termtide.sources.objects import ObjectStore
from termtide.sources.payloads import PayloadStore
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable


class LoadJob(ValidatingJob):
    """Fetches the ``uri`` of each message and appends the text to ``output`` under the message's key.

    If ``as_document`` is set, the text is wrapped in a record. If ``payloads`` is given, the output contains
    envelopes, and large values are offloaded to the store under the output's name. Failed loads go to ``errors``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        object_store: ObjectStore,
        as_document: bool = False,
        payloads: PayloadStore | None = None,
        strict: bool = False,
    ):
        super().__init__(spark, output, strict)
        self.format = MessageFormat(as_document, payloads.objects if payloads else None)
        self.messages = LogTable(
            spark, self.output, f"{self.format.schema}, {schemas.ORIGIN}"
        )
        self._objects = object_store
        self._payloads = payloads

    def logs(self) -> dict[str, LogTable]:
        return {"": self.messages}

    def _prepare(self, messages: DataFrame) -> DataFrame:
        fetched_df = self._objects.fetch(
            messages.select(*schemas.ARRIVAL_ORDER, "uri"), "uri"
        )
        return fetched_df.withColumn("text", decode_text(F.col("content"))).drop(
            "content"
        )

    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        self.messages.write(self._encode(df), batch_id)

    def _encode(self, texts: DataFrame) -> DataFrame:
        text = F.col("text")
        if self._payloads is None:
            return (
                texts.withColumn("document", as_record(text))
                if self.format.as_document
                else texts
            )
        value = encode_record(text) if self.format.as_document else text.cast("binary")
        return self._payloads.offload(
            texts.withColumn("value", value), dataset=self.output.rpartition("/")[2]
        )
