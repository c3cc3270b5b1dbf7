"""Measure job: report the length of each text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.functions.text import format_length_line
from termtide.jobs.base import ValidatingJob
from termtide.jobs.messages import NO_VALUE, PLAIN_TEXTS, MessageFormat, mark_rejected
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable


class MeasureJob(ValidatingJob):
    """Appends each text's length in code points as a line of the plain-text ``report`` at ``output``.

    ``lengths`` stores the same results as a table. Messages with a null or invalid value go to ``errors``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        message_format: MessageFormat = PLAIN_TEXTS,
        strict: bool = False,
    ):
        super().__init__(spark, output, strict)
        self.report = LogTable(spark, self.output, "line STRING", file_format="text")
        self.lengths = LogTable(spark, f"{self.output}-lengths", schemas.LENGTHS)
        self._form = message_format

    def logs(self) -> dict[str, LogTable]:
        return {"": self.lengths}

    def _prepare(self, messages: DataFrame) -> DataFrame:
        texts = mark_rejected(self._form.decode(messages), "text IS NULL", NO_VALUE)
        return texts.withColumn("n_chars", F.length("text").cast("long")).drop("text")

    def _write_accepted(
        self, df: DataFrame, batch_id: str, scratch: ScratchFolder
    ) -> None:
        lengths = df.withColumn("line", format_length_line("doc_key", "n_chars"))
        self._write_all(batch_id, {self.report: lengths, self.lengths: lengths})
