"""The four message formats exchanged between jobs, with rejection reasons and validation helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide import schemas
from termtide.functions.records import decode_record
from termtide.functions.text import decode_text
from termtide.sources.objects import MALFORMED, MISSING, NO_URI, UNREADABLE, ObjectStore
from termtide.sources.payloads import resolve_envelopes

NO_KEY = "no_key"
NO_VALUE = "no_value"
INVALID_RECORD = "invalid_record"


class UnreadableObjectError(OSError):
    """Raised in strict mode when a URI does not resolve to a readable object."""


@dataclass(frozen=True)
class MessageFormat:
    """Message encoding: plain text or records, stored in a column or, if ``payloads`` is set, in envelopes."""

    as_document: bool = False
    payloads: ObjectStore | None = None

    @property
    def schema(self) -> str:
        """The table schema for messages in this format."""
        if self.payloads is not None:
            return schemas.ENVELOPES
        return schemas.RECORDS if self.as_document else schemas.TEXTS

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode messages into identity columns, ``text``, payload ``uri`` and rejection ``reason``.

        Both ``text`` and ``reason`` are null for a message without a value.
        """
        identity_cols = get_identity_columns(messages)
        if self.payloads is None:
            text = F.col("document.text" if self.as_document else "text")
            uri = reason = F.lit(None).cast("string")
            return messages.select(
                *identity_cols,
                text.alias("text"),
                uri.alias("uri"),
                reason.alias("reason"),
            )

        value = F.col("value")
        resolved_df = resolve_envelopes(
            messages.select(*identity_cols, "payload", "payload_uri"), self.payloads
        )
        resolved_df = resolved_df.withColumn(
            "text", decode_record(value) if self.as_document else decode_text(value)
        )
        reason = F.coalesce(
            "reason", F.when(value.isNotNull() & F.col("text").isNull(), INVALID_RECORD)
        )
        return resolved_df.select(
            *identity_cols,
            "text",
            F.col("payload_uri").alias("uri"),
            reason.alias("reason"),
        )


PLAIN_TEXTS = MessageFormat()
PLAIN_RECORDS = MessageFormat(as_document=True)


def get_identity_columns(messages: DataFrame) -> list[str]:
    """Return the columns present in ``messages`` that identify and order a message."""
    return [name for name in messages.columns if name in schemas.ARRIVAL_ORDER]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by message ID. Each task drops its local duplicates before the shuffle."""
    return messages.dropDuplicates(
        [name for name in schemas.MESSAGE_ID if name in messages.columns]
    )


def mark_rejected(df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set the rejection reason on rows that match a SQL condition, preserving any existing reason."""
    return df.withColumn(
        "reason", F.coalesce("reason", F.when(F.expr(condition), reason))
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping ``uri`` and ``reason``."""
    return df.filter(F.col("reason").isNull()).drop("uri", "reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason, for the error output."""
    return df.filter(F.col("reason").isNotNull())


def require_readable(df: DataFrame, uri_col: str = "uri") -> None:
    """Raise ``UnreadableObjectError`` for the first message whose object could not be fetched."""
    failed_df = df.filter(F.col("reason").isin(NO_URI, MALFORMED, MISSING, UNREADABLE))
    failure = failed_df.agg(F.min(F.struct("seq", uri_col, "reason"))).first()[0]
    if failure is not None:
        raise UnreadableObjectError(
            f"cannot read {failure[uri_col]} for message {failure['seq']}: {failure['reason']}"
        )
