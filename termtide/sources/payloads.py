"""Payload envelopes: a value is either inlined as ``payload`` or stored externally at ``payload_uri``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtide.sources.objects import FileStore, ObjectStore, absolute

DEFAULT_MAX_BYTES = 1_000_000


class PayloadStore:
    """External storage for values larger than ``max_bytes``.

    Values are stored at ``<base_path>/<dataset>/<first two hex digits>/<SHA-256>``. Content addressing
    makes task retries idempotent and deduplicates identical values.
    """

    def __init__(
        self,
        base_path: str,
        max_bytes: int = DEFAULT_MAX_BYTES,
        store: FileStore | None = None,
    ):
        if max_bytes < 0:
            raise ValueError(f"max_bytes must not be negative: {max_bytes}")
        self.max_bytes = max_bytes
        self.objects = store or FileStore(mounted=[base_path])
        self._prefix = f"{absolute(base_path)}/"

    def offload(self, df: DataFrame, dataset: Column | str) -> DataFrame:
        """Replace the binary ``value`` column with ``payload`` and ``payload_uri``, setting at most one per row.

        All oversized values are stored before this returns, so a pointer is never written before its value.
        ``df`` is evaluated once for that write and again by the result, so it must be deterministic.
        """
        is_oversized = F.octet_length("value") > self.max_bytes
        digest = F.sha2("value", 256)
        folder = F.regexp_replace(F.url_encode(F.lit(dataset)), r"\A\.", "%2E")
        uri = F.concat(
            F.lit(self._prefix),
            F.concat_ws("/", folder, F.left(digest, F.lit(2)), digest),
        )
        self.objects.put(
            df.filter(is_oversized).select(
                uri.alias("uri"), F.col("value").alias("content")
            )
        )
        envelope_cols = {
            "payload": F.when(~is_oversized, F.col("value")),
            "payload_uri": F.when(is_oversized, uri),
        }
        return df.withColumns(envelope_cols).drop("value")

    def key(self, payload_uri: Column | str) -> Column:
        """Return the part of a payload URI relative to the base path."""
        return F.substr(payload_uri, F.lit(len(self._prefix) + 1))


def resolve_envelopes(envelopes_df: DataFrame, store: ObjectStore) -> DataFrame:
    """Replace ``payload`` with the resolved ``value``, adding a ``status`` and, for failed fetches, a ``reason``.

    The status is ``inline``, ``fetched``, ``missing`` if the referenced object cannot be read, or ``absent``
    if the envelope has neither a payload nor a pointer. Inline values bypass the store.
    """
    is_offloaded = F.col("payload").isNull() & F.col("payload_uri").isNotNull()
    inline_df = envelopes_df.filter(~is_offloaded).withColumnRenamed("payload", "value")
    fetched_df = store.fetch(
        envelopes_df.filter(is_offloaded).drop("payload"), "payload_uri"
    )
    fetched_df = fetched_df.withColumnRenamed("content", "value")

    def with_status(df: DataFrame, present_status: str, null_status: str) -> DataFrame:
        return df.withColumn(
            "status",
            F.when(F.col("value").isNull(), null_status).otherwise(present_status),
        )

    return with_status(inline_df, "inline", "absent").unionByName(
        with_status(fetched_df, "fetched", "missing"), allowMissingColumns=True
    )
