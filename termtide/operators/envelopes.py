"""Reports on an envelope log and the payloads it references.

``blobs`` lists the payload store with columns ``payload_uri``, ``written_at`` and ``n_bytes``. The size
``n_bytes`` is null for unreadable payloads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.times import to_microseconds
from termtide.operators.joins import join_skewed
from termtide.operators.ranking import latest_per_key


def value_sizes(envelopes: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return ``topic`` and ``n_bytes`` for each message with a value. Only sizes are shuffled, never values."""
    pointer = F.when(F.col("payload").isNull(), F.col("payload_uri")).alias(
        "payload_uri"
    )
    messages = envelopes.select(
        "seq", "topic", F.octet_length("payload").alias("inline"), pointer
    ).distinct()
    with_sizes = join_skewed(
        messages,
        blobs.select("payload_uri", "n_bytes"),
        ["payload_uri"],
        ["seq"],
        "left",
    )
    return with_sizes.select(
        "topic", F.coalesce("inline", "n_bytes").cast("long").alias("n_bytes")
    ).dropna()


def compare_limits(sizes: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the values and bytes that would be offloaded, per topic and candidate ``max_bytes``."""
    candidates = F.array(*(F.lit(limit).cast("long") for limit in limits))
    # Values between two adjacent limits have the same outcome, so pre-aggregate before exploding the limits.
    exceeded = F.array_max(
        F.filter(candidates, lambda limit: limit < F.col("n_bytes"))
    ).alias("exceeded")
    size_buckets = sizes.groupBy("topic", exceeded).agg(
        F.count("*").alias("values"), F.sum("n_bytes").alias("bytes")
    )
    is_offloaded = F.coalesce(
        F.col("exceeded") >= F.col("max_bytes"), F.lit(False)
    ).cast("long")
    per_limit = size_buckets.withColumn("max_bytes", F.explode(candidates))
    return per_limit.groupBy("topic", "max_bytes").agg(
        F.sum("values").alias("n_values"),
        F.sum(F.col("values") * is_offloaded).alias("n_offloaded"),
        F.sum(F.col("bytes") * is_offloaded).alias("offloaded_bytes"),
        F.sum(F.col("bytes") * (1 - is_offloaded)).alias("inline_bytes"),
    )


def find_orphaned_payloads(
    envelopes: DataFrame, blobs: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Return the payloads that no envelope references.

    A payload is stored before its envelope is sent, so it is only ``reclaimable`` once the log's latest
    ``sent_at`` is more than ``grace_period`` after its ``written_at``.
    """
    max_sent_at = envelopes.agg(F.max(F.unix_micros("sent_at"))).scalar()
    reclaimable = F.coalesce(
        F.unix_micros("written_at") < max_sent_at - to_microseconds(grace_period),
        F.lit(False),
    )
    orphans = blobs.join(
        envelopes.select("payload_uri").dropna().distinct(), "payload_uri", "left_anti"
    )
    return orphans.select("payload_uri", "n_bytes", reclaimable.alias("reclaimable"))


def get_latest_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return the latest envelope with a value per topic and key, with a count of ``superseded`` versions."""
    versions = _filter_versions(envelopes)
    keys = ["topic", "doc_key"]
    counts = versions.groupBy(*keys).agg(
        (F.count_distinct("seq") - 1).alias("superseded")
    )
    return (
        latest_per_key(versions, keys)
        .join(counts, keys)
        .select(*envelopes.columns, "superseded")
    )


def find_freed_pointers(envelopes: DataFrame, retained: DataFrame) -> DataFrame:
    """Return payload URIs referenced only by superseded versions. Envelopes without a key are never superseded."""
    live_uris = retained.select("payload_uri").union(
        envelopes.filter("doc_key IS NULL").select("payload_uri")
    )
    version_uris = _filter_versions(envelopes).select("payload_uri").dropna().distinct()
    return version_uris.join(live_uris.dropna().distinct(), "payload_uri", "left_anti")


def _filter_versions(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter(
        "doc_key IS NOT NULL AND (payload IS NOT NULL OR payload_uri IS NOT NULL)"
    )
