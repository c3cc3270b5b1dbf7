"""Queries over an object store inventory that run before any objects are loaded.

An inventory has one row per object: ``bucket``, ``object_key``, ``size_bytes`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.functions.uris import (
    ancestor_folders,
    is_valid_filter,
    object_uri,
    parent_folder,
    split_path,
    split_uri,
)
from termtide.operators.joins import join_skewed


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``source_path`` into ``bucket`` and ``prefix``, and add a ``reason`` for invalid requests."""
    bucket, prefix = split_path("source_path")
    key_filter = F.coalesce("key_filter", F.lit(""))
    reason = F.when(bucket.isNull(), "malformed_path").when(
        ~is_valid_filter(key_filter), "malformed_filter"
    )
    return requests.withColumns(
        {"bucket": bucket, "prefix": prefix, "key_filter": key_filter, "reason": reason}
    )


def match_requests(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per valid parsed request and matching ``uri``, in one pass over the inventory.

    Each key is truncated to the prefix lengths requested for its bucket and matched with an equi-join. This
    avoids a cross join of objects and requests, and each filter runs only on keys under its own prefix.
    """
    valid_requests = requests.filter(F.col("reason").isNull()).drop("reason")
    prefix_lengths = valid_requests.select(
        "bucket", F.length("prefix").alias("length")
    ).distinct()
    keys = join_skewed(
        inventory.select("bucket", "object_key"),
        prefix_lengths,
        ["bucket"],
        spread_by=["object_key"],
    )
    keys = keys.filter(F.length("object_key") >= F.col("length"))
    prefixes = keys.withColumn("prefix", F.left("object_key", "length")).drop("length")
    matches = join_skewed(
        prefixes, valid_requests, ["bucket", "prefix"], spread_by=["object_key"]
    )
    return matches.filter(F.rlike("object_key", "key_filter")).withColumn(
        "uri", object_uri()
    )


def find_changed_objects(
    inventory: DataFrame, announcements: DataFrame, key_filter: str = ""
) -> DataFrame:
    """Return objects that are ``new``, or were ``modified`` after their last announcement's ``sent_at``."""
    objects = inventory.filter(F.col("object_key").rlike(key_filter))
    objects = objects.select(object_uri().alias("uri"), "modified_at")
    announced = announcements.groupBy("uri").agg(
        F.count("*").alias("times"), F.max("sent_at").alias("last")
    )
    reason = F.when(F.col("times").isNull(), "new").when(
        F.col("modified_at") > F.col("last"), "modified"
    )
    classified = objects.join(announced, "uri", "left").select(
        "uri",
        reason.alias("reason"),
        F.coalesce("times", F.lit(0)).alias("announcements"),
    )
    return classified.filter(F.col("reason").isNotNull())


def check_announcements(announcements: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the expected load status of each announced URI. The inventory must include a ``readable`` column."""
    bucket, object_key = split_uri("uri")
    unique_uris = (
        announcements.filter(F.col("uri").isNotNull())
        .groupBy("uri")
        .agg(F.min("seq").alias("first_seq"))
    )
    unique_uris = unique_uris.withColumns({"bucket": bucket, "object_key": object_key})
    # Malformed URIs all have a null object key, so join on the URI, which is unique.
    objects = inventory.filter(
        (F.col("object_key") != "") & F.col("bucket").rlike(r"\A[^/]+\z")
    )
    objects = objects.select(object_uri().alias("uri"), "size_bytes", "readable")
    uri_metadata = unique_uris.join(objects, "uri", "left")

    enriched = join_skewed(
        announcements.select("seq", "uri"),
        uri_metadata,
        ["uri"],
        ["seq"],
        how="left",
        small=False,
    )
    status = (
        F.when(F.col("uri").isNull(), "no_uri")
        .when(F.col("bucket").isNull(), "malformed")
        .when(F.col("readable").isNull(), "missing")
        .when(~F.col("readable"), "unreadable")
        .otherwise("ok")
    )
    is_duplicate = F.coalesce(F.col("seq") > F.col("first_seq"), F.lit(False))
    return enriched.select(
        "seq",
        "bucket",
        "object_key",
        status.alias("status"),
        "size_bytes",
        is_duplicate.alias("repeated"),
    )


def folder_sizes(inventory: DataFrame, max_bytes: int) -> DataFrame:
    """Roll up object counts, sizes and the number of objects over ``max_bytes`` to every ancestor folder."""
    parent_totals = inventory.groupBy(
        "bucket", parent_folder("object_key").alias("parent")
    ).agg(
        F.count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.count_if(F.col("size_bytes") > max_bytes).alias("n_oversized"),
    )
    per_ancestor = parent_totals.withColumn(
        "folder", F.explode(ancestor_folders("parent"))
    )
    return per_ancestor.groupBy("bucket", "folder").agg(
        F.sum("n_objects").alias("n_objects"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.sum("n_oversized").alias("n_oversized"),
    )


def reconcile(
    announcements: DataFrame, texts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Report whether the text and document loaders are up to date with each key's announcements."""

    def summarize_by_key(messages: DataFrame, name: str) -> DataFrame:
        grouped = messages.filter(F.col("doc_key").isNotNull()).groupBy("doc_key")
        return grouped.agg(
            F.count_distinct("seq").alias(name), F.max("sent_at").alias(f"last_{name}")
        )

    key_stats = summarize_by_key(announcements, "announced")
    key_stats = key_stats.join(summarize_by_key(texts, "n_texts"), "doc_key", "full")
    key_stats = key_stats.join(
        summarize_by_key(documents, "n_documents"), "doc_key", "full"
    ).fillna(0)
    status = (
        F.when(F.col("announced") == 0, "unannounced")
        .when(F.greatest("n_texts", "n_documents") == 0, "undelivered")
        .when(F.least("n_texts", "n_documents") == 0, "partial")
        .when(
            F.least("last_n_texts", "last_n_documents") < F.col("last_announced"),
            "behind",
        )
        .otherwise("current")
    )
    return key_stats.select(
        "doc_key", "announced", "n_texts", "n_documents", status.alias("status")
    )
