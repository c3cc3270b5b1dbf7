"""One-off maintenance jobs for a log and its payloads. Each writes new tables without modifying its input."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.jobs.messages import (
    filter_accepted,
    filter_rejected,
    require_readable,
    deduplicate_messages,
)
from termtide.operators.envelopes import (
    find_freed_pointers,
    get_latest_envelopes,
    find_orphaned_payloads,
)
from termtide.sources.objects import ObjectStore
from termtide.sources.payloads import PayloadStore, resolve_envelopes
from termtide.sources.scratch import ScratchFolder, materialize
from termtide.sources.tables import write_table


def offload_texts(
    texts: DataFrame, output: str, payload_store: PayloadStore
) -> DataFrame:
    """Write a table of texts as envelopes, offloading large texts to the store under the output's name."""
    values_df = texts.withColumn("value", F.col("text").cast("binary")).drop("text")
    return write_table(
        payload_store.offload(values_df, dataset=output.rstrip("/").rpartition("/")[2]),
        output,
    )


def restore_values(
    envelopes: DataFrame, output: str, store: ObjectStore, strict: bool = False
) -> DataFrame:
    """Write deduplicated messages with their resolved ``value`` and ``status``, dropping the payload URI."""
    resolved_df = resolve_envelopes(deduplicate_messages(envelopes), store)
    with ScratchFolder(envelopes.sparkSession) as scratch:
        if strict:
            resolved_df = scratch.materialize(resolved_df)
            require_readable(resolved_df, "payload_uri")
        return write_table(resolved_df.drop("payload_uri", "reason"), output)


def repack(
    envelopes: DataFrame,
    output: str,
    source_store: ObjectStore,
    target_store: PayloadStore,
) -> DataFrame:
    """Rewrite envelopes for a new size limit and store, and return each with the ``action`` taken.

    Large values are stored under their ``topic``. Messages whose payload cannot be fetched go to
    ``<output>-errors`` instead, since an empty envelope would look like a message that never had a value.
    """
    status = F.col("status")
    is_offloaded = F.col("payload_uri").isNotNull()
    action = (
        F.when(status == "inline", F.when(is_offloaded, "offloaded").otherwise("kept"))
        .when(status == "fetched", F.when(is_offloaded, "moved").otherwise("inlined"))
        .otherwise(status)
    )
    with ScratchFolder(envelopes.sparkSession) as scratch:
        resolved_df = scratch.materialize(
            resolve_envelopes(deduplicate_messages(envelopes), source_store)
        )
        resolved_df = resolved_df.withColumnRenamed("payload_uri", "uri")
        missing_df = write_table(
            filter_rejected(resolved_df).drop("value", "status"), f"{output}-errors"
        )
        repacked_df = target_store.offload(
            filter_accepted(resolved_df), dataset=F.col("topic")
        )
        repacked_df = write_table(
            repacked_df.select(*envelopes.columns, action.alias("action")), output
        )
    missing_df = missing_df.drop("uri", "reason").withColumn("action", F.lit("missing"))
    return repacked_df.unionByName(missing_df, allowMissingColumns=True)


def compact(envelopes: DataFrame, output: str) -> DataFrame:
    """Write each key's latest envelope, partitioned by topic, and return them with the ``superseded`` column.

    No payloads are fetched. Payload URIs left unreferenced by compaction are written to ``<output>-freed``.
    """
    latest_df = materialize(get_latest_envelopes(envelopes))
    latest_df.drop("superseded").write.partitionBy("topic").parquet(output)
    write_table(find_freed_pointers(envelopes, latest_df), f"{output}-freed")
    return latest_df


def plan_garbage_collection(
    envelopes: DataFrame,
    blobs: DataFrame,
    output: str,
    grace: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the orphaned payloads and write the reclaimable ones as a deletion list. Nothing is deleted."""
    orphaned_df = materialize(find_orphaned_payloads(envelopes, blobs, grace))
    write_table(orphaned_df.filter("reclaimable").select("payload_uri"), output)
    return orphaned_df
