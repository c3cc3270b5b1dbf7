"""Discover the objects under a path and record them in a manifest for the load job."""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termtide import schemas
from termtide.functions.uris import is_valid_filter
from termtide.operators.blocks import RangeBlocks
from termtide.operators.inventory import match_requests, parse_requests
from termtide.operators.joins import join_skewed
from termtide.session import run_concurrently
from termtide.sources.folders import Folder
from termtide.sources.objects import ROOT_PATTERN, ObjectStore
from termtide.sources.scratch import ScratchFolder
from termtide.sources.tables import LogTable

_INVALID_REQUESTS_SCHEMA = (
    "run_id BIGINT, source_path STRING, key_filter STRING, reason STRING"
)
_MAX_CONCURRENT_LISTINGS = 8
_PAGE_SIZE = 256


class Manifest(LogTable):
    """Log of discovered objects, with the URI as both message key and value."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.URIS)

    def announce(self, objects: DataFrame, after: int = 0) -> int:
        """Append each distinct ``uri``, continuing the sequence in URI order, and return the last ``seq``.

        To continue another manifest's sequence, pass its last ``seq`` as ``after``.
        """
        blocks = RangeBlocks.cut(objects, ["uri"])
        last_seq = after
        if self.deliveries():
            last_seq = max(after, self.read().agg(F.max("seq")).first()[0] or 0)
            if not blocks.total:
                return last_seq
        numbered = blocks.distribute(objects.select("uri")).withColumn(
            "seq", blocks.row_number(after=last_seq)
        )
        self.write(numbered.withColumn("doc_key", F.col("uri")), uuid.uuid4().hex)
        return last_seq + blocks.total


def find_objects(
    spark: SparkSession, store: ObjectStore, path: str, key_filter: str = ""
) -> DataFrame:
    """List the objects under a path whose key contains a match for a Java regex, without reading their content.

    The path is a plain prefix, so ``s3://b/corpus`` also matches ``s3://b/corpus-old/``. The filter is not
    applied to the scheme or bucket.
    """
    path_match = re.fullmatch(rf"({ROOT_PATTERN})(?:/(.*))?", path, re.DOTALL)
    if path_match is None:
        raise ValueError(
            f"not a path such as s3://bucket/prefix or file:///folder/prefix: {path!r}"
        )
    if (
        not spark.range(1, numPartitions=1)
        .select(is_valid_filter(F.lit(key_filter)))
        .first()[0]
    ):
        raise ValueError(f"not a regular expression: {key_filter!r}")
    root = f"{path_match[1]}/"
    listing = store.list(spark, root + (path_match[2] or ""))
    return listing.filter(F.substr("uri", F.lit(len(root) + 1)).rlike(key_filter))


def discover(
    spark: SparkSession,
    store: ObjectStore,
    path: str,
    output: str,
    key_filter: str = "",
    resend: bool = False,
) -> Manifest:
    """Append discovered objects to the manifest at ``output``, skipping existing entries unless ``resend`` is set."""
    manifest = Manifest(spark, output)
    listing = find_objects(spark, store, path, key_filter)
    if not resend:
        listing = listing.join(
            manifest.read().select("uri").distinct(), "uri", "left_anti"
        )
    manifest.announce(listing)
    return manifest


def discover_per_request(
    store: ObjectStore, requests: DataFrame, output: str
) -> DataFrame:
    """List the path of each new request, and return all manifest entries so far with their ``run_id``.

    Each request gets a manifest at ``<output>/run_id=<id>`` that continues the previous manifest's sequence, so
    ``output`` forms a single log in request order. Invalid requests are written to ``<output>-errors``.
    """
    spark = requests.sparkSession
    folder = Folder(requests.sparkSession, output)
    folder.create()
    parsed = parse_requests(requests)
    errors = LogTable(spark, f"{output}-errors", _INVALID_REQUESTS_SCHEMA)
    invalid = parsed.filter(F.col("reason").isNotNull()).join(
        errors.read(), "run_id", "left_anti"
    )
    if not invalid.isEmpty():
        errors.write(invalid, uuid.uuid4().hex)

    def read_manifests() -> DataFrame:
        return (
            spark.read.schema(f"{schemas.URIS}, run_id BIGINT")
            .parquet(output)
            .drop("delivery")
        )

    def list_objects(request: Row) -> None:
        listings[request.run_id] = find_objects(
            spark, store, request.source_path, request.key_filter
        )

    def get_manifest(request: Row) -> Manifest:
        return Manifest(spark, f"{output}/run_id={request.run_id}")

    listings = {}
    last_seq = read_manifests().agg(F.max("seq")).first()[0] or 0
    valid = parsed.filter(F.col("reason").isNull()).orderBy("run_id").toLocalIterator()
    for batch in batched(
        (req for req in valid if not get_manifest(req).deliveries()),
        _MAX_CONCURRENT_LISTINGS,
    ):
        run_concurrently(spark, *(partial(list_objects, request) for request in batch))
        for request in batch:
            last_seq = get_manifest(request).announce(
                listings.pop(request.run_id), after=last_seq
            )
    return read_manifests()


def with_run_id(df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Add the ``run_id`` under which ``discover_per_request`` recorded each row's ``seq``.

    Each request has contiguous sequence numbers, so this is a range join against a small lookup table.
    """
    page = F.expr(f"seq DIV {_PAGE_SIZE}").alias("_page")
    ranges = manifest_df.groupBy(page, "run_id").agg(
        F.min("seq").alias("_first"), F.max("seq").alias("_last")
    )
    joined = join_skewed(df.select("*", page), ranges, ["_page"], spread_by=df.columns)
    return joined.filter("seq BETWEEN _first AND _last").select(*df.columns, "run_id")


def discover_from_inventory(
    inventory: DataFrame, requests: DataFrame, output: str
) -> DataFrame:
    """Match requests against a single inventory, and return ``run_id``, ``output_topic`` and ``uri``.

    Each topic's manifest is written to ``<output>/topic=<name>``. Invalid requests are written to
    ``<output>-errors`` and do not block valid ones.
    """
    spark = inventory.sparkSession
    with ScratchFolder(spark) as scratch:
        parsed = scratch.materialize(parse_requests(requests))
        invalid = parsed.filter(F.col("reason").isNotNull())
        invalid.select(*requests.columns, "reason").write.parquet(f"{output}-errors")

        matches = scratch.materialize(
            match_requests(inventory, parsed).select("run_id", "output_topic", "uri")
        )
        blocks = RangeBlocks.cut(matches, ["output_topic", "run_id", "uri"])
        message_columns = {
            "seq": blocks.row_number(),
            "doc_key": F.col("uri"),
            "topic": F.col("output_topic"),
        }
        manifests = (
            blocks.distribute(matches)
            .withColumns(message_columns)
            .select(*message_columns, *matches.columns)
        )
        manifests.write.partitionBy("topic").parquet(output)
    return spark.read.schema(matches.schema).parquet(output).select(*matches.columns)
