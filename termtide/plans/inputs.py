"""Inputs and settings shared across queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.functions.uris import object_uri
from termtide.operators.corpus import Corpus, get_latest_documents
from termtide.operators.scoring import OnlineScorer, filter_keyed_messages
from termtide.session import ensure_min_partitions
from termtide.sources.dataset import read_table
from termtide.sources.folders import Folder
from termtide.sources.objects import MirrorStore, TableStore
from termtide.sources.payloads import PayloadStore
from termtide.sources.scratch import ScratchFolder

OUTPUT_DIR = "spark.termtide.outputDir"

LIBRARY_PATH = "s3://library.example/"
CORPUS_PATH = "s3://library.example/corpus/"
TEXT_FILES = r"\.txt$"
MAX_INLINE_BYTES = 4096
LAST_WEEK = datetime(2024, 3, 25, tzinfo=UTC)

# Output topics of the two loaders.
TEXTS = "texts"
DOCUMENTS = "documents"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return an unused path for a query's tables or model.

    The path is under ``spark.termtide.outputDir``. If that is not set, it is in the shared scratch directory
    and exists only for the lifetime of the application.
    """
    output_dir = spark.conf.get(OUTPUT_DIR, None)
    if not output_dir:
        return ScratchFolder(spark).path(name)
    folder = Folder(spark, output_dir)
    if name in folder.names():
        raise ValueError(f"{output_dir} already holds {name}")
    return f"{folder.uri}/{name}"


def new_payload_store(
    spark: SparkSession, max_bytes: int = MAX_INLINE_BYTES
) -> PayloadStore:
    """Create an empty payload store alongside the query's output tables."""
    return PayloadStore(new_output_path(spark, "payloads"), max_bytes)


def bucket_store(spark: SparkSession, data_dir: str) -> MirrorStore:
    """Unpack the dataset's buckets into a file-backed store in the shared scratch directory."""
    objects = read_table(spark, data_dir, "bucket_objects")
    return unpack_objects(objects.select(object_uri().alias("uri"), "content"))


def packed_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Return a store that reads objects directly from the ``bucket_objects`` table."""
    return TableStore(
        read_table(spark, data_dir, "bucket_objects").withColumn("uri", object_uri())
    )


def blob_store(spark: SparkSession, data_dir: str) -> MirrorStore:
    """Unpack the dataset's offloaded payloads into a file-backed store in the shared scratch directory."""
    blobs = read_table(spark, data_dir, "payload_blobs")
    return unpack_objects(blobs.select(F.col("payload_uri").alias("uri"), "content"))


def blob_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URI, write time and size (``n_bytes``) of each offloaded payload in the dataset."""
    blobs = read_table(spark, data_dir, "payload_blobs")
    return blobs.select(
        "payload_uri",
        "written_at",
        F.octet_length("content").cast("long").alias("n_bytes"),
    )


def read_topic_envelopes(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the message envelopes for a topic."""
    return read_table(spark, data_dir, "envelope_messages").filter(
        F.col("topic") == topic
    )


def read_text_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text messages that have a document key."""
    return filter_keyed_messages(read_table(spark, data_dir, "text_messages"))


def text_scorer(spark: SparkSession, data_dir: str) -> OnlineScorer:
    """Create an online TF-IDF scorer over the full text message log."""
    return OnlineScorer(
        read_text_arrivals(spark, data_dir).select("seq", "doc_key", "text")
    )


def read_latest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest text for each key."""
    return get_latest_documents(read_table(spark, data_dir, "text_messages"))


def current_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Build a corpus from the latest text for each key."""
    return Corpus(read_latest_texts(spark, data_dir))


def unpack_objects(objects: DataFrame) -> MirrorStore:
    """Write the ``content`` of each ``uri`` to a new file-backed store in the shared scratch directory."""
    store = MirrorStore(ScratchFolder(objects.sparkSession).path("objects"))
    store.put(ensure_min_partitions(objects))
    return store
