"""Queries that run each operator on a dataset's ``documents`` table and return a compact result per document.

A dataset directory also contains ``labels`` (``doc_id``, ``toxic``) and ``benchmark`` (``item_id``, ``text``) tables.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm.bpe import BytePairCodec
from termtide.llm.decontamination import find_contamination
from termtide.llm.language_model import NgramModel
from termtide.llm.line_dedup import LineIndex
from termtide.llm.quality import QualityModel
from termtide.llm.simhash import near_duplicate_groups
from termtide.llm.substring_dedup import remove_repeats
from termtide.llm.token_shards import TokenShards
from termtide.llm.toxicity import ToxicityModel
from termtide.plans.inputs import new_output_path
from termtide.session import ensure_min_partitions

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold() -> Column:
    """Hash ``doc_id`` into one of five folds. Models train on four and hold out the fifth for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec with a 50,000-token vocabulary."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out fold 0."""
    return ToxicityModel.fit(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(fold() != 0),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report details of each document's best match."""
    flagged = find_contamination(
        ensure_min_partitions(read(spark, data_dir, "documents")),
        read(spark, data_dir, "benchmark"),
    )
    best_match = F.get("matches", 0)
    match_columns = (
        best_match[name].alias(name)
        for name in ("item_id", "overlap", "cosine", "answer_found")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.array_size("matches").cast("long").alias("n_items"),
        *match_columns,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = fit_toxicity(spark, data_dir).score(
        ensure_min_partitions(read(spark, data_dir, "documents"))
    )
    return scored.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "log_ratio",
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back and summarise each slot."""
    output_path = new_output_path(spark, "token-shards")
    shards = TokenShards.write(
        read(spark, data_dir, "documents"), output_path, load_codec(), key="epoch-0"
    )
    return (
        shards.read(spark)
        .withColumn("ids_sha256", F.sha2("token_ids", 256))
        .drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weakly supervised quality model on all documents and return a score and ``keep`` flag for each."""
    docs = read(spark, data_dir, "documents")
    scored = QualityModel.fit(docs).score(ensure_min_partitions(docs))
    quality = F.col("quality")
    return scored.select(
        "doc_id", quality.alias("score"), (quality >= 0.5).alias("keep"), "weak_label"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(
        ensure_min_partitions(read(spark, data_dir, "documents")),
        shingle_words=3,
        radius=2,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and runs of lines from the documents, keeping the first occurrence."""
    docs = ensure_min_partitions(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return LineIndex(docs, min_lines=1).delete_later_copies()


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remainder."""
    return remove_repeats(read(spark, data_dir, "documents"), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log10 probabilities from a model trained with fold 1 held out."""
    docs = read(spark, data_dir, "documents")
    model = NgramModel.fit(
        docs.filter(fold() != 1), new_output_path(spark, "ngram-model")
    )
    return model.score(docs).select(
        "doc_id",
        (fold() == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    tokenized = load_codec().round_trip(
        ensure_min_partitions(read(spark, data_dir, "documents"))
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
