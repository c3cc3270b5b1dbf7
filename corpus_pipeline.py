"""Turn raw documents into training tokens, removing toxic text, duplicate lines, near duplicates and benchmark leaks.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory with the labels and the benchmark.
Every stage but the last preserves its input columns, regardless of their names. The last reads only ``doc_id`` and
``text``. Texts are evaluated without truncation, and empty input produces empty output.

Null text is treated as empty but remains null. Only the SimHash stage drops such texts or duplicate rows, because
texts with no words form one cluster and identical rows form another. Where order matters, the smallest id takes
precedence, null ids sort last, and ties on id are broken by the text hash.

Stages are evaluated lazily, so each leaves a small Arrow batch size set on the session. ``run`` restores the setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm.arrays import release_memory
from termtide.llm.decontamination import find_contamination
from termtide.llm.frames import Workspace
from termtide.llm.line_dedup import LineIndex
from termtide.llm.queries import fit_toxicity, load_codec, read
from termtide.llm.simhash import drop_near_duplicates
from termtide.session import (
    limit_arrow_batches,
    small_arrow_batches,
    ensure_min_partitions,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity probability below 0.5."""
    _reset_stage_memory(spark)
    scored = fit_toxicity(spark, sf_dir).score(_wrap_documents(docs))
    return scored.filter(F.col("toxicity") < 0.5).select("document.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line, drop documents left blank as a result, and update ``n_chars``."""
    _reset_stage_memory(spark)
    deduped = LineIndex(_wrap_documents(docs), min_lines=1).delete_later_copies()
    deduped = deduped.filter(
        (F.col("n_deleted_lines") == 0) | F.col("text").rlike(r"\S")
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_deleted_lines") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField(
            "n_chars", length.cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(document.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster connected by SimHash Hamming distances of at most two."""
    _reset_stage_memory(spark)
    return drop_near_duplicates(ensure_min_partitions(docs), shingle_words=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    _reset_stage_memory(spark)
    flagged = find_contamination(
        _wrap_documents(docs), read(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, token count, and whether decoding reproduces its text."""
    _reset_stage_memory(spark)
    encoded = load_codec().round_trip(
        ensure_min_partitions(docs.select("doc_id", "text"))
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result as Parquet in the shared workspace."""
    docs = read(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    with small_arrow_batches(spark):
        for _, stage in STAGES:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
    return docs


def _reset_stage_memory(spark: SparkSession) -> None:
    """Limit Arrow batches and release memory. Stages share processes, so off-heap usage must not accumulate."""
    limit_arrow_batches(spark)
    release_memory()


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest the full row in ``document`` so that outputs cannot overwrite its columns."""
    return ensure_min_partitions(docs).select(
        "doc_id", "text", F.struct("*").alias("document")
    )
