"""TF-IDF over the current corpus, which consists of the latest text for each document key.

Results are independent of arrival order and duplicate deliveries. A term's weight in a document is
``tf * ln(corpus size / document frequency)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termtide.operators.blocks import BLOCK_COLUMN, RangeBlocks
from termtide.operators.ranking import desc_rounded, latest_per_key, top_per_group
from termtide.operators.scoring import explode_term_counts, explode_terms, idf

# Grouping by these columns aggregates per document without a shuffle.
DOCUMENT_KEY_COLUMNS = ("seq", BLOCK_COLUMN)


def filter_document_versions(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null key and text. A null text is neither an update nor a delete."""
    return messages.select("doc_key", "seq", "text").filter(
        "doc_key IS NOT NULL AND text IS NOT NULL"
    )


def get_latest_documents(messages: DataFrame) -> DataFrame:
    """Return the ``doc_key``, ``seq`` and ``text`` of each document's latest version."""
    return latest_per_key(filter_document_versions(messages))


def l2_normalize(weights: DataFrame, vector_keys: Sequence[str]) -> DataFrame:
    """Keep each vector's positive ``weight`` values and L2-normalize them, so dot products are cosine similarities."""
    norm = F.sqrt(
        F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*vector_keys))
    )
    return weights.filter(F.col("weight") > 0).withColumn(
        "weight", F.col("weight") / norm
    )


class Corpus:
    """Documents with ``doc_key``, ``text`` and a unique ``seq``, range-partitioned into blocks.

    Postings stay in their document's block. Term statistics are sent to the blocks containing the term, so
    even the most frequent term costs only one row per block. With ``number_by_key``, ``seq`` is replaced by
    the rank of ``doc_key`` and can be compared in place of the key. With ``block_bytes``, the total text size
    is computed first, and enough blocks are used to keep their average size within that limit.
    """

    def __init__(
        self,
        documents: DataFrame,
        number_by_key: bool = False,
        block_bytes: int | None = None,
    ):
        min_blocks = 1
        if block_bytes:
            min_blocks += (
                documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            ) // block_bytes
        self.blocks = RangeBlocks.cut(
            documents, ["doc_key" if number_by_key else "seq"], min_blocks
        )
        self.documents = self.blocks.distribute(documents)
        if number_by_key:
            self.documents = self.documents.withColumn("seq", self.blocks.row_number())
        self.size = self.blocks.total

    def postings(self) -> DataFrame:
        """Return one row per document and distinct term, with ``term_count``, ``tf`` and the length ``n_terms``."""
        return explode_term_counts(self.documents)

    def frequencies(self) -> DataFrame:
        """Return each term's corpus-wide document frequency ``df``, once per block containing the term."""
        counts = self.blocks.count(
            explode_terms(self.documents), "term", ids=["seq", "doc_key"]
        )
        return counts.select(
            "term",
            BLOCK_COLUMN,
            F.sum("inside").over(Window.partitionBy("term")).alias("df"),
        )

    def weights(self, frequencies: DataFrame | None = None) -> DataFrame:
        """Return the postings with ``df`` and ``weight``. Pass ``frequencies`` to avoid recomputing them."""
        frequencies = self.frequencies() if frequencies is None else frequencies
        postings = self.blocks.join(self.postings(), frequencies, "term")
        return postings.withColumn("weight", F.col("tf") * idf(self.size))

    def unit_weights(self, frequencies: DataFrame | None = None) -> DataFrame:
        """Return each document's positive weights, L2-normalized."""
        return l2_normalize(self.weights(frequencies), DOCUMENT_KEY_COLUMNS)

    def keywords(self, n: int) -> DataFrame:
        """Return each document's top ``n`` terms by positive weight, breaking ties by term descending."""
        positive = (
            self.weights()
            .filter(F.col("weight") > 0)
            .select(*DOCUMENT_KEY_COLUMNS, "doc_key", "term", "weight")
        )
        return top_per_group(
            positive, DOCUMENT_KEY_COLUMNS, [desc_rounded("weight"), F.desc("term")], n
        )
