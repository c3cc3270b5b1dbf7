"""Score documents with a corpus-wide trigram model, stored as Elias-Fano tries in memory-mapped shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtide.llm.array_files import load_arrays, save_arrays
from termtide.llm.frames import Columns, Workspace, apply_per_group, text_bytes
from termtide.llm.ngram_tasks import (
    RESOLVED_BLOCKS_SCHEMA,
    PACKET_SCHEMA,
    SCORES_SCHEMA,
    TOKENIZED_BLOCKS_SCHEMA,
    PENDING_BLOCKS_SCHEMA,
    ModelShards,
    split_blocks,
)
from termtide.session import ensure_min_partitions
from termtide.sources.folders import Folder

_BLOCK_BYTES = 3 << 20
_PART_TOKENS = 1_000_000
# Split the largest shuffles into this many passes to limit peak shuffle disk usage.
_TURNS = 2


@dataclass(frozen=True)
class NgramModel:
    """Word trigram model, interpolated by absolute discounting with bigrams and add-0.5 smoothed unigrams.

    Text is split on ASCII whitespace, A-Z is lowercased, and words are identified by a 64-bit hash. An end token
    is appended to every document, so a null or empty text has exactly one token. Duplicate rows are all counted,
    and only ``text`` and ``doc_id`` are read. N-grams are never pruned or collected to the driver.
    """

    shards: ModelShards
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        discount: float = 0.9,
        shard_tokens: int = 600_000,
    ) -> NgramModel:
        """Count all texts into a new folder that every executor reaches, with one trie per ``shard_tokens``.

        A model of no texts knows no word and gives every text the score 0.
        """
        spark = docs.sparkSession
        model_dir = Folder(docs.sparkSession, folder)
        if model_dir.names():
            raise FileExistsError(f"{folder} is not empty")
        if not 0 < discount < 1:
            raise ValueError("the discount lies between 0 and 1")

        with Workspace(spark) as workspace, Workspace(spark) as tokenized_workspace:
            blocks, n_tokens, n_block_words = _tokenize_into_blocks(
                docs, tokenized_workspace
            )
            shards = ModelShards(
                model_dir.uri,
                n_block_words // shard_tokens + 1,
                n_tokens // shard_tokens + 1,
                discount,
            )
            word_counts = blocks.select("block", "words").mapInArrow(
                partial(shards.deal_words, with_counts=True), PACKET_SCHEMA
            )
            sizes = workspace.materialize(
                _apply_per_shard(
                    word_counts, shards.word_shards, shards.save_words, "size BIGINT"
                )
            )
            (n_words,) = sizes.agg(F.sum("size")).first()

            blocks = _resolve_vocab_entries(
                blocks, tokenized_workspace, workspace, shards, parts=1, ids_only=True
            )
            trigram_counts = blocks.mapInArrow(shards.deal_counts, PACKET_SCHEMA)
            successor_counts = _apply_per_shard(
                trigram_counts,
                shards.trie_shards,
                shards.save_trie,
                "shard BIGINT, parcel BINARY",
            )
            workspace.materialize(
                _apply_per_shard(
                    successor_counts,
                    shards.word_shards,
                    shards.save_successors,
                    "size BIGINT",
                )
            )

        sizes = np.array([shards.word_shards, shards.trie_shards, n_tokens, n_words])
        save_arrays(
            f"{model_dir.uri}/model.arrow",
            {"sizes": sizes, "discount": np.array([discount])},
        )
        return cls(shards, n_tokens, n_words)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model from a folder written by a completed ``fit``."""
        uri = Folder(spark, folder).uri
        metadata = load_arrays(f"{uri}/model.arrow")
        word_shards, trie_shards, n_tokens, n_words = metadata["sizes"].tolist()
        return cls(
            ModelShards(uri, word_shards, trie_shards, metadata["discount"].item()),
            n_tokens,
            n_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per input row, including rows with a null id. Empty input gives an empty result.

        The columns are ``doc_id``, ``n_tokens``, the number of in-vocabulary tokens (``n_known``), and the document's
        log10 probability under the unigram model (``unigram_score``) and the full model (``score``).
        """
        shards = self.shards
        output_workspace = Workspace(docs.sparkSession)
        with Workspace(docs.sparkSession) as workspace, Workspace(
            docs.sparkSession
        ) as tokenized_workspace:
            blocks, n_tokens, _ = _tokenize_into_blocks(docs, tokenized_workspace)
            # Any task can open any shard, so salt each shard's lookups when the input exceeds the training corpus.
            parts = max(1, round(n_tokens / max(self.n_tokens, _PART_TOKENS)))
            blocks = _resolve_vocab_entries(
                blocks, tokenized_workspace, workspace, shards, parts, ids_only=False
            )

            responses = []
            for start, end in pairwise(
                sorted(
                    {
                        shards.trie_shards * pass_index // _TURNS
                        for pass_index in range(_TURNS + 1)
                    }
                )
            ):
                requests = blocks.mapInArrow(
                    partial(shards.ask_trigrams, shards=range(start, end)),
                    PACKET_SCHEMA,
                )
                responses.append(
                    workspace.materialize(
                        _query_shards(requests, parts, shards.answer_trigrams)
                    )
                )
            score_fn = partial(shards.score_block, unigram=self._unigram_probabilities)
            return _apply_responses(
                blocks,
                reduce(DataFrame.union, responses),
                score_fn,
                SCORES_SCHEMA,
                output_workspace,
            )

    def _unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))


def _tokenize_into_blocks(
    docs: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int, int]:
    """Return the tokenized blocks, the total token count, and the sum of the per-block distinct word counts."""
    texts = ensure_min_partitions(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    )
    blocks = workspace.materialize(
        texts.mapInArrow(
            partial(split_blocks, block_bytes=_BLOCK_BYTES), TOKENIZED_BLOCKS_SCHEMA
        )
    )
    n_tokens, n_block_words = blocks.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return blocks, n_tokens or 0, n_block_words or 0


def _resolve_vocab_entries(
    blocks: DataFrame,
    source: Workspace,
    target: Workspace,
    shards: ModelShards,
    parts: int,
    ids_only: bool,
) -> DataFrame:
    """Replace each block's words with vocabulary entries and materialize in ``target``. Deletes ``source``."""
    with Workspace(blocks.sparkSession) as staging:
        requests = blocks.select("block", "words").mapInArrow(
            partial(shards.deal_words, with_counts=False), PACKET_SCHEMA
        )
        entries = staging.materialize(
            _query_shards(
                requests, parts, partial(shards.answer_words, ids_only=ids_only)
            )
        )
        pending_blocks = staging.materialize(
            blocks.mapInArrow(shards.forget_words, PENDING_BLOCKS_SCHEMA)
        )
        source.remove()
        return _apply_responses(
            pending_blocks,
            entries,
            shards.attach_entries,
            RESOLVED_BLOCKS_SCHEMA,
            target,
        )


def _query_shards(
    requests: DataFrame, parts: int, lookup_fn: Callable[..., Iterable[Columns]]
) -> DataFrame:
    return apply_per_group(
        requests.withColumn("part", _block_partition_id(parts)),
        ["shard", "part"],
        lookup_fn,
        PACKET_SCHEMA,
    )


def _apply_per_shard(
    packets: DataFrame,
    n_shards: int,
    save_fn: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``save_fn`` for every shard, including shards that received no packets."""
    empty_packets = packets.sparkSession.range(n_shards).select(
        F.col("id").alias("shard"), F.lit(b"").alias("parcel")
    )
    return apply_per_group(
        packets.select("shard", "parcel").union(empty_packets),
        ["shard"],
        save_fn,
        schema,
    )


def _apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
    target: Workspace,
) -> DataFrame:
    """Cogroup each block with its responses, apply ``kernel``, and materialize the result in ``target``."""

    def run_pass(pass_index: int) -> DataFrame:
        left, right = (
            df.filter(_block_partition_id(_TURNS) == pass_index).groupBy("block")
            for df in (blocks, responses)
        )
        return target.materialize(
            left.cogroup(right).applyInArrow(
                lambda block, block_responses: kernel(block, block_responses), schema
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(_TURNS)))


def _block_partition_id(parts: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(parts))
