"""Round-trip tests for writing and reading token shards."""

import os
import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

from termtide.llm import queries
from termtide.llm.feistel import FeistelPermutation
from termtide.llm.token_shards import MANIFEST_FILE, TokenShards
from tests.llm.brute_force import id_sort_key
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, read_files, collect_rows

CORPUS = [(seed, generate_text(seed, 5 * seed)) for seed in range(30)] + EDGE_CASE_DOCS
SHARD_OPTIONS = {"key": "test", "sequence_length": 100, "shard_sequences": 128}
SEPARATOR_TOKEN_ID = 50_256


@pytest.fixture(scope="module")
def codec():
    return queries.load_codec()


@pytest.fixture(scope="module")
def folder(spark, codec, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards")
    TokenShards.write(
        documents(spark, CORPUS), str(shard_dir), codec, **SHARD_OPTIONS, turns=2
    )
    return shard_dir


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(permutation.backward(slots)) == list(range(size))
    with pytest.raises(ValueError, match="only numbers"):
        permutation.forward(np.array([size]))


def test_permutations_are_uncorrelated_with_input_and_each_other():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert np.corrcoef([indices, first, second]) == pytest.approx(np.eye(3), abs=0.05)


def test_shards_store_each_token_once_at_fixed_stride(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    sorted_docs = sorted(CORPUS, key=lambda doc: id_sort_key(doc[0]))
    expected_tokens = [
        token
        for _, text in sorted_docs
        for token in (*tokenizer.encode(text or "").ids, SEPARATOR_TOKEN_ID)
    ]

    files, actual_tokens = read_files(folder), []
    for row in (
        TokenShards.open(spark, str(folder))
        .read(spark)
        .orderBy("sequence_id")
        .collect()
    ):
        assert (
            files[f"shard-{row.shard:08d}.bin"][row.byte_offset :][:200]
            == row.token_ids
        )
        token_ids = np.frombuffer(row.token_ids, "<u2").tolist()
        assert set(token_ids[row.n_tokens :]) <= {SEPARATOR_TOKEN_ID}
        actual_tokens += token_ids[: row.n_tokens]
    assert actual_tokens == expected_tokens


def test_reading_resumes_at_any_slot(spark, folder):
    shards = TokenShards.open(spark, str(folder))
    all_sequences = np.concatenate(list(shards.batches()))
    assert (
        np.concatenate(list(shards.batches(first_slot=201))) == all_sequences[201:]
    ).all()
    assert collect_rows(shards.read(spark, first_slot=201), "slot") == list(
        zip(range(201, len(all_sequences)))
    )


def test_resumed_write_produces_identical_files_with_different_partitioning(
    spark, configure, codec, folder, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partial_dir = shutil.copytree(
        folder, tmp_path / "begun", ignore=shutil.ignore_patterns("*[135].bin")
    )
    TokenShards.write(
        documents(spark, CORPUS[::-1]),
        str(partial_dir),
        codec,
        **SHARD_OPTIONS,
        turns=1,
    )
    assert read_files(partial_dir) == read_files(folder)
    with pytest.raises(FileExistsError):
        TokenShards.write(
            documents(spark, CORPUS[:3]), str(partial_dir), codec, **SHARD_OPTIONS
        )


def test_empty_input_writes_no_shards(spark, codec, tmp_path):
    assert (
        TokenShards.write(documents(spark, []), str(tmp_path), codec, **SHARD_OPTIONS)
        .read(spark)
        .isEmpty()
    )
    assert list(read_files(tmp_path)) == [MANIFEST_FILE]


def test_query_returns_one_row_per_slot(spark):
    slots = queries.training_shards(spark, data_dir("sf0.001")).toPandas()
    assert sorted(slots.slot) == sorted(slots.sequence_id) == list(range(len(slots)))
    assert (slots.n_tokens < 2048).sum() <= 1 < len(slots)
