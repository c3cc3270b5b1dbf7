"""Test Elias-Fano sequences against NumPy arrays, and the sharded model against an exact-count reference."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtide.llm import language_model, queries
from termtide.llm.elias_fano import EliasFano
from termtide.llm.language_model import NgramModel
from tests.llm.brute_force import TrigramModel
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import data_dir, read_files, collect_rows

VALUES = st.integers(0, 300) | st.integers(0, 2**62)


@settings(deadline=None)
@given(st.lists(VALUES).map(sorted), st.lists(VALUES))
def test_elias_fano_lookup_and_successor_match_numpy(values, extra_targets):
    values, targets = np.array(values, np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successor(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_saved_sharded_model_matches_exact_count_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "_PART_TOKENS", 1)
    train_docs = [
        (seed, generate_text(seed % 25, 60)) for seed in range(40)
    ] + EDGE_CASE_DOCS
    eval_docs = [*train_docs, (50, "Never seen ka lo"), (51, generate_text(51, 30_000))]
    model = NgramModel.fit(
        documents(spark, train_docs), str(tmp_path), discount=0.75, shard_tokens=2500
    )
    assert NgramModel.load(spark, str(tmp_path)) == model
    assert sum(map(len, read_files(tmp_path / "trie").values())) < 10 * model.n_tokens

    reference_model = TrigramModel((text for _, text in train_docs), 0.75)
    actual = model.score(documents(spark, eval_docs)).collect()
    assert len(actual) == len(eval_docs)
    for doc_id, *counts_and_base_score, score in actual:
        *expected, expected_score = reference_model.score(dict(eval_docs)[doc_id])
        assert counts_and_base_score == pytest.approx(expected, rel=1e-12)
        assert score == pytest.approx(expected_score, abs=0.01 * expected[0])
    with pytest.raises(FileExistsError):
        NgramModel.fit(documents(spark, train_docs), str(tmp_path))


def test_handles_empty_training_set_and_empty_input(spark, tmp_path):
    model = NgramModel.fit(documents(spark, []), str(tmp_path))
    assert collect_rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_docs(spark):
    scores = queries.language_model_scores(spark, data_dir("sf0.01")).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9
