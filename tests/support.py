"""Shared test helpers."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from termtide.operators.joins import BROADCAST_BYTES_KEY
from termtide.plans import sql
from termtide.sources.dataset import TABLES
from termtide.sources.tables import LogTable

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
NO_BROADCAST = {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def data_dir(scale: str) -> str:
    """Return the dataset path under ``TEST_DATA_DIR`` for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(dataset_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(dataset_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{actual_col.name} is {actual_col.type}, not {expected_col.type}"
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sortable_fields
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-15,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def collect_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, rounding floats to nine decimal places."""
    return normalize_rows(table.select(*(columns or table.columns)).collect())


def normalize_rows(records: Iterable[tuple]) -> list[tuple]:
    """Round floats and sort records to match the output of ``collect_rows``."""
    rounded = [
        tuple(
            round(value, 9) if isinstance(value, float) else value for value in record
        )
        for record in records
    ]
    return sorted(
        rounded, key=lambda record: [(value is not None, value) for value in record]
    )


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def split_terms(text: str | None) -> list[str]:
    """Tokenize text into terms in pure Python."""
    tokens = re.split(r"[ \t-\r]", (text or "").lower())
    return [
        term
        for term in (
            re.sub(r"\A[^a-z0-9]+|[^a-z0-9]+\Z", "", token) for token in tokens
        )
        if term
    ]


def reference_scores(messages: Iterable[tuple]) -> list[tuple]:
    """Compute ``(seq, doc_key, term, tf_idf)`` rows from ``(seq, doc_key, text)`` messages in arrival order."""
    doc_freqs: Counter[str] = Counter()
    scores = []
    for n_docs, (seq, doc_key, text) in enumerate(messages, start=1):
        term_counts = Counter(split_terms(text))
        doc_freqs.update(term_counts.keys())
        for term, count in term_counts.items():
            scores.append(
                (
                    seq,
                    doc_key,
                    term,
                    count
                    / max(term_counts.values())
                    * math.log(n_docs / doc_freqs[term]),
                )
            )
    return normalize_rows(scores)


def write_files(root: Path, contents: dict[str, bytes]) -> str:
    """Write files under ``root`` and return the directory path."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_files(root: Path) -> dict[str, bytes]:
    """Return the contents of all files under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def normalized_weight_matrix(dataset_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the keys of a dataset's current documents and a dense weight matrix with L2-normalized rows."""
    weights = run_sql(
        dataset_dir,
        f"{sql.WEIGHTS} SELECT doc_key, term, weight FROM weights WHERE weight > 0",
    )
    keys, terms = (
        weights[name].combine_chunks().dictionary_encode()
        for name in ("doc_key", "term")
    )
    matrix = np.zeros((len(keys.dictionary), len(terms.dictionary)))
    matrix[keys.indices.to_numpy(), terms.indices.to_numpy()] = weights[
        "weight"
    ].to_numpy()
    return keys.dictionary.to_pylist(), matrix / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )


@contextmanager
def failing_at(
    table: LogTable, failure: type[Exception] = ConnectionError
) -> Iterator[None]:
    """Simulate a process crash on ``table.write`` and assert that the block raises ``failure``."""
    with mock.patch.object(
        table, "write", side_effect=ConnectionError("lost")
    ), pytest.raises(failure, match="lost"):
        yield
