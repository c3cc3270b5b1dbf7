"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.llm.brute_force import Document

SYLLABLES = "ka lo mi ne ru sa te vo dé ün".split()
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "id version block result found_0 copies verdict document fingerprint score matches n_tokens _salt".split()


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate sentences of short common words and longer rare ones, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 4])))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


# Covers null, empty, blank and very long texts, special characters, null and negative IDs, and a duplicate row.
EDGE_CASE_DOCS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "one"),
    (9005, "ÉCOLE İ 語😀 \x00\x1c\x85 a\vb <|endoftext|> it's  two\r\n"),
    (9006, generate_text(9001, 30_000)),
    (None, generate_text(9002, 40)),
    (-5, generate_text(9003, 40)),
    (9007, generate_text(9004, 40)),
    (9007, generate_text(9004, 40)),
]


def documents(spark: SparkSession, records: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test name collisions. Each holds its own name."""
    docs = spark.createDataFrame(list(records), "doc_id BIGINT, text STRING")
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
