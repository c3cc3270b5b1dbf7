"""Test multiset fingerprints against a pure Python reference implementation."""

import hashlib
import struct

import pytest
from pyspark.sql import functions as F

from termtide.llm.fingerprints import (
    add,
    delete,
    compute_fingerprint,
    insert,
    estimate_similarity,
    with_fingerprint,
)
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.support import normalize_rows, collect_rows


def reference_fingerprint(text):
    lanes = [0] * 624
    for paragraph in filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    ):
        digest = struct.unpack(">16I", hashlib.sha512(paragraph.encode()).digest())
        for lane, value in [
            *enumerate(digest),
            *((16 + 32 * n + digest[4 + n] % 32, digest[n]) for n in range(4)),
        ]:
            lanes[lane] += value
        if leading_zero_pairs := sum(
            digest[8] < 4**exponent for exponent in range(1, 16)
        ):
            lanes[144 + 32 * (leading_zero_pairs - 1) + digest[9] % 32] += digest[10]
    while len(lanes) > 144 and lanes[-1] % 2**32 == 0:
        lanes.pop()
    return "".join(f"{lane % 2**32:08x}" for lane in lanes)


def evaluate(spark, *columns):
    return list(spark.range(1, numPartitions=1).select(*columns).first())


@pytest.mark.parametrize("records", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_fingerprints_every_row_without_python_udfs(spark, records):
    result_df = with_fingerprint(documents(spark, records))
    assert collect_rows(result_df, "doc_id", "fingerprint", "id") == normalize_rows(
        (doc_id, reference_fingerprint(text), "id") for doc_id, text in records
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_ignores_order_but_not_multiplicity(spark):
    texts = ["a\nb", " b\r\n\na\n", "a\nb\nb"]
    original, reordered, with_duplicate = evaluate(
        spark, *(compute_fingerprint(F.lit(text)) for text in texts)
    )
    assert original == reordered != with_duplicate


def test_insert_and_delete_update_fingerprint_incrementally(spark):
    fingerprint = F.lit(reference_fingerprint("a\nb\nc"))
    absent_paragraph = F.lit("z")
    assert evaluate(
        spark,
        insert(fingerprint, F.lit("d\na")),
        delete(fingerprint, F.lit("c\na")),
        insert(delete(fingerprint, absent_paragraph), absent_paragraph),
        add(fingerprint, fingerprint),
        insert(F.lit(None).cast("string"), absent_paragraph),
    ) == [
        reference_fingerprint("a\na\nb\nc\nd"),
        reference_fingerprint("b"),
        reference_fingerprint("a\nb\nc"),
        reference_fingerprint("a\nb\nc\n" * 2),
        None,
    ]


def test_similarity_decreases_as_more_paragraphs_differ(spark):
    lines = generate_text(1, 144).split("\n")
    replacements = generate_text(2, 144).split("\n")
    fingerprints = [
        F.lit(
            reference_fingerprint(
                "\n".join(replacements[:n_changed] + lines[n_changed:])
            )
        )
        for n_changed in (0, 1, 4, 12)
    ]
    identical, similar, dissimilar, unrelated = evaluate(
        spark, *(estimate_similarity(fingerprints[0], fp) for fp in fingerprints)
    )
    assert 1 == identical > similar > 0.7 > dissimilar > 0.3 > unrelated == 0
    empty = F.lit(reference_fingerprint(""))
    assert evaluate(
        spark,
        estimate_similarity(empty, empty),
        estimate_similarity(empty, fingerprints[0]),
    ) == [1, 0]


@pytest.mark.parametrize("size", [300, 600, 30_000])
def test_similarity_approximates_jaccard_for_long_texts(spark, size):
    offsets = [0, size // 30, size // 3, size]
    texts = [
        (offset, "\n".join(f"Paragraph {offset + i}" for i in range(size)))
        for offset in offsets
    ]
    fingerprints = [
        F.lit(fp)
        for _, fp in collect_rows(
            with_fingerprint(documents(spark, texts)), "doc_id", "fingerprint"
        )
    ]
    identical, similar, dissimilar, unrelated = evaluate(
        spark, *(estimate_similarity(fingerprints[0], fp) for fp in fingerprints)
    )
    assert 1 == identical > similar > dissimilar > unrelated == 0
    assert (similar, dissimilar) == pytest.approx((29 / 31, 1 / 2), abs=0.15)
