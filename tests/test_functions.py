"""Tests for column expressions on text, records, URIs and timestamps."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtide.functions.numbers import precise_log
from termtide.functions.records import decode_record, encode_record
from termtide.functions.text import (
    decode_text,
    has_terms,
    format_length_line,
    term_counts,
    terms,
)
from termtide.functions.times import utc_day, utc_hour
from termtide.functions.uris import (
    ancestor_folders,
    is_valid_filter,
    parent_folder,
    split_path,
    split_uri,
)
from tests.odd_rows import EDGE_CASE_RECORDS
from tests.support import split_terms

EXPECTED_TERMS = {
    "foo bar\tbaz  qux": ["foo", "bar", "baz", "qux"],
    "-foo b-ar baz_": ["foo", "b-ar", "baz"],
    "foo . bar": ["foo", "bar"],
    None: [],
    "": [],
    "  ...  ": [],
    "Café über naïve": ["caf", "ber", "naïve"],
    "日本語 текст": [],
    "a\u00a0b": ["a\u00a0b"],
    "a\vb": ["a", "b"],
    "Don't (x@y.org), $3.50!": ["don't", "x@y.org", "3.50"],
}

batches = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, values, data_type, *expressions):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    results = df.select(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def test_terms_are_tokenized_lowercased_and_trimmed(spark):
    assert evaluate(spark, EXPECTED_TERMS, "STRING", terms("value")) == list(
        EXPECTED_TERMS.values()
    )


def test_tokenization_is_locale_independent(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate(spark, ["TITLE naïve"], "STRING", terms("value")) == [
            ["title", "naïve"]
        ]
    finally:
        locale.setDefault(original_locale)


@batches
@given(
    st.lists(
        st.text("abAB1 \t\n\v\x1c\x85\u00a0_.-éİ\u212a🌙", max_size=30),
        min_size=60,
        max_size=60,
    )
)
def test_term_counts_match_python_reference(spark, texts):
    results = evaluate(
        spark, texts, "STRING", terms("value"), term_counts("value"), has_terms("value")
    )
    for text, (tokens, counts, has_tokens) in zip(texts, results):
        assert tokens == split_terms(text)
        assert sorted(counts) == sorted(Counter(tokens).items())
        assert has_tokens == bool(tokens)


def test_term_counts_do_not_truncate_long_text(spark):
    text = (
        " ".join(f"w{i % 50_000}" for i in range(200_000))
        + " "
        + "!" * 500_000
        + " last"
    )
    assert evaluate(spark, [text], "STRING", F.size(term_counts("value"))) == [50_001]


@batches
@given(st.lists(st.binary(max_size=12), min_size=100, max_size=100))
def test_invalid_bytes_become_replacement_characters(spark, values):
    decoded = evaluate(spark, values, "BINARY", decode_text(F.col("value")))
    assert decoded == [value.decode(errors="replace") for value in values]


@batches
@given(st.lists(st.text(max_size=20), min_size=50, max_size=50))
def test_records_round_trip_through_json(spark, texts):
    encoded = encode_record(F.col("value"))
    results = evaluate(spark, texts, "STRING", encoded, decode_record(encoded))
    assert [(json.loads(record), text) for record, text in results] == [
        ({"text": text}, text) for text in texts
    ]


def test_decode_record_requires_object_with_string_text_field(spark):
    decoded = evaluate(
        spark, EDGE_CASE_RECORDS, "BINARY", decode_record(F.col("value"))
    )
    assert [text for text in decoded if text is not None] == ["more é 🌙 members"]


def test_large_record_round_trips(spark):
    text = F.repeat(F.concat(F.col("id"), F.lit(" tide ")), 4_000_000)
    assert (
        spark.range(1).select(F.length(decode_record(encode_record(text)))).first()[0]
        == 28_000_000
    )


def test_precise_log_matches_decimal_reference(spark):
    values = [
        size / count for size in range(1, 130) for count in range(1, size + 1)
    ] + [2.0**62, 2.0**29 - 2.0**-24]
    results = evaluate(spark, values, "DOUBLE", precise_log(F.col("value")))
    reference = [float(Decimal(value).ln()) for value in values]
    assert results == pytest.approx(reference, rel=1e-15, abs=0)
    assert all(
        actual == expected
        for value, actual, expected in zip(values, results, reference)
        if value.is_integer()
    )
    assert sum(
        actual != expected
        for value, actual, expected in zip(values, results, reference)
        if value >= 2
    ) < 0.002 * len(values)


def test_format_length_line(spark):
    lines = evaluate(
        spark, ["a%s", None], "STRING", format_length_line("value", F.lit(1234567))
    )
    assert lines == ["a%s has 1234567 characters", "None has 1234567 characters"]


def test_uris_and_paths_are_split_without_normalization(spark):
    uris = [
        "s3://b/a%20 b/c\n",
        "s3://b//",
        "s3://b/",
        "s3://b",
        "s3:///k",
        "S3://b/k",
        " s3://b/k",
    ]
    no_match = (None, None)
    assert (
        evaluate(spark, uris, "STRING", *split_uri("value"))
        == [("b", "a%20 b/c\n"), ("b", "/")] + [no_match] * 5
    )
    buckets = evaluate(spark, uris, "STRING", split_path("value")[0])
    assert buckets == ["b"] * 4 + [None] * 3


def test_extracts_parent_and_ancestor_folders_from_key(spark):
    results = evaluate(
        spark,
        ["a", "a//b", "/a/"],
        "STRING",
        parent_folder("value"),
        ancestor_folders("value"),
    )
    assert results == [
        ("", [""]),
        ("a//", ["", "a/", "a//"]),
        ("/a/", ["", "/", "/a/"]),
    ]


def test_filters_use_java_regex_syntax(spark):
    filters = ["", r"\p{Alpha}++", "(", "(?P<name>a)"]
    assert evaluate(spark, filters, "STRING", is_valid_filter("value")) == [
        True,
        True,
        False,
        False,
    ]


def test_days_and_hours_are_utc(spark):
    timestamp = F.timestamp_micros("value")
    results = evaluate(
        spark,
        [-1, 0, 86_399_999_999],
        "BIGINT",
        utc_day(timestamp),
        F.unix_seconds(utc_hour(timestamp)),
    )
    assert results == [
        (date(1969, 12, 31), -3600),
        (date(1970, 1, 1), 0),
        (date(1970, 1, 1), 82_800),
    ]


def test_decode_record_rejects_spoofed_end_marker(spark):
    # Synthetic corrupt records.
    values = [b'{"text":"a"},{" end":0}] junk', b'{"text":"a"},{" end":""}]']
    assert evaluate(spark, values, "BINARY", decode_record(F.col("value"))) == [
        None,
        None,
    ]
