"""Column expressions for tokenizing text, counting terms and reporting text lengths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term spans the first to the last ASCII letter or digit of a token delimited by ASCII whitespace.
TERM_PATTERN = r"[a-z0-9](?:\S*[a-z0-9])?"

# Line format for the length report, and the placeholder for a null key.
LENGTH_LINE_FORMAT = "%s has %s characters"
MISSING_KEY = "None"


def decode_text(value: Column) -> Column:
    """Decode bytes as UTF-8 without trimming, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase terms, preserving order and duplicates. Null text yields an empty array."""
    return F.regexp_extract_all(_lower(text), F.lit(TERM_PATTERN), 0)


def has_terms(text: Column | str) -> Column:
    """Return whether the text contains at least one term."""
    return _lower(text).rlike(TERM_PATTERN)


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms in the text."""
    return F.array_distinct(terms(text))


def term_counts(text: Column | str) -> Column:
    """Return an array with one ``(term, term_count)`` struct per distinct term in the text.

    Terms are sorted and run-length encoded within the row, so counting needs neither a shuffle nor an
    aggregation buffer.
    """

    def count_runs(sorted_terms: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(sorted_terms))
        boundaries = F.filter(
            positions,
            lambda i: ~F.get(sorted_terms, i - 1).eqNullSafe(F.get(sorted_terms, i)),
        )
        return _bind(
            boundaries,
            lambda starts: F.transform(
                F.slice(starts, 2, F.size(starts)),
                lambda end, run_index: F.struct(
                    F.get(sorted_terms, end - 1).alias("term"),
                    (end - F.get(starts, run_index)).cast("long").alias("term_count"),
                ),
            ),
        )

    return _bind(F.sort_array(terms(text)), count_runs)


def format_length_line(doc_key: Column | str, n_chars: Column | str) -> Column:
    """Format the length report line for one document."""
    return F.format_string(
        LENGTH_LINE_FORMAT, F.coalesce(doc_key, F.lit(MISSING_KEY)), n_chars
    )


def _lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. The default collation would depend on the JVM locale, e.g. Turkish."""
    return F.collate(
        F.lower(F.collate(F.coalesce(text, F.lit("")), "UNICODE")), "UTF8_BINARY"
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]
