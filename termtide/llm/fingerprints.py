"""Homomorphic fingerprints of a text's multiset of paragraphs, implemented as native Spark expressions.

Each paragraph is hashed to a vector of 624 lanes, and a fingerprint is the hex-encoded sum of those vectors modulo
2**32. Fingerprints are therefore order-independent, and paragraphs can be inserted or deleted without reading the rest.

The first 16 lanes are dense: they hold the paragraph's SHA-512, so every paragraph updates all of them, and their sums
determine equality. They are followed by four bands, in each of which a paragraph updates a single lane. An edit leaves
most of those lanes unchanged, which lets ``estimate_similarity`` compare two texts. Long texts saturate these bands, so
fifteen sampled bands follow, each with a quarter of the previous band's sampling rate. Trailing zero lanes in the
sampled bands are omitted from the encoding.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termtide.operators.blocks import array_literal

DENSE_LANES = 16
BANDS = 4
SAMPLED_BANDS = 15
BAND_LANES = 32
MIN_LANES = DENSE_LANES + BANDS * BAND_LANES
LANES = MIN_LANES + SAMPLED_BANDS * BAND_LANES
_HEX_DIGITS_PER_LANE = 8
_MODULUS = 16**_HEX_DIGITS_PER_LANE


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each document's full ``text``.

    Null, empty and blank texts have no paragraphs and produce an all-zero fingerprint. All rows are preserved,
    including duplicates, and no other column is read.
    """
    return docs.withColumn("fingerprint", compute_fingerprint(F.col("text")))


def split_paragraphs(text: Column) -> Column:
    """Split a text into non-blank lines, trimming surrounding spaces, tabs and carriage returns."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    return F.array_remove(lines, "")


def compute_fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text, counting every occurrence of a duplicate paragraph."""

    def sum_hashes(hashes: Column) -> Column:
        dense_sums = F.aggregate(
            hashes, _zeros(DENSE_LANES), lambda acc, lanes: F.zip_with(acc, lanes, _add)
        )
        return _encode_lanes(
            F.concat(
                dense_sums,
                *(_band_sums(hashes, band) for band in range(BANDS)),
                _sampled_sums(hashes),
            )
        )

    def split_digest(digest: Column) -> Column:
        return F.array(
            *(
                _hex_to_long(
                    F.substring(
                        digest, 1 + lane * _HEX_DIGITS_PER_LANE, _HEX_DIGITS_PER_LANE
                    )
                )
                for lane in range(DENSE_LANES)
            )
        )

    return _bind(
        F.transform(
            F.transform(
                split_paragraphs(text), lambda paragraph: F.sha2(paragraph, 512)
            ),
            split_digest,
        ),
        sum_hashes,
    )


def insert(fingerprint: Column, text: Column) -> Column:
    """Add a text's paragraphs to a fingerprint. A null fingerprint stays null."""
    return add(fingerprint, compute_fingerprint(text))


def delete(fingerprint: Column, text: Column) -> Column:
    """Remove a text's paragraphs from a fingerprint. This is the inverse of ``insert``."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(fingerprint),
            _decode_lanes(compute_fingerprint(text)),
            lambda left, right: left - right,
        )
    )


def add(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of their combined paragraphs."""
    return _encode_lanes(F.zip_with(_decode_lanes(left), _decode_lanes(right), _add))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of distinct paragraphs that occur equally often in both texts; 1 if both are empty.

    The band lanes that differ estimate the number of differing paragraphs, and those occupied in either fingerprint
    estimate the total. Some band is unsaturated at any text length, so the error does not grow with length.
    """
    zero = F.lit(bytes(_HEX_DIGITS_PER_LANE // 2))
    band_lanes = (
        _split_lane_bytes(fingerprint, skipped=DENSE_LANES)
        for fingerprint in (left, right)
    )
    lane_matches = F.zip_with(
        *band_lanes, lambda a, b: F.when((a != zero) | (b != zero), a.eqNullSafe(b))
    )
    cardinalities = array_literal(_build_cardinality_table(), DoubleType())

    def compute_similarity(occupied: Column) -> Column:
        differing, total = (
            F.get(cardinalities, F.array_size(lanes))
            for lanes in (F.array_remove(occupied, True), occupied)
        )
        return F.when(F.array_size(occupied) == 0, 1.0).otherwise(1 - differing / total)

    return _bind(F.array_compact(lane_matches), compute_similarity)


def _build_cardinality_table() -> list[float]:
    """Build a lookup table from the number of occupied band lanes to the estimated distinct paragraph count."""
    sampling_rates = np.array(
        [1] * BANDS + [3 / 4 ** (band + 2) for band in range(SAMPLED_BANDS)]
    )
    cardinalities = np.append(0, np.geomspace(1, _MODULUS * BAND_LANES, 2000))
    expected_occupied = -BAND_LANES * np.expm1(
        np.outer(cardinalities, np.log1p(-sampling_rates / BAND_LANES))
    ).sum(axis=1)
    return np.interp(
        np.arange(LANES - DENSE_LANES + 1), expected_occupied, cardinalities
    ).tolist()


def _band_sums(hashes: Column, band: int) -> Column:
    """Compute one band's lane sums. One dense lane selects a paragraph's target lane and another supplies the value."""

    def build_entry(lanes: Column) -> Column:
        return F.struct(
            (lanes[BANDS + band] % BAND_LANES).cast("int").alias("lane"),
            lanes[band].alias("value"),
        )

    return _lane_sums(F.transform(hashes, build_entry), BAND_LANES)


def _sampled_sums(hashes: Column) -> Column:
    """Compute the lane sums of the sampled bands, up to the last occupied lane.

    The number of leading zero-bit pairs in one dense lane selects a paragraph's band, if any. The next two dense
    lanes supply the target lane within that band and the value.
    """
    selector_lane = 2 * BANDS

    def build_entry(lanes: Column) -> Column:
        band = SAMPLED_BANDS - F.ceil(F.length(F.bin(lanes[selector_lane])) / 2)
        lane = band * BAND_LANES + lanes[selector_lane + 1] % BAND_LANES
        return F.struct(
            lane.cast("int").alias("lane"), lanes[selector_lane + 2].alias("value")
        )

    sampled_entries = F.transform(
        F.filter(hashes, lambda lanes: lanes[selector_lane] < _MODULUS // 4),
        build_entry,
    )
    return _bind(
        sampled_entries,
        lambda entries: _lane_sums(
            entries, F.coalesce(F.array_max(entries["lane"]) + 1, F.lit(0))
        ),
    )


def _lane_sums(entries: Column, num_lanes: Column | int) -> Column:
    def add_entry(acc: Column, entry: Column) -> Column:
        return F.transform(
            acc,
            lambda total, lane: F.when(
                lane == entry["lane"], total + entry["value"]
            ).otherwise(total),
        )

    return F.aggregate(entries, _zeros(num_lanes), add_entry)


def _zeros(count: Column | int) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), count)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _encode_lanes(lanes: Column) -> Column:
    def encode_lane(lane: Column) -> Column:
        return F.when(lane == 0, "0" * _HEX_DIGITS_PER_LANE).otherwise(
            F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), _HEX_DIGITS_PER_LANE, "0")
        )

    def pad_to_lane_boundary(trimmed: Column) -> Column:
        num_lanes = F.greatest(
            F.ceil(F.octet_length(trimmed) / _HEX_DIGITS_PER_LANE).cast("int"),
            F.lit(MIN_LANES),
        )
        return F.rpad(trimmed, num_lanes * _HEX_DIGITS_PER_LANE, "0")

    return _bind(
        F.rtrim(F.lower(F.array_join(F.transform(lanes, encode_lane), "")), F.lit("0")),
        pad_to_lane_boundary,
    )


def _split_lane_bytes(fingerprint: Column, skipped: int = 0) -> Column:
    bytes_per_lane = _HEX_DIGITS_PER_LANE // 2

    def split_bytes(raw: Column) -> Column:
        starts = F.sequence(
            F.lit(1 + skipped * bytes_per_lane), F.length(raw), F.lit(bytes_per_lane)
        )
        return F.transform(
            starts, lambda start: F.substring(raw, start, bytes_per_lane)
        )

    return _bind(F.unhex(fingerprint), split_bytes)


def _decode_lanes(fingerprint: Column) -> Column:
    return F.transform(
        _split_lane_bytes(F.rpad(fingerprint, LANES * _HEX_DIGITS_PER_LANE, "0")),
        lambda lane: _hex_to_long(F.hex(lane)),
    )


def _hex_to_long(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("long")


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and return ``func(value)``, or null if it is null.

    Spark would otherwise re-evaluate the expression wherever a lambda references it.
    """
    return F.get(F.transform(F.array_compact(F.array(value)), func), 0)
