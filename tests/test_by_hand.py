"""Query tests on small datasets with hand-computed results, covering ties, nulls and boundary values."""

from datetime import UTC, datetime, timedelta
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtide.plans import all_queries
from termtide.sources.dataset import TABLES
from tests.support import collect_rows

TUESDAY = datetime(2024, 3, 5, tzinfo=UTC)
MONDAY = TUESDAY - timedelta(microseconds=1)
WEDNESDAY = TUESDAY + timedelta(days=1)
MON = MONDAY.date()
TUE = TUESDAY.date()
WED = WEDNESDAY.date()

# Only nine messages count as arrivals because message 3 has a null key. Message 5 arrives a day late.
LOG_TABLES = {
    "text_messages": [
        (1, "t", MONDAY, MONDAY, "a/1", "ebb flow"),
        (2, "t", TUESDAY, TUESDAY, "a/2", "ebb ebb tide"),
        (3, "t", TUESDAY, TUESDAY, None, "tidé"),
        (4, "t", TUESDAY, TUESDAY, "b", "..."),
        (5, "t", MONDAY, TUESDAY, "a/1", "Tide salt"),
        (6, "t", WEDNESDAY, WEDNESDAY, "a/2", None),
        (7, "t", WEDNESDAY, WEDNESDAY, "c", "salt tide"),
        (8, "t", WEDNESDAY, WEDNESDAY, "c", "salt tide"),
        (9, "t", WEDNESDAY, WEDNESDAY, "d", "moon"),
        (10, "t", WEDNESDAY, WEDNESDAY, "d", ""),
    ],
    "saved_searches": [(1, "SALT unheard"), (2, None), (3, "ebb"), (4, "tide, salt")],
    "count_messages": [(1, TUESDAY, 5), (2, TUESDAY, 2), (2, TUESDAY, 2)],
}
# IDF of each term over the five current documents, including "b" and "d", which have no terms.
EBB, SALT, TIDE = log(5), log(5 / 2), log(5 / 3)

STORE_TABLES = {
    "bucket_objects": [
        ("b", "d/same.txt", 4096, TUESDAY, b""),
        ("b", "d/e/newer.txt", 4097, TUESDAY, None),
        ("b", "new.txt", 1, MONDAY, b"x"),
        ("b", "D/", 0, MONDAY, b""),
    ],
    "uri_messages": [
        (1, "t", TUESDAY, "current", "s3://b/d/same.txt"),
        (2, "t", MONDAY, None, "s3://b/d/same.txt"),
        (3, "t", MONDAY, "partial", "s3://b/d/e/newer.txt"),
        (4, "t", TUESDAY, "behind", "s3://b/NEW.txt"),
        (5, "t", MONDAY, "undelivered", "s3://b/"),
        (6, "t", MONDAY, "undelivered", None),
    ],
    "envelope_messages": [
        (1, "texts", TUESDAY, "current", b"x" * 1024, None),
        (1, "texts", TUESDAY, "current", b"x" * 1024, None),
        (2, "documents", TUESDAY, "current", None, None),
        (3, "texts", TUESDAY, "partial", None, "s3://p/large"),
        (4, "texts", MONDAY, "behind", b"", None),
        (5, "documents", WEDNESDAY, "behind", None, "s3://p/gone"),
        (6, "documents", MONDAY, "unannounced", None, None),
    ],
    "payload_blobs": [("s3://p/large", MONDAY, b"x" * 1025)],
}

EXPECTED_STORE_RESULTS = {
    "validate_manifest": [
        (1, "b", "d/same.txt", "ok", 4096, False),
        (2, "b", "d/same.txt", "ok", 4096, True),
        (3, "b", "d/e/newer.txt", "unreadable", 4097, False),
        (4, "b", "NEW.txt", "missing", None, False),
        (5, None, None, "malformed", None, False),
        (6, None, None, "no_uri", None, False),
    ],
    "folder_inventory": [
        ("b", "", 4, 8194, 4097, 1),
        ("b", "D/", 1, 0, 0, 0),
        ("b", "d/", 2, 8193, 4097, 1),
        ("b", "d/e/", 1, 4097, 4097, 1),
    ],
    "discover_changed_objects": [
        ("s3://b/d/e/newer.txt", "modified", 1),
        ("s3://b/new.txt", "new", 0),
    ],
    "reconcile_loads": [
        ("behind", 1, 1, 1, "behind"),
        ("current", 1, 1, 1, "current"),
        ("partial", 1, 1, 0, "partial"),
        ("unannounced", 0, 0, 1, "unannounced"),
        ("undelivered", 2, 0, 0, "undelivered"),
    ],
    "offload_limit_report": [
        ("texts", 0, 3, 2, 2049, 0),
        ("texts", 1024, 3, 1, 1025, 1024),
        ("texts", 4096, 3, 0, 0, 2049),
        ("texts", 65_536, 3, 0, 0, 2049),
        ("texts", 1_000_000, 3, 0, 0, 2049),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, tables):
        for table_name, records in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
            pq.write_table(
                pa.table(list(map(list, zip(*records))), schema=schema),
                tmp_path / f"{table_name}.parquet",
            )
        return collect_rows(all_queries()[name](spark, str(tmp_path)))

    return run_query


def make_text_messages(texts):
    return [
        (seq, "t", MONDAY, MONDAY, key, text)
        for seq, (key, text) in enumerate(texts.items(), start=1)
    ]


@pytest.mark.parametrize("name", EXPECTED_STORE_RESULTS)
def test_store_query_returns_expected_rows(run, name):
    assert run(name, STORE_TABLES) == EXPECTED_STORE_RESULTS[name]


@pytest.mark.parametrize("name", ["search_tfidf", "search_bm25"])
def test_search_returns_top_ten_with_ties_broken_by_key(run, name):
    texts = make_text_messages(dict.fromkeys("abcdefghijk", "tide") | {"other": "salt"})
    results = run(name, {"text_messages": texts, "saved_searches": [(1, "tide")]})
    assert [(rank, key) for _, rank, key, _ in results] == list(
        enumerate("abcdefghij", start=1)
    )


def test_merged_inputs_order_record_before_text_with_same_seq(run):
    records = [(1, MONDAY, "k", {"text": "ebb"})] * 2 + [
        (2, MONDAY, "n", None),
        (3, MONDAY, None, {"text": "x"}),
    ]
    assert run(
        "score_merged_inputs",
        {
            "text_messages": make_text_messages({"k": "a b ebb"}),
            "document_messages": records,
        },
    ) == [
        ("document", 1, "k", 1, "ebb", 0.0),
        ("document", 2, "n", 3, None, None),
        ("text", 1, "k", 2, "b", round(log(2), 9)),
    ]
