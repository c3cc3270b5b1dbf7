"""Tests for conversion to and from Kafka connector rows. No broker is required."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termtide import schemas
from termtide.jobs.score import ScoreJob
from termtide.sources.kafka import from_kafka, to_kafka
from tests.support import collect_rows


@pytest.fixture
def records(spark):
    return spark.createDataFrame(
        [
            (b"c", b"flow", "one", 0, 1),
            (b"b", b"ebb", "two", 0, 0),
            (b"a", b"ebb", "one", 7, 0),
            (None, None, "one", 0, 0),
        ],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT",
    ).withColumn(
        "headers", F.lit(None).cast("ARRAY<STRUCT<key: STRING, value: BINARY>>")
    )


def test_records_from_multiple_topics_are_scored_as_one_corpus(
    spark, records, tmp_path
):
    job = ScoreJob(spark, f"{tmp_path}/out")
    job.apply(from_kafka(records, ["one", "two"], schemas.TEXTS))
    counts = collect_rows(
        to_kafka(job.document_counts.read(), schemas.DOCUMENT_COUNTS), "key", "value"
    )
    assert [(key, json.loads(value)["document_count"]) for key, value in counts] == [
        (b"a", 1),
        (b"b", 2),
        (b"c", 3),
    ]


@pytest.mark.parametrize(
    ("schema", "values"),
    [
        (schemas.URIS, [("s3://b/é",), (None,)]),
        (schemas.TEXTS, [("a\x00\n🌙",), ("",), (None,)]),
        (schemas.RECORDS, [(('"quoted"\n🌙',),), (("",),), (None,)]),
        (
            schemas.ENVELOPES,
            [
                (b"\x01s3://p/1\xff", None),
                (b"", None),
                (None, "s3://p/1"),
                (None, ""),
                (None, None),
            ],
        ),
        (schemas.SCORES, [("ebb", 1 / 3, 2**62, 1, 0.0)]),
    ],
    ids=["uris", "texts", "records", "envelopes", "scores"],
)
def test_message_formats_round_trip(spark, schema, values):
    input_df = spark.createDataFrame(
        [(-seq, "ké" if seq else None, *value) for seq, value in enumerate(values)],
        schema,
    )
    kafka_df = to_kafka(input_df, schema).withColumns(
        {"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0)}
    )
    assert collect_rows(
        from_kafka(kafka_df, ["t"], schema), *input_df.columns
    ) == collect_rows(input_df)


def test_from_kafka_rejects_unlisted_topic(records):
    with pytest.raises(PySparkException, match="no seq for topic two"):
        from_kafka(records, ["one"], schemas.TEXTS).collect()
