"""Serialize messages to and from Kafka records. The cluster must provide Spark's Kafka connector JAR.

The record key is the message key, and the headers carry ``seq`` and ``origin``. URIs and text are encoded as plain
UTF-8 and documents as JSON. An envelope's value starts with a tag byte that marks it as an inline payload or a
pointer. Any other row, such as a score, is encoded as a JSON object. Null values stay null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from termtide.functions.records import as_record, decode_record, encode_record
from termtide.functions.text import decode_text
from termtide.sources.origins import prepend_origin

RECORDS = (
    "key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>, partition INT, offset BIGINT, "
    "topic STRING"
)

# A seq can encode this many topics and partitions, which leaves 2**47 offsets per partition.
MAX_TOPICS = 16
MAX_PARTITIONS = 4096

_INLINE, _POINTER = b"\x00", b"\x01"
_NON_VALUE_FIELDS = ("seq", "origin")


def to_kafka(
    df: DataFrame, schema: StructType | str, key_col: str = "doc_key"
) -> DataFrame:
    """Serialize rows of the given schema to ``key``, ``value`` and ``headers``, keeping ``topic`` if present."""
    value_schema = _value_fields(schema, key_col)
    match value_schema.names:
        case ["uri" | "text" as name]:
            value = F.col(name)
        case ["document"]:
            value = F.when(
                F.col("document.text").isNotNull(),
                encode_record(F.col("document.text")),
            )
        case ["payload", "payload_uri"]:
            pointer = F.concat(F.lit(_POINTER), F.col("payload_uri").cast("binary"))
            value = F.coalesce(F.concat(F.lit(_INLINE), "payload"), pointer)
        case names:
            value = F.to_json(F.struct(*names))
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _NON_VALUE_FIELDS
        if name in df.columns
    )
    record_cols = {
        "key": F.col(key_col).cast("binary"),
        "value": value.cast("binary"),
        "headers": F.array(*headers),
    }
    return df.withColumns(record_cols).select(
        *record_cols, *{"topic"}.intersection(df.columns)
    )


def from_kafka(
    df: DataFrame,
    topics: Sequence[str],
    schema: StructType | str,
    key_col: str = "doc_key",
) -> DataFrame:
    """Deserialize records from ``to_kafka`` or another producer into rows of the given schema.

    Each row also includes ``topic``, ``origin`` and ``record_bytes``, the size counted against the broker's limit.
    Records are not deduplicated, and malformed values yield nulls. Without a ``seq`` header, the generated ``seq``
    preserves order within a partition and interleaves partitions by offset. It also depends on the topic's
    position in ``topics``, so append new topics at the end.
    """
    value_schema = _value_fields(schema, key_col)
    value = F.col("value")
    match value_schema.names:
        case ["uri" | "text"]:
            columns = [decode_text(value)]
        case ["document"]:
            columns = [F.when(value.isNotNull(), as_record(decode_record(value)))]
        case ["payload", "payload_uri"]:
            tag = F.substring(value, 1, 1)
            body = F.substr(value, F.lit(2))
            columns = [
                F.when(tag == F.lit(_INLINE), body),
                F.when(tag == F.lit(_POINTER), decode_text(body)),
            ]
        case names:
            columns = [
                F.from_json(decode_text(value), value_schema)[name] for name in names
            ]
    messages_df = df.select(
        F.coalesce(_get_header("seq").try_cast("long"), _seq_from_offset(topics)).alias(
            "seq"
        ),
        decode_text(F.col("key")).alias(key_col),
        *(column.alias(name) for column, name in zip(columns, value_schema.names)),
        "topic",
        F.octet_length(value).cast("long").alias("record_bytes"),
        _get_header("origin").alias("origin"),
    )
    return prepend_origin(messages_df, F.col("topic"))


def subscribe(spark: SparkSession, brokers: str, topics: Sequence[str]) -> DataFrame:
    """Read the topics as a stream, starting from the earliest offsets."""
    options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "includeHeaders": True,
    }
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .options(**options)
        .load()
    )


def producer(df: DataFrame, brokers: str, topic: str) -> DataStreamWriter:
    """Return a writer that streams records to a topic with at-least-once semantics."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
    )


def _value_fields(schema: StructType | str, key_col: str) -> StructType:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType(
        [field for field in fields if field.name not in (key_col, *_NON_VALUE_FIELDS)]
    )


def _get_header(name: str) -> Column:
    return decode_text(
        F.try_element_at(
            F.filter("headers", lambda header: header["key"] == name), F.lit(-1)
        )["value"]
    )


def _seq_from_offset(topics: Sequence[str]) -> Column:
    if len(topics) > MAX_TOPICS:
        raise ValueError(f"at most {MAX_TOPICS} topics can be read together")
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    seq = (F.col("offset") * MAX_TOPICS + topic_index) * MAX_PARTITIONS + F.col(
        "partition"
    )
    out_of_range_error = F.raise_error(
        F.format_string("no seq for topic %s, partition %d", "topic", "partition")
    )
    return F.when(
        (topic_index >= 0) & (F.col("partition") < MAX_PARTITIONS), seq
    ).otherwise(out_of_range_error)
