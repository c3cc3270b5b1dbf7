"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from termtide.operators.blocks import with_preceding_max
from termtide.session import get_parallelism

BROADCAST_BYTES_KEY = "spark.termtide.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

_SALT_COLUMN = "_salt"


def join_skewed(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table with few rows per key, using an ``inner`` or ``left`` join.

    The table is broadcast if ``small`` is true; if ``small`` is None, its size is measured eagerly to decide.
    Larger tables use a salted join: each row is salted with a hash of its ``spread_by`` columns, and each
    table row is replicated once per salt that occurs for its key. Hot keys are spread across all tasks,
    while rare keys are not replicated. Both inputs may be read twice.
    """
    if small is None:
        small = fits_broadcast(table)
    if small:
        return rows.join(F.broadcast(table), list(on), how)
    salted = rows.withColumn(
        _SALT_COLUMN,
        F.pmod(F.xxhash64(*spread_by), F.lit(4 * get_parallelism(rows.sparkSession))),
    )
    replicated = salted.select(*on, _SALT_COLUMN).distinct().join(table, list(on))
    return salted.join(replicated.hint("merge"), [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table to distinct keys. Small key sets are broadcast to avoid a shuffle."""
    return table.join(
        F.broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The uncompressed size up to which a table is sent to every executor."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated uncompressed size is within ``spark.termtide.broadcastBytes``."""
    threshold = get_broadcast_threshold(table.sparkSession)
    size = F.sum(
        sum(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in table.schema
        )
    )
    return threshold > 0 and (table.agg(size).first()[0] or 0) <= threshold


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    time_column: str,
    on: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """As-of join each row to the nearest event with the same keys, as the struct ``event`` (null if none).

    The match is the last event at or before the row's time, or with ``forward`` the first at or after it.
    Both sides must have non-null keys, an integer ``time_column`` and a unique ``seq``, which breaks ties
    between simultaneous events. The inputs are unioned and sorted rather than joined pairwise, so the work
    stays linear even for skewed keys or timestamps.
    """

    def sort_key(name: str) -> Column:
        return F.bitwise_not(name) if forward else F.col(name)

    def to_timeline(side: DataFrame, rank: int, name: str) -> DataFrame:
        sort_columns = [
            sort_key(time_column).alias("_time"),
            F.lit(rank).alias("_rank"),
            sort_key("seq").alias("_seq"),
        ]
        return side.select(
            *on, *sort_columns, F.struct(*side.drop(*on).columns).alias(name)
        )

    merged = to_timeline(events, 0, "event").unionByName(
        to_timeline(rows, 1, "row"), allowMissingColumns=True
    )
    event_struct = F.when(F.col("_rank") == 0, F.struct("_time", "_seq", "event"))
    matched = with_preceding_max(merged, on, ["_time", "_rank", "_seq"], event_struct)
    return matched.filter(F.col("_rank") == 1).select(*on, "row.*", "preceding.event")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one 8-byte word plus any variable-length or nested data."""
    word_size = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return word_size * (1 + F.coalesce(F.array_size(value), F.lit(0)))
    if isinstance(data_type, ArrayType):
        total_size = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_size, word_size)
    return word_size
