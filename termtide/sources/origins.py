"""Message provenance. Each log assigns its own sequence numbers, so the origin is part of a message's identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_defaults(df: DataFrame) -> DataFrame:
    """Default ``origin`` to an empty string and ``turn`` to 0 where they are missing or null."""
    defaults = {"origin": F.lit(""), "turn": F.lit(0).cast("long")}
    return df.withColumns(
        {
            name: F.coalesce(name, value) if name in df.columns else value
            for name, value in defaults.items()
        }
    )


def prepend_origin(df: DataFrame, log_name: Column | str) -> DataFrame:
    """Prepend the source log's name to each message's ``origin``, as in ``texts < uris``."""
    return with_defaults(df).withColumn(
        "origin", F.concat_ws(" < ", F.lit(log_name), F.nullif("origin", F.lit("")))
    )
