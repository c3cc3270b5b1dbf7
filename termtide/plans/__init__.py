"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job or fits a model also writes its tables, which are retained if ``spark.termtide.outputDir``
is set. Where the result can be expressed in plain SQL, a reference query is defined alongside as ``<NAME>_SQL``
and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termtide.plans import (
    chains,
    discovery,
    estimates,
    history,
    indexing,
    loading,
    monitors,
    payloads,
    scoring,
    search,
    stages,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    discovery,
    loading,
    scoring,
    stages,
    indexing,
    chains,
    payloads,
    history,
    search,
    monitors,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
