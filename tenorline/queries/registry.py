"""Registry of the queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenorline.queries import (
    curves,
    feed,
    indicators,
    loading,
    models,
    publishing,
    quality,
    spreads,
    streams,
    yields,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (loading, publishing, streams)
_QUERY_MODULES = (
    *_JOB_MODULES,
    feed,
    quality,
    curves,
    spreads,
    yields,
    indicators,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
