"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The tables are described in :mod:`tillhouse.sources.tables`. Queries that write data use a new lake
in shared scratch space and read their result back from it.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    bronze,
    business,
    gold,
    history,
    quality,
    reports,
    sheets,
    silver,
    streams,
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            bronze,
            sheets,
            reports,
            silver,
            gold,
            history,
            quality,
            business,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
