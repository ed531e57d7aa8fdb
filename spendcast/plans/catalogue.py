"""Discovery and execution of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendcast.plans import (
    evaluation,
    exploration,
    features,
    ingestion,
    layers,
    models,
    streams,
)
from spendcast.sources.tables import write_table

_QUERY_MODULES = (ingestion, streams, layers, exploration, features, models, evaluation)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public DataFrame-returning functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame:
    """Run a predefined query on a directory of shop tables, optionally writing the result."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"There is no query called {name!r}")
    result = queries[name](spark, data_dir)
    return write_table(result, output) if output else result
