"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
scratch workspace. If a query can be expressed in SQL, the matching module with the ``_sql`` suffix
holds the equivalent DuckDB statement, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = ("curation", "catalog", "segments", "box_office", "recommender", "streams")


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
