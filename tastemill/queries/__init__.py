"""Predefined queries over a directory of tables, each taking ``(spark, data_dir)``.

Queries that save output write to a new directory under ``spark.checkpoint.dir``; call the job in
``tastemill.plans`` to choose the output path. If a query can be expressed in plain SQL, the matching
``_sql`` module holds a DuckDB reference query that the tests compare its result against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = (
        import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
