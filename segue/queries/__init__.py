"""Predefined queries over a directory of Parquet tables: ``query(spark, sf_dir) -> DataFrame``.

Where a query can be expressed in DuckDB, the reference SQL follows it as a constant named
``<QUERY>_SQL``, and the tests compare the two results. Queries that write files use a new scratch
directory and return the data read back from it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "sql_parts")


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
