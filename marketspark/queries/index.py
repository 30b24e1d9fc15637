"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketspark import queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
    if module_info.name not in ("common", "index")
    and not module_info.name.endswith("_sql")
]

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
