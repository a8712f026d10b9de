"""Discover the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook import queries

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("definitions", "directory", "inputs")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    module_names = [info.name for info in pkgutil.iter_modules(queries.__path__)]
    modules = [
        importlib.import_module(f"{queries.__name__}.{n}")
        for n in module_names
        if n not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
