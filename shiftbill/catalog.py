"""Registry of built-in queries: every public function whose first parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shiftbill import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


@cache
def queries() -> dict[str, Query]:
    """Discover all queries and return them keyed and sorted by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    queries_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(queries_by_name.items()))
