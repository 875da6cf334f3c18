"""Discover the report queries that run over a whole data directory, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook import jobs, plans, sources, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions taking ``(spark, data_dir)``, so reports need no registration."""
    queries = {}
    for package in (plans, jobs, streaming, sources):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update(
                (name, function) for name, function in functions if _is_query(function)
            )
    return queries


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return parameters == ["spark", "data_dir"] and not function.__name__.startswith("_")
