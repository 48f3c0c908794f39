"""Discovers queries and indexes them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gridmart import queries

Query = Callable[[SparkSession, str], DataFrame]


@cache
def all_queries() -> dict[str, Query]:
    """Return every public function in the subpackages of `gridmart.queries`, keyed by name."""
    registry = {}
    for _, module_name, _ in pkgutil.walk_packages(
        queries.__path__, f"{queries.__name__}."
    ):
        module = import_module(module_name)
        if module.__package__ != queries.__name__:
            functions = inspect.getmembers(module, inspect.isfunction)
            registry |= {
                name: query
                for name, query in functions
                if query.__module__ == module_name and not name.startswith("_")
            }
    return registry
