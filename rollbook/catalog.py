"""Discover the queries of all packages and index them by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "cdc", "streaming", "audits", "analytics", "models")


def queries_of(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"rollbook.{package}.queries")
    module_functions = (
        (name, query)
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__
    )
    return {name: query for name, query in module_functions if not name.startswith("_")}


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in queries_of(package).items()
    }
