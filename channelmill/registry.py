"""Registry of the named queries in all packages, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("operators", "plans", "analytics", "streaming", "models")


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name.

    Each takes a session and a data directory.
    """
    module = import_module(f"channelmill.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }
