"""Registry of runnable queries, discovered from each package's `queries` module."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "layers",
    "plans",
    "quality",
    "reports",
    "history",
    "accounts",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession, a data directory and any query-specific keywords."""
    queries = {}
    for package in PACKAGES:
        queries |= get_module_queries(
            importlib.import_module(f"winledger.{package}.queries")
        )
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
