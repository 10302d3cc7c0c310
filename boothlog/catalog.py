"""Query registry. Each query takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "jobs",
    "plans.votes",
    "plans.metadata",
    "plans.quality",
    "plans.durations",
    "plans.turnout",
    "plans.process",
    "plans.terminals",
    "plans.messages",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"boothlog.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
