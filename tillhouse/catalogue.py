"""Registry of built-in queries. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "sources.queries",
    "warehouse.queries",
    "plans.queries",
    "quality.queries",
    "reports.queries",
    "incremental.queries",
    "streaming.queries",
    "estimates.queries",
    "mining.queries",
    "models.queries",
    "drilldowns.orders",
    "drilldowns.seasons",
    "drilldowns.products",
    "drilldowns.customers",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (import_module(f"tillhouse.{name}") for name in _QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.getmodule(query) is module and not name.startswith("_")
    }
