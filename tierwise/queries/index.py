"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tierwise.queries import (
    cleaning,
    models,
    products,
    profiles,
    segments,
    tiers,
    updates,
    workbooks,
    young,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    workbooks,
    cleaning,
    profiles,
    tiers,
    products,
    young,
    segments,
    updates,
    models,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def takes_rules(query: Query) -> bool:
    """Return whether a query accepts ``Rules``, which is passed as its third argument."""
    return "rules" in inspect.signature(query).parameters


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
