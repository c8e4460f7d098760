"""Registry of the named queries."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans import (
    audience,
    cleaning,
    devices,
    jobs,
    market,
    opinions,
    predictions,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    cleaning,
    jobs,
    reports,
    devices,
    opinions,
    market,
    audience,
    streams,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `module` itself, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
