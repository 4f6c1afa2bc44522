"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seekerlens.queries import (
    cohorts,
    estimates,
    funnels,
    hiring,
    indicators,
    ingest,
    lifecycle,
    live,
    publishing,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    publishing,
    funnels,
    lifecycle,
    indicators,
    cohorts,
    hiring,
    live,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
