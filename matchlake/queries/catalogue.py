"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.queries import (
    audits,
    building_blocks,
    cross_source,
    dashboard,
    incremental,
    layers,
    play,
    press,
    results,
    segments,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layers,
    dashboard,
    audits,
    incremental,
    streams,
    results,
    play,
    press,
    cross_source,
    segments,
    building_blocks,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
