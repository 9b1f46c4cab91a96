"""Registry of predefined queries, looked up by name from the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kilnwatch.plans import (
    dashboard,
    detector,
    estimates,
    feed,
    history,
    outliers,
    sites,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            detector,
            streams,
            tables,
            outliers,
            history,
            dashboard,
            sites,
            feed,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
