"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemart.queries import (
    dimensions,
    estimates,
    gold,
    ingestion,
    loads,
    operations,
    orders,
    quality,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loads,
    ingestion,
    dimensions,
    orders,
    gold,
    sales,
    estimates,
    operations,
    quality,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES` that take a `data_dir`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
