"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from typetrail.plans import (
    catalog,
    dashboard,
    gameplay,
    ingest,
    models,
    quality,
    quarantine,
    reports,
    tables,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name and in pipeline order."""
    modules = (
        ingest,
        quality,
        quarantine,
        tables,
        catalog,
        dashboard,
        reports,
        gameplay,
        trends,
        models,
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
