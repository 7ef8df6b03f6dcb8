"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortwise.queries import (
    curation,
    differential,
    ingestion,
    models,
    multivariate,
    profiles,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            curation,
            models,
            profiles,
            differential,
            multivariate,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
