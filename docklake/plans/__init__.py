"""Predefined queries over a data folder: functions of ``(spark, folder)`` that return a DataFrame.

They are thin wrappers that pass the folder's tables to the rest of the library. Those that run a job write to a new
scratch schema, never to the folder or to an environment. `docklake.plans.sql` provides plain SQL equivalents.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docklake.plans import (
    availability,
    loading,
    models,
    quality,
    regions,
    responses,
    stations,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    return {
        name: member
        for module in (
            loading,
            responses,
            quality,
            stations,
            availability,
            regions,
            weather,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
