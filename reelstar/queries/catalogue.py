"""Registry of named queries, discovered from the public functions in this package's modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstar.queries import (
    estimates,
    etl,
    load,
    models,
    relations,
    reports,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (etl, load, warehouse, reports, relations, estimates, models, streams)


def discover_queries() -> dict[str, Query]:
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
