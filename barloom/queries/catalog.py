"""Registry for looking up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.queries import (
    attribution,
    features,
    forecasting,
    indicators,
    ingest,
    nightly,
    profiling,
    scoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    indicators,
    profiling,
    features,
    forecasting,
    scoring,
    attribution,
    streams,
    nightly,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
