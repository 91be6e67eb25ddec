"""All jobs and reports, each a function that takes a Spark session and a data directory.

The directory holds the input tables described by :class:`depthline.sources.landed.DataDirectory`.
Queries that write use a new directory under ``spark.checkpoint.dir``, unless one is provided, and
return the data they wrote.

A ``<QUERY>_SQL`` constant next to a query defines its expected result in plain DuckDB SQL that is
not optimized for scale. The tests compare each query against this reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "steps",
    "storage",
    "serving",
    "rollups",
    "subscribers",
    "depth",
    "quality",
    "signals",
    "market",
    "estimates",
    "streams",
)


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
