"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import analytics, feed, ingest, live, quality, serving, statistics

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(feed, ingest, statistics, serving, live, quality, analytics)
