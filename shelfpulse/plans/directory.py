"""Discover the predefined queries and index them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import discovery, ingest, reports, snapshots, streams, traffic

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in (ingest, streams, snapshots, reports, traffic, discovery)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
