"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tourledger.plans import (
    charts,
    ingest,
    listings,
    networks,
    operations,
    predictions,
    refreshes,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            charts,
            listings,
            trends,
            networks,
            predictions,
            ingest,
            refreshes,
            streams,
            operations,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
