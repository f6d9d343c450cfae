"""Registry of the named queries that run on a dataset directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import queries as models
from spokehouse.plans import queries as plans
from spokehouse.reports import queries as reports
from spokehouse.sources import queries as sources
from spokehouse.stations import queries as stations
from spokehouse.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    return {
        name: query_fn
        for module in (sources, plans, reports, stations, models, streaming)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
