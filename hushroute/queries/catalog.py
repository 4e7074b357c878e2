"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hushroute.queries import models, privacy, recovery, stages, steps, streams, trips

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (stages, trips, privacy, steps, recovery, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
