"""Named queries. Each takes a SparkSession and a directory of telemetry tables, runs one job and returns its result.

Queries write to a new directory under ``spark.checkpoint.dir`` and never modify the input tables. Each topic has a
matching ``*_sql`` module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from datetime import datetime

TOPICS = (
    "detection",
    "alerting",
    "feed",
    "storage",
    "analysis",
    "charts",
    "live",
    "learning",
)

# Defaults for a capture ending on 11 March 2025: the as-of time, and the cutoff between historical and new data.
CAPTURE_END = datetime(2025, 3, 11, 12)
HISTORY_END = datetime(2025, 3, 9)


def get_named_queries() -> dict[str, Callable]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
