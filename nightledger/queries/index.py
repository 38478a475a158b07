"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightledger.queries import (
    alerts,
    estimates,
    facts,
    histories,
    investigations,
    loads,
    rules,
    runs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: query
        for module in (
            runs,
            rules,
            loads,
            histories,
            facts,
            alerts,
            investigations,
            streams,
            estimates,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
