"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from inningscast.queries import (
    evaluation,
    exploration,
    exports,
    forecasts,
    preparation,
    streams,
    training,
)

QUERY_MODULES = (
    exports,
    exploration,
    preparation,
    training,
    evaluation,
    forecasts,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
