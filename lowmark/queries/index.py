"""Query registry for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lowmark.queries import (
    alerts,
    deliveries,
    fleet,
    ingest,
    levels,
    predictions,
    runs,
    state,
    streams,
)

_QUERY_MODULES = (
    runs,
    ingest,
    state,
    levels,
    alerts,
    deliveries,
    fleet,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
