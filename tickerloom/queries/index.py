"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickerloom.queries import (
    checks,
    documents,
    industries,
    prices,
    quarterly,
    ratios,
    returns,
    statements,
    streams,
    transfers,
    warehouse,
)

_QUERY_MODULES = (
    *(warehouse, statements, quarterly, ratios, prices, returns),
    *(documents, checks, industries, transfers, streams),
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
