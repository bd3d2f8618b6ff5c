"""Registry of named queries. Each query takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    "vigia.plans.queries",
    "vigia.reports.queries",
    "vigia.monitoring.queries",
    "vigia.networks.queries",
    "vigia.learning.queries",
    "vigia.estimates.queries",
    "vigia.quality.queries",
    "vigia.maintenance.queries",
    "vigia.plans.steps",
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in map(importlib.import_module, _QUERY_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
