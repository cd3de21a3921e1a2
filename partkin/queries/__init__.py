"""Predefined queries over a directory containing the seven input tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that wrap a
job write its output to a new directory under ``spark.checkpoint.dir`` and read it back.

Queries that can be expressed in plain SQL have a DuckDB SQL file of the same name next to their
code. It serves as documentation and as an independent check, and builds on ``shared_views.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

# Default category filter and maximum link weight for the queries.
DEFAULT_CATEGORY = "Microcontrollers and Processors"
DEFAULT_MAX_WEIGHT = 10_000


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's subpackages, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, value in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module_info.name
                and name[0] != "_"
            ):
                queries[name] = value
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return with_shared_views(sql_file.read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    views_sql = (resources.files(__name__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views_sql}SELECT * FROM (\n{statement}\n)"
