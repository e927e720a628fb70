"""Named queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query that writes data does so in a new directory under ``spark.checkpoint.dir``, and never modifies its
input. To run the same jobs on persistent tables, use ``python -m sensorlake`` or call ``plans`` and ``streaming``.
Most modules have a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        if not module.name.endswith("_sql"):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: query
                for name, query in members
                if query.__module__ == module.name and name[0] != "_"
            }
    return queries
