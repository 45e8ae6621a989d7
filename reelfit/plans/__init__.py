"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

Queries that write files also take an `output` directory, which defaults to a new directory in the
cluster's shared storage. Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelfit.plans import (
    effects,
    live,
    models,
    splits,
    sweeps,
)

_QUERY_MODULES = (splits, effects, models, sweeps, live)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
