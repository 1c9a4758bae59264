"""Predefined queries over a directory of raw tables.

Each query takes ``(spark, data_dir)`` plus any optional parameters, and returns a flat schema
with amounts as doubles. Queries that publish data also take an ``output`` directory, which
defaults to a new one under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL,
the ``sql`` directory holds the equivalent statement under the query's name.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

QUERY_MODULES = (
    "mailing",
    "customers",
    "cleaning",
    "workbooks",
    "updates",
    "analytics",
    "matching",
    "predictions",
)


def named_queries() -> dict[str, Callable]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module}") for module in QUERY_MODULES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
