"""Named query discovery for the CLI and tests."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from chatgauge.plans import (
    boards,
    charts,
    chat,
    consumer,
    directory,
    live,
    models,
    producer,
    quality,
    reports,
)

_QUERY_MODULES = (
    directory,
    producer,
    consumer,
    boards,
    charts,
    live,
    quality,
    reports,
    chat,
    models,
)


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions keyed by name, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in public_functions(module).items()
    }


def sql_for(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    sql_module = import_module(f"{named_queries()[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)
