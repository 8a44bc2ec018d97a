"""Catalog of named queries: functions of (spark, data_dir) that query a directory of landed tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "operators", "quality", "analytics", "models", "streaming")


def discover_queries(
    packages: tuple[str, ...] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = (import_module(f"draftlens.{package}.queries") for package in packages)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
