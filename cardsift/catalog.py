"""Catalog of built-in queries, discovered from the `queries` module of each package."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "reports",
    "detection",
    "networks",
    "models",
    "streaming",
)


class Query(NamedTuple):
    name: str
    package: str
    run: Callable[..., DataFrame]

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    def takes(self, option: str) -> bool:
        """Return whether the query accepts a parameter, e.g. `job_dir`, `rules_file` or `as_of`."""
        return option in inspect.signature(self.run).parameters


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in PACKAGES:
        module = import_module(f"cardsift.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = Query(name, package, member)
    return queries
