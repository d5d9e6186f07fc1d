"""Registry of named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import (
    audits,
    cleansing,
    dashboard,
    files,
    fits,
    geography,
    panels,
    population,
    publishing,
    streams,
    trends,
    upkeep,
)

_QUERY_MODULES = (
    files,
    cleansing,
    panels,
    publishing,
    upkeep,
    audits,
    dashboard,
    population,
    trends,
    geography,
    fits,
    streams,
)


@dataclass(frozen=True)
class NamedQuery:
    """A query function and its optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def discover_queries() -> dict[str, NamedQuery]:
    """Return a ``NamedQuery`` for each public function defined in a query module, keyed by name."""
    return {
        name: NamedQuery(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
