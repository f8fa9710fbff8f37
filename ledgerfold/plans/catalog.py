"""Catalog of named queries and their equivalent DuckDB SQL statements."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans import (
    auction_reports,
    basics,
    bidding,
    contacts,
    fuel,
    integrity,
    predictions,
    quotes,
    staff,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bidding,
    quotes,
    auction_reports,
    fuel,
    staff,
    contacts,
    integrity,
    streams,
    predictions,
    upkeep,
    basics,
)
_SQL = files("ledgerfold.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL file. Only queries with an exact SQL equivalent have one."""
    return (_SQL / f"{name}.sql").is_file()


def sql_steps(name: str) -> dict[str, str]:
    """Load a query's SQL and its transitive dependencies, declared in ``-- uses:`` lines, in dependency order."""
    sql = (_SQL / f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            steps |= sql_steps(dependency)
    return steps | {name: sql}


def standalone_sql(name: str) -> str:
    """Build a single SQL statement with the query's dependencies as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
