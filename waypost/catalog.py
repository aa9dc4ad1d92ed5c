"""Registry of built-in queries and their reference SQL definitions.

Each definition is a simple, unoptimized implementation in DuckDB SQL that reads views named after the source tables.
It is stored in the ``sql`` directory next to the query's code, and the tests compare the results of the two. In a
definition, ``{name}`` expands to another definition as a subquery, and ``{km a b}`` expands to the great-circle
distance between the ``latitude`` and ``longitude`` of two table aliases.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "eventlog",
    "locating",
    "mobility",
    "zones",
    "social",
    "offers",
    "models",
    "plans",
    "streaming",
)

_HAVERSINE_KM_SQL = (
    r"(2 * 6371 * asin(sqrt(abs(pow(sin(radians(\2.latitude - \1.latitude) / 2), 2)"
    r" + cos(radians(\1.latitude)) * cos(radians(\2.latitude))"
    r" * pow(sin(radians(\2.longitude - \1.longitude) / 2), 2)))))"
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [
        importlib.import_module(f"waypost.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Return the named SQL definition with all placeholders expanded, or None if it does not exist."""
    for package in PACKAGES:
        sql_file = files(f"waypost.{package}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = re.sub(
                r"\{km (\w+) (\w+)\}",
                _HAVERSINE_KM_SQL,
                sql_file.read_text(encoding="utf-8"),
            )
            return re.sub(
                r"\{(\w+)\}", lambda match: "(\n" + sql_definition(match[1]) + ")", sql
            )
    return None
