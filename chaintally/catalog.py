"""Discovery of queries and their reference SQL definitions.

A query is a public function ``(spark, folder) -> DataFrame`` in a package's ``queries`` module. If it can be expressed
in plain SQL, the package's ``sql`` folder contains an equivalent DuckDB statement over views named after the ledger
tables. The tests validate each query against its reference SQL. The statements cast large sums to double via a
string, because DuckDB's direct cast can be off in the last digit.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "analyses", "streaming", "graph", "estimates", "models")


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"chaintally.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def load_sql_definitions() -> dict[str, str]:
    """Load self-contained SQL for every query that has a SQL definition."""
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for package in ("sources", *PACKAGES)
        if (folder := resources.files(f"chaintally.{package}") / "sql").is_dir()
        for file in folder.iterdir()
    }
    return {
        name: _with_dependencies(name, statements)
        for name in discover_queries()
        if name in statements
    }


def _with_dependencies(name: str, statements: dict[str, str]) -> str:
    """Return the named statement, recursively inlining as CTEs any statements it references by file name."""
    referenced_tables = dict.fromkeys(
        re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[name])
    )
    ctes = [
        f"{view} AS (\n{_with_dependencies(view, statements)}\n)"
        for view in referenced_tables
        if view in statements
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statements[name]}\n)"
        if ctes
        else statements[name]
    )
