"""Look up queries and their SQL statements by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from sitegauge import plans


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every `sitegauge.plans` subpackage, keyed by name."""
    return {
        name: query
        for subpackage in _import_subpackages()
        for name, query in inspect.getmembers(subpackage, inspect.isfunction)
        if query.__module__ == subpackage.__name__ and not name.startswith("_")
    }


@cache
def sql_statements() -> dict[str, str]:
    """Return each SQL file's text by name. Statements may read input tables and other statements."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for subpackage in _import_subpackages()
        for file in resources.files(subpackage).iterdir()
        if file.name.endswith(".sql")
    }


def get_statement_dependencies(statement: str) -> dict[str, str]:
    """Return the named statements that `statement` transitively depends on, in topological order."""
    statements, dependencies = sql_statements(), {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in statements and name not in dependencies:
            dependencies |= get_statement_dependencies(statements[name]) | {
                name: statements[name]
            }
    return dependencies


def build_standalone_sql(statement: str) -> str:
    """Combine `statement` and its dependencies as CTEs in one DuckDB query over the input tables."""
    ctes = get_statement_dependencies(statement) | {"answer": statement}
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM answer"


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the query `name`."""
    return build_standalone_sql(sql_statements()[name])


def _import_subpackages() -> list[ModuleType]:
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return [importlib.import_module(module.name) for module in modules if module.ispkg]
