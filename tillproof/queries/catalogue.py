"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillproof.queries import (
    checks,
    costs,
    fees,
    merchants,
    models,
    rates,
    reports,
    settlements,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    fees,
    rates,
    costs,
    checks,
    settlements,
    merchants,
    reports,
    streams,
    models,
)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("sql/*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the modules' public functions in definition order, excluding imported ones."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return get_public_functions(*_MODULES)


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates, models and workbook readers do not."""
    return name in _SQL_FILES


def sql(name: str) -> str:
    """Build a query's reference SQL as a single DuckDB statement over the input tables.

    Dependencies listed in a file's ``-- uses:`` line become common table expressions (CTEs).
    Each CTE is named after its file unless aliased with ``file as name``.
    """
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str | None = None) -> None:
        sql_text = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql_text):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or file_stem, sql_text)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql_text})" for cte_name, sql_text in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
