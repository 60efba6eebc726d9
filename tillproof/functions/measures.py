"""Helpers that build lists of aliased expressions for ``select`` and ``agg``.

Fixed formulas are written as SQL expressions throughout the library. Strings from callers or
from the data are passed through ``lit``, ``isin`` or :func:`sql_string_literal` instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sql_string_literal(text: str) -> str:
    """Return a SQL literal for the text, hex-encoded to prevent SQL injection."""
    return f"string(X'{text.encode().hex()}')"


def nullable_sums(data_type: str, /, *columns: str, **expressions: str) -> list[Column]:
    """Build sums cast to ``data_type`` that are null for empty or all-null input."""
    return _wrap_exprs("CAST(sum(", f") AS {data_type})", columns, expressions)


def sums_or_zero(
    data_type: str, /, *columns: str, where: str | None = None, **expressions: str
) -> list[Column]:
    """Build sums over rows matching ``where``, coalesced to 0 and cast to ``data_type``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return _wrap_exprs(
        "CAST(coalesce(sum(",
        f"){filter_clause}, 0) AS {data_type})",
        columns,
        expressions,
    )


def cast_columns(data_type: str, /, *columns: str, **expressions: str) -> list[Column]:
    """Cast columns and named expressions to ``data_type``."""
    return _wrap_exprs("CAST(", f" AS {data_type})", columns, expressions)


def _wrap_exprs(
    prefix: str, suffix: str, columns: tuple[str, ...], expressions: dict[str, str]
) -> list[Column]:
    operands = {column: column for column in columns} | expressions
    return named_exprs(
        **{name: prefix + operand + suffix for name, operand in operands.items()}
    )
