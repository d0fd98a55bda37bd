"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_array(values: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"cast(array({', '.join(map(text, values))}) AS array<string>)"


def all_not_null(column_names: Iterable[str]) -> str:
    """Build a predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return " AND ".join(f"{name} IS NOT NULL" for name in column_names)


def over(partition_by: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
