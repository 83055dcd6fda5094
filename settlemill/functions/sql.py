"""Helpers for building SQL strings and using them with the DataFrame API."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a column, table or database name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def is_in(value: str, options: Iterable[str]) -> str:
    """Build an ``IN`` predicate over the given strings, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def matches_fully(value: str, pattern: str) -> str:
    """Check whether ``value`` fully matches a regex. Unlike ``^...$``, this rejects a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored_pattern)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
