"""Schemas declared as ``{column: type name}``, and casting of string columns to the declared types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from settlemill.functions.numbers import cast_if_matches
from settlemill.functions.sql import to_aliased_columns
from settlemill.functions.text import trimmed
from settlemill.sources.schemas import Columns

# Supported type names (case-insensitive) and their Spark types.
TYPE_ALIASES = {
    "varchar": "string",
    "varchar2": "string",
    "int": "int",
    "double": "double",
    "dob": "double",
    "bool": "boolean",
}

# Valid input pattern for each type. Spark's built-in casts would also accept values like 'NaN', '1d' and 'yes'.
TYPE_PATTERNS = {
    "int": "[+-]?[0-9]{1,9}",
    "double": r"[+-]?[0-9]{1,15}(\.[0-9]{1,15})?([eE][+-]?[0-9]{1,2})?",
    "boolean": "(?i)true|false",
}


def resolve_declared_types(declared_schema: Mapping[str, str]) -> Columns:
    """Return the Spark type of each declared column. Raises ``ValueError`` for unknown type names."""
    unknown_types = {
        name: type_name
        for name, type_name in declared_schema.items()
        if type_name.lower() not in TYPE_ALIASES
    }
    if unknown_types:
        raise ValueError(
            f"unknown column types {unknown_types}; use one of {', '.join(TYPE_ALIASES)}"
        )
    return {
        name: TYPE_ALIASES[type_name.lower()]
        for name, type_name in declared_schema.items()
    }


def cast_declared_columns(
    df: DataFrame, declared_schema: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns, the declared columns cast to their types, and a ``cast_failed`` flag.

    Values that cannot be cast become null and set ``cast_failed``. Blank values become null without setting it.
    """
    column_exprs, failure_conditions = {}, ["false"]
    for name, data_type in resolve_declared_types(declared_schema).items():
        column_exprs[name] = trimmed_expr = trimmed(f"`{name}`")
        if data_type in TYPE_PATTERNS:
            column_exprs[name] = cast_if_matches(
                trimmed_expr, TYPE_PATTERNS[data_type], data_type
            )
            failure_conditions.append(
                f"({trimmed_expr} IS NOT NULL AND {column_exprs[name]} IS NULL)"
            )
    return df.select(
        *keep,
        *to_aliased_columns(
            **column_exprs, cast_failed=" OR ".join(failure_conditions)
        ),
    )
