"""Column helpers for operators that must support arbitrary additional input columns."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.sql import quote_identifier


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.select(column(name)).dtypes[0][1]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate an expression used inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    Uses a generator expression so that downstream filters read the fields instead of recomputing the struct.
    """
    inlined_fields = F.inline(F.array(struct_column))
    return df.select(
        *_columns_except(df.columns, df.select(inlined_fields).columns), inlined_fields
    )


def wrap_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions, and add ``working_columns``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items()),
    )


def unwrap_input_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input of ``wrap_input_columns`` and add ``result_columns``, replacing columns of the same name."""
    return df.select(
        *_columns_except(df.schema["row"].dataType.names, result_columns, "row."),
        *result_columns,
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom value in [0, 1) that is stable across runs and task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / 2**53


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it starts no Python workers on executors."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps([*rows])), f"array<struct<{schema}>>"))
    )


def _columns_except(
    names: Iterable[str], excluded: Iterable[str], prefix: str = ""
) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [
        prefix + quote_identifier(name)
        for name in names
        if name.lower() not in excluded_lower
    ]
