"""Join and union helpers that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup if it is small enough, and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from a shuffle, which a plain join to
    an aggregate over the same keys prevents by reusing the aggregate's partitioning. A null-safe join
    shuffles on its own derived keys, so skew join optimization still applies.
    """
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
