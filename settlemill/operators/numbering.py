"""Assign global or per-group row numbers without moving a whole table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.storage import Scratch


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    per: Sequence[str] = (),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers to ``df``, starting at 1 within each ``per`` group.

    Rows are range-partitioned, sorted and materialized, because range boundaries are sampled and would differ
    between evaluations. A row's number is its position in its partition plus the sizes of the preceding partitions.
    Only those sizes, one row per shuffle partition, go through a single task. Ties in ``order_by`` are broken by
    source partition ID, so heavily repeated values do not skew one partition. The ``per`` columns must not be null.
    """
    order_by = [*per, *order_by, "_source"]
    sorted_df = (
        with_columns(df, _source="spark_partition_id()")
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    sorted_df = with_columns(
        sorted_df, _range="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    sorted_df = (scratch or Scratch(df.sparkSession)).keep(sorted_df)

    join_keys = [*per, "_range"]
    partition_clause = f"PARTITION BY {', '.join(per)}" if per else ""
    offsets = (
        sorted_df.groupBy(join_keys)
        .agg(*to_aliased_columns(size="count(*)", last_place="max(_place)"))
        .selectExpr(
            *join_keys,
            f"sum(size) OVER ({partition_clause} ORDER BY _range) - last_place AS _shift",
        )
    )
    joined_df = sorted_df.join(offsets if per else offsets.hint("broadcast"), join_keys)
    return joined_df.selectExpr(f"_place + _shift AS {output_col}", *df.columns)
