"""Approximate aggregations. Sketches are built map-side, so only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import is_period
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import LAYOUTS, WORKER
from settlemill.operators.history import deduplicate_history
from settlemill.operators.records import value_of
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed, read_table

# 2^14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (10, 25, 50, 75, 90, 99)

# Number of groups the per-task top-k employer sketches are merged in, to avoid merging them all in a single task.
MERGE_GROUPS = 64


def approx_distinct_workers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct insured workers per period and bank, per period, and per year.

    A HyperLogLog sketch per period and bank is stored, and every level is merged from the stored sketches.
    """
    sketch_table = Warehouse(spark, output).table("worker_sketches")
    sketch_table.overwrite(
        read_table(spark, data_dir, "worker_history")
        .filter(f"nss IS NOT NULL AND {is_period('period')}")
        .groupBy("period", "bank")
        .agg(
            *to_aliased_columns(
                input_rows="count(*)",
                sketch=f"hll_sketch_agg(xxhash64(nss), {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    group_key = ["year", "period", "bank"]
    return (
        with_columns(sketch_table.read(), year="left(period, 4)")
        .groupingSets([group_key, group_key[:2], group_key[:1]], *group_key)
        .agg(
            *to_aliased_columns(
                level="if(grouping(bank) = 0, 'bank', if(grouping(period) = 0, 'period', 'year'))",
                input_rows="sum(input_rows)",
                workers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .select("level", *group_key, "input_rows", "workers")
    )


def approx_salary_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive daily salaries per contribution period."""
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    return (
        deduplicate_history(read_table(spark, data_dir, "worker_history"))
        .filter(f"salary > 0 AND {is_period('period')}")
        .groupBy("period")
        .agg(
            *to_aliased_columns(
                salaries="count(*)",
                cuts=f"percentile_approx(salary, array({quantiles_sql}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), cuts))",
        )
        .selectExpr("period", "key AS percentile", "salaries", "value AS salary")
    )


def approx_heavy_employers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all employers with at least ``share`` of incoming worker lines, and none below half of that.

    Each merge group returns its top ``8 / share`` employers from a sketch four times that size. Its error from
    omitted or miscounted employers is at most ``share / 8`` of its lines, regardless of input order, so the
    summed estimates can safely be filtered at a threshold of ``0.75 * share``.
    """
    top_k = round(8 / share)
    top_k_by_group = (
        read_feed(spark, data_dir)
        .lines.filter(f"tp_mov = '{WORKER}'")
        .selectExpr(
            f"{value_of('resto', LAYOUTS[WORKER]['employer'])} AS employer",
            f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        )
        .filter("employer IS NOT NULL")
        .groupBy("merge_group")
        .agg(
            *to_aliased_columns(
                lines="count(*)",
                frequent=f"approx_top_k(employer, {top_k}, {4 * top_k})",
            )
        )
    )
    return (
        top_k_by_group.selectExpr(
            "sum(lines) AS total_lines", "flatten(collect_list(frequent)) AS frequent"
        )
        .selectExpr("total_lines", "inline(frequent) AS (employer, lines)")
        .groupBy("employer", "total_lines")
        .agg(*to_aliased_columns(estimated_lines="sum(lines)"))
        .filter(f"estimated_lines >= total_lines * {0.75 * share}D")
    )
