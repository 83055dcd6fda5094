"""Compare approximate aggregations and table profiles with exact results."""

import random
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from settlemill.definitions import expand_query
from settlemill.plans.history.upkeep import PROFILED_TABLES, history_table_profile
from settlemill.plans.reports.estimates import (
    approx_distinct_workers,
    approx_heavy_employers,
    approx_salary_quantiles,
)
from tests import odd_data
from tests.support import number_lines, run_duckdb_query, write_tables


@pytest.fixture(scope="module", params=["sample", "odd", "crowded"])
def data(request, sample_data, odd_tables, tmp_path_factory):
    """Return a dataset path. In "crowded", cardinality far exceeds sketch capacity and heavy-hitter employers come first."""
    if request.param != "crowded":
        return odd_tables if request.param == "odd" else str(sample_data / "sf0.1")
    rng = random.Random(4)
    employers = ["heavy"] * 1000 + ["light"] * 499 + [str(i) for i in range(98_501)]
    workers = [
        {
            "nss": str(rng.randrange(70_000)),
            "period": f"20230{1 + i % 2}",
            "bank": rng.choice(("1", None)),
        }
        | {
            "salary": Decimal(rng.randrange(10**6)).scaleb(-2),
            "file_name": "a",
            "processed_at": odd_data.START_TIME,
        }
        for i in range(100_000)
    ]
    lines = number_lines("a.csv", [("03", employer) for employer in employers])
    return write_tables(
        tmp_path_factory.mktemp("crowded"), feed_lines=lines, worker_history=workers
    )


def compute_exact_results(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_duckdb_query(data_dir, expand_query(sql)).to_pylist()
    ]


def test_distinct_workers(spark, data):
    sql = """
        SELECT CASE grouping(period, bank) WHEN 0 THEN 'bank' WHEN 1 THEN 'period' ELSE 'year' END,
            year, period, bank, count(*), count(DISTINCT nss)
        FROM (SELECT *, period[:4] AS year FROM worker_history JOIN valid_periods USING (period) WHERE nss IS NOT NULL)
        GROUP BY year, ROLLUP (period, bank)"""
    exact_counts = {row[:5]: row[5] for row in compute_exact_results(data, sql)}
    estimates = approx_distinct_workers(spark, data).collect()
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(row.workers - exact_counts[row[:5]]) <= max(2, 0.05 * exact_counts[row[:5]])
        for row in estimates
    )


def test_salary_quantiles(spark, data):
    sql = """SELECT period, list(salary ORDER BY salary)
        FROM standing_workers JOIN valid_periods USING (period) WHERE salary > 0 GROUP BY period"""
    salaries = dict(compute_exact_results(data, sql))
    estimates = approx_salary_quantiles(spark, data).collect()
    assert len(estimates) == 6 * len(salaries)
    for period, percentile, count, salary in estimates:
        lower_rank = bisect_left(salaries[period], salary)
        upper_rank = bisect_right(salaries[period], salary)
        assert count == len(salaries[period]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile / 100 + 0.005) * count + 1
            and upper_rank >= (percentile / 100 - 0.005) * count - 1
        )


def test_heavy_hitter_employers(spark, data):
    sql = "SELECT @code(1, 11) AS e, count(*) FROM feed_file_lines WHERE tp_mov = '03' AND e IS NOT NULL GROUP BY e"
    exact_counts = dict(compute_exact_results(data, sql))
    total = sum(exact_counts.values())
    heavy_hitters = approx_heavy_employers(spark, data).collect()
    assert {
        employer for employer, count in exact_counts.items() if count >= 0.01 * total
    } <= {row.employer for row in heavy_hitters}
    for employer, total_lines, estimate in heavy_hitters:
        assert total_lines == total and exact_counts[employer] >= 0.005 * total >= abs(
            estimate - exact_counts[employer]
        )


def test_table_profile(spark, odd_tables):
    tables = {
        name: pq.read_table(f"{odd_tables}/{name}.parquet") for name in PROFILED_TABLES
    }
    assert sorted(
        history_table_profile(spark, odd_tables).drop("data_type").collect()
    ) == sorted(
        (
            name,
            column,
            position,
            table.num_rows,
            table.num_columns,
            table[column].null_count,
        )
        for name, table in tables.items()
        for position, column in enumerate(table.column_names, start=1)
    )
