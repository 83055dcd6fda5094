"""Tests for the query plan properties required to run at scale."""

import re
from datetime import datetime

import pytest

from settlemill.operators.blocks import (
    BLOCK_LINES_SETTING,
    join_file_columns,
    with_previous,
)
from settlemill.operators.joins import attach
from settlemill.operators.targets import TARGETS, WORKER_DETAILS
from settlemill.registry import discover_jobs
from settlemill.settings import BLOCK_COPARTITION_SETTINGS
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed, read_with_full_parallelism
from tests.support import make_lot, number_lines, create_session, write_tables

# Make a few kilobytes of test data split the way hundreds of megabytes would on a cluster.
AGGRESSIVE_SPLIT_SETTINGS = {
    BLOCK_LINES_SETTING: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_target_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_tables, plan_of
):
    feed = read_feed(spark, odd_tables).shared()
    for target in TARGETS:
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
            plan_of(target.rows(feed)),
        )


def test_forward_fill_shuffles_lines_once_by_block(spark, odd_tables, plan_of):
    plan = plan_of(
        discover_jobs()["feed_carry_down"](
            create_session(spark, AGGRESSIVE_SPLIT_SETTINGS), odd_tables
        )
    )
    plan_above_scan = plan[: plan.index("FileScan")]
    assert len(re.findall("Exchange", plan_above_scan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(file_name#\d+, block#", plan_above_scan
    )


def test_gap_detection_prunes_record_payload_column(spark, odd_tables, plan_of):
    assert "resto" not in plan_of(
        discover_jobs()["feed_sequence_gaps"](spark, odd_tables)
    )


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    df = (
        create_session(spark, AGGRESSIVE_SPLIT_SETTINGS)
        .range(0, 50_000, 1, 8)
        .selectExpr("if(id % 50 = 0, id, 1) AS key", "id")
    )
    joined_df = attach(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def get_shuffle_partitionings(df, column):
    """Return the partitioning of each shuffle in the executed plan whose schema includes ``column``."""
    partitionings = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            partitionings.append(
                re.sub(r"#\d+L?", "", node.outputPartitioning().toString())
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return partitionings


def test_payment_join_shuffles_large_settlement_only_by_block(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_lines=number_lines("a.csv", make_lot(workers=6000) + make_lot(folio=8)),
    )
    session = create_session(
        spark,
        AGGRESSIVE_SPLIT_SETTINGS
        | BLOCK_COPARTITION_SETTINGS
        | {"spark.sql.adaptive.enabled": "false"},
    )
    df = WORKER_DETAILS.rows(read_feed(session, data_dir)).select("nss", "payment_id")
    assert len(df.collect()) == 6002
    assert get_shuffle_partitionings(df, "resto") == [
        "hashpartitioning(file_name, block, 8)"
    ]


def test_lag_and_file_column_join_shuffle_by_block_without_sort_aggregate(
    spark, odd_tables, plan_of
):
    feed = read_feed(
        create_session(
            spark, AGGRESSIVE_SPLIT_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
        ),
        odd_tables,
    )
    for df in (
        with_previous(feed.lines, "resto"),
        join_file_columns(feed.lines, feed.files),
    ):
        assert "SortAggregate" not in plan_of(df)
        assert all(
            "block" in partitioning
            for partitioning in get_shuffle_partitionings(df, "resto")
        )


def test_current_run_filter_prunes_partitions_from_other_days(spark, tmp_path, plan_of):
    for day in (1, 2):
        warehouse = Warehouse(spark, str(tmp_path), datetime(2024, 3, day))
        df = spark.sql(
            f"SELECT 'day{day}.csv' AS file_name, DATE '2024-01-01' AS transfer_date"
        )
        warehouse.history("t").append(warehouse.stamped(df))
    current_run_df = warehouse.of_this_run(warehouse.history("t").read())
    assert [row.file_name for row in current_run_df.collect()] == ["day2.csv"]
    assert re.search(
        r"PartitionFilters: \[[^]]*StartsWith\(shelf#\d+, 20240302_\)",
        plan_of(current_run_df),
    )


def test_read_repartitions_only_tables_with_too_few_row_groups(
    spark, tmp_path, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    if cores < 4:
        pytest.skip("one task does not leave most cores idle")
    df = spark.range(0, 1000, 1, cores).selectExpr("id", "'all' AS part")
    df.coalesce(1).write.parquet(f"{tmp_path}/single.parquet")
    df.write.parquet(f"{tmp_path}/flat.parquet")
    df.write.partitionBy("part").parquet(f"{tmp_path}/nested.parquet")

    rows = (
        read_with_full_parallelism(spark, str(tmp_path), "single", "id")
        .selectExpr("id", "spark_partition_id()")
        .collect()
    )
    assert (
        sorted(row.id for row in rows) == list(range(1000))
        and len({row[1] for row in rows}) == cores
    )
    for name in ("flat", "nested"):
        assert "Exchange" not in plan_of(
            read_with_full_parallelism(spark, str(tmp_path), name, "id")
        )
