"""Tests for the shuffle and write volume of a load."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from settlemill import replay
from settlemill.operators.blocks import (
    BLOCK_LINES_SETTING,
    BUNDLE_LINES_SETTING,
    assign_bundles,
)
from settlemill.operators.feed import Feed, MaterializedFeed
from settlemill.operators.targets import WORKER_DETAILS
from settlemill.plans.loading.run import (
    catalogue_incremental_load,
    load_step_audit,
    settlement_load_run,
)
from settlemill.settings import BLOCK_COPARTITION_SETTINGS
from settlemill.sinks.tables import Table
from settlemill.sources.tables import read_table
from settlemill.storage import CODEC_SETTING
from tests.support import (
    assert_matches_sql_definition,
    to_multiset,
    make_lot,
    number_lines,
    create_session,
    write_tables,
)

SETTLEMENT_TABLES = (
    "employer_headers",
    "worker_details",
    "employer_summaries",
    "validations",
)
MANY_TASKS_SETTINGS = {
    BLOCK_LINES_SETTING: 50,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_compression_codecs(files):
    footers = [pq.read_metadata(str(file).removeprefix("file://")) for file in files]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


@pytest.fixture
def data(tmp_path):
    small_file_lines = [
        line
        for n in range(12)
        for line in number_lines(f"{n}.csv", make_lot(day=20240116 + n % 2 * 100))
    ]
    return write_tables(
        tmp_path / "data",
        feed_lines=small_file_lines + number_lines("large.csv", make_lot(workers=1000)),
    )


@pytest.fixture
def reshuffled(monkeypatch):
    """Record the names of tables that are rebalanced on append, which costs an extra shuffle."""
    table_names, original_append = set(), Table.append

    def record_and_append(table, df):
        if table.rebalance:
            table_names.add(Path(table.path).name)
        original_append(table, df)

    monkeypatch.setattr(Table, "append", record_and_append)
    return table_names


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_bundles_have_bounded_size_stay_in_one_partition_and_preserve_rows(
    spark, data, broadcast_up_to
):
    settings = {
        BUNDLE_LINES_SETTING: 200,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_up_to,
    }
    lines_df = read_table(
        create_session(
            spark, MANY_TASKS_SETTINGS | BLOCK_COPARTITION_SETTINGS | settings
        ),
        data,
        "feed_lines",
    )
    feed = MaterializedFeed(lines_df, bundled_by=["month(transfer_date)"])
    bundle_by_line = {
        (row.file_name, row.id): row.bundle for row in feed.records(["03"]).collect()
    }
    assert max(Counter(bundle_by_line.values()).values()) <= 200 + 50

    workers_df = WORKER_DETAILS.rows(feed)
    row_partitions = workers_df.selectExpr(
        "file_name", "id", "transfer_date", "spark_partition_id()"
    ).collect()
    assert (
        len({(bundle_by_line[row[:2]], *row[2:]) for row in row_partitions})
        == len(set(bundle_by_line.values()))
        == 7
    )
    assert to_multiset(workers_df) == to_multiset(WORKER_DETAILS.rows(Feed(lines_df)))


def test_settlement_tables_write_one_file_per_partition_without_rebalancing(
    spark, data, tmp_path, reshuffled
):
    audit_df = load_step_audit(
        create_session(spark, MANY_TASKS_SETTINGS), data, str(tmp_path)
    )
    assert_matches_sql_definition(load_step_audit, data, audit_df)
    assert reshuffled.isdisjoint(SETTLEMENT_TABLES)
    for table in SETTLEMENT_TABLES:
        assert set(
            Counter(
                file.parent for file in tmp_path.glob(f"history/{table}/*/*/*.parquet")
            ).values()
        ) == {1}


def test_staging_history_and_materialized_feed_use_zstd(spark, data, tmp_path):
    assert_matches_sql_definition(
        settlement_load_run, data, settlement_load_run(spark, data, str(tmp_path))
    )
    assert (
        get_compression_codecs(tmp_path.glob("staging/**/*.parquet"))
        == get_compression_codecs(tmp_path.glob("history/**/*.parquet"))
        == {"ZSTD"}
    )
    assert get_compression_codecs(
        MaterializedFeed(read_table(spark, data, "feed_lines"))
        .stored_lines()
        .inputFiles()
    ) == {"ZSTD"}


def test_respects_session_compression_codec(spark, tmp_path):
    session = create_session(spark, {CODEC_SETTING: "snappy"})
    Table(session, str(tmp_path)).append(session.range(3))
    assert get_compression_codecs(tmp_path.glob("*.parquet")) == {"SNAPPY"}


def test_incremental_load_selects_files_without_shuffling_feed_lines(
    spark, data, monkeypatch, capsys
):
    def explain_and_abort(lines_df, folder):
        lines_df.explain()
        raise InterruptedError

    monkeypatch.setattr(replay, "write_feed_files", explain_and_abort)
    with pytest.raises(InterruptedError):
        catalogue_incremental_load(
            create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), data
        )
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("blocks", "bundles"), [(2, 1), (32, 8), (320, 20)])
def test_bundle_size_scales_down_for_small_inputs(spark, blocks, bundles):
    blocks_df = spark.range(blocks).selectExpr(
        "'a.csv' AS file_name", "id AS block", "8192 AS lines"
    )
    assert (
        assign_bundles(blocks_df, "lines", ["file_name"])
        .select("bundle")
        .distinct()
        .count()
        == bundles
    )
