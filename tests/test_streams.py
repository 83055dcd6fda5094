"""Tests for streaming queries across micro-batches and retries."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from settlemill.cli import main
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_table_stream
from settlemill.streaming import feed_ingest
from settlemill.streaming.alerts import start_control_arrival, start_failure_bursts
from settlemill.streaming.payments import start_payment_dedupe
from tests.support import (
    make_arrow_table,
    make_control_text,
    write_feed_file,
    write_control_file,
    make_lot,
    stored,
)

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def arrive(spark, tmp_path):
    def append_and_process(start_query, table_name, *rows):
        input_dir = str(tmp_path / "inbox")
        spark.createDataFrame(make_arrow_table(table_name, rows)).write.parquet(
            input_dir, "append"
        )
        start_query(
            read_table_stream(spark, input_dir, table_name),
            Warehouse(spark, str(tmp_path)),
        ).awaitTermination()

    return append_and_process


def inject_failure_after_write(patch, method_name, table_name):
    """Make the stream fail after a successful write but before the batch is committed to the checkpoint."""
    original_write = getattr(Table, method_name)

    def write_then_fail(table, df):
        original_write(table, df)
        if table.path.endswith(table_name):
            raise InterruptedError

    patch.setattr(Table, method_name, write_then_fail)


def test_feed_files_are_loaded_and_logged_exactly_once(spark, tmp_path, monkeypatch):
    watch_args = ["watch", str(tmp_path), str(tmp_path)]
    write_feed_file(tmp_path, "a.csv", make_lot())
    write_feed_file(tmp_path, "b[1].csv", make_lot())
    (tmp_path / "feed/old").mkdir()
    (tmp_path / "feed/old/c.csv").write_text((tmp_path / "feed/a.csv").read_text())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, "append", "load_log")
        main(watch_args, spark)
    write_feed_file(tmp_path, "a.v2.csv", make_lot())
    assert main(watch_args, spark) == 0

    worker_counts = Counter(
        row["file_name"] for row in stored(tmp_path / "history/worker_details")
    )
    assert worker_counts == {"a.csv": 2, "b[1].csv": 2, "a.v2.csv": 2}
    assert sorted(
        row["nom_archivo"] for row in stored(tmp_path / "history/load_log")
    ) == ["a", "a", "b[1]"]


def test_micro_batch_reads_each_input_line_once(spark, tmp_path):
    write_feed_file(tmp_path, "a.csv", make_lot())
    write_control_file(tmp_path, "FECHa.TXT", make_control_text())
    query = feed_ingest.watch_landing_folder(
        str(tmp_path), Warehouse(spark, str(tmp_path))
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        make_lot()
    ) + make_control_text().count("\n")
    assert [row["status"] for row in stored(tmp_path / "history/load_outcomes")] == [
        "ok"
    ]


def test_payments_are_deduplicated_across_batches_and_retries(
    arrive, tmp_path, monkeypatch
):
    def make_payments(*employers):
        return [
            {"employer": employer, "file_name": str(employers)}
            for employer in employers
        ]

    arrive(start_payment_dedupe, "payment_history", *make_payments("a", "a", None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, "replace_partitions", "distinct_payments")
        arrive(start_payment_dedupe, "payment_history", *make_payments("a", "b"))
    arrive(start_payment_dedupe, "payment_history", *make_payments("b", "c", None))
    assert Counter(row["employer"] for row in stored(tmp_path / "history")) == Counter(
        ["a", "b", "c", None]
    )


def test_control_file_wait_times_out_when_only_feed_files_arrive(arrive, tmp_path):
    arrive(start_control_arrival, "landing_files", ("a.csv", "feed", NOON))
    arrive(
        start_control_arrival,
        "landing_files",
        ("b.csv", "feed", NOON + timedelta(hours=12)),
    )
    assert not stored(tmp_path / "history")
    arrive(
        start_control_arrival,
        "landing_files",
        ("c.csv", "feed", NOON + timedelta(hours=13)),
    )
    assert [
        (row["file_name"], row["status"]) for row in stored(tmp_path / "history")
    ] == [("a.csv", "timed_out")]


def test_late_file_events_produce_exactly_one_outcome_per_file(arrive, tmp_path):
    def make_event(name, hours):
        return (
            name,
            "control" if name.startswith("FECH") else "feed",
            NOON + timedelta(hours=hours),
        )

    arrive(
        start_control_arrival,
        "landing_files",
        make_event("FECHa.TXT", 1),
        make_event("FECHz.TXT", 48),
    )
    arrive(
        start_control_arrival,
        "landing_files",
        make_event("a.csv", 0),
        make_event("b.csv", 0),
        make_event("c.csv", 0),
    )
    arrive(
        start_control_arrival,
        "landing_files",
        make_event("FECHb.txt", 2),
        make_event("a.csv", 0),
        make_event("FECHc.TXT", 61),
    )
    assert sorted(
        (row["file_name"], row["status"], row["control_file"])
        for row in stored(tmp_path / "history")
    ) == [
        ("a.csv", "ready", "FECHa.TXT"),
        ("b.csv", "ready", "FECHb.txt"),
        ("c.csv", "timed_out", None),
    ]


def test_late_failure_event_merges_two_bursts(arrive, tmp_path):
    def make_failure(id_, minutes):
        return {
            "id": id_,
            "started_at": NOON + timedelta(minutes=minutes),
            "error_text": "failed",
        }

    arrive(
        start_failure_bursts, "step_results", make_failure(1, 60), make_failure(2, 0)
    )
    assert [row["failures"] for row in stored(tmp_path / "history")] == [1, 1]
    arrive(start_failure_bursts, "step_results", make_failure(3, 30))
    (burst,) = stored(tmp_path / "history")
    assert (burst["first_at"], burst["failures"], burst["first_id"]) == (NOON, 3, 1)


def test_only_month_partitions_with_changed_bursts_are_rewritten(arrive, tmp_path):
    def make_failure(id_, minutes):
        return {
            "id": id_,
            "started_at": datetime(2024, 3, 1) + timedelta(minutes=minutes),
            "error_text": "failed",
        }

    arrive(
        start_failure_bursts,
        "step_results",
        make_failure(1, -50_000),
        make_failure(2, -20),
        make_failure(3, 20),
    )
    january_files = set(tmp_path.glob("history/failure_bursts/month=2024-01/*"))
    arrive(start_failure_bursts, "step_results", make_failure(4, 0))
    assert january_files and january_files == set(
        tmp_path.glob("history/failure_bursts/month=2024-01/*")
    )
    assert [
        (row["first_id"], row["failures"]) for row in stored(tmp_path / "history")
    ] == [(1, 1), (2, 3)]


def test_file_with_old_modification_time_is_processed(arrive, tmp_path):
    failure = {"id": 1, "started_at": NOON, "error_text": "failed"}
    arrive(start_failure_bursts, "step_results", failure)
    pq.write_table(
        make_arrow_table("step_results", [failure]), tmp_path / "inbox/old.parquet"
    )
    os.utime(tmp_path / "inbox/old.parquet", (NOON.timestamp(),) * 2)
    arrive(start_failure_bursts, "step_results")
    assert [row["failures"] for row in stored(tmp_path / "history")] == [2]
