"""Daily warehouse loads: incremental reads and writes, failure recovery, and downstream use of the tables."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from shutil import copytree

import pyarrow as pa
import pytest

from settlemill import replay
from settlemill.cli import EXIT_NEEDS_ATTENTION, main
from settlemill.operators.targets import TARGETS
from settlemill.plans.loading import outcomes, run
from settlemill.plans.loading.run import load_landing_folder
from settlemill.plans.loading.targets import load_payments
from settlemill.plans.quality.matching import unpaid_records
from settlemill.plans.reconciliation.figures import reconcile_counts
from settlemill.plans.reports.workforce import workforce_turnover
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import read_feed_files
from tests.support import (
    make_arrow_table,
    make_control_text,
    write_feed_file,
    write_control_file,
    make_lot,
    number_lines,
    make_settlement,
    stored,
    write_tables,
)

LOADED_TABLES = [
    *(target.table for target in TARGETS),
    "feed_archive",
    "loaded_figures",
]

# Load phases in execution order. Tables within a phase can be written concurrently.
PHASES = {
    "ledger": ["started_loads", "control_lines"],
    "targets": [
        *(target.table for target in TARGETS),
        "feed_archive",
        "control_figures",
    ],
    "figures": ["loaded_figures"],
    "log": ["finished_loads", "load_log"],
    "checks": ["load_outcomes", "count_status", "amount_status"],
    "listing": ["landed_files"],
}


def load(spark, landing, output, **options):
    outcomes_df = load_landing_folder(spark, str(landing), str(output), **options)
    return dict(outcomes_df.select("file_name", "status").collect())


def count_table_rows(
    output,
    tables=(
        *LOADED_TABLES,
        "control_lines",
        "control_figures",
        "count_status",
        "load_outcomes",
    ),
):
    return {table: len(stored(output / "history" / table)) for table in tables}


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    output = tmp_path_factory.mktemp("warehouse")
    write_feed_file(landing, "a.csv", make_lot())
    write_control_file(landing, "FECHa.TXT", make_control_text())
    assert load(spark, landing, output) == {"a.csv": "ok"}
    return landing, output


@pytest.fixture
def stop_appends(monkeypatch):
    """Return a mutable set of table paths where appends fail, after the files' existing rows have been deleted."""
    failing_paths = set()
    original_append = Table.append

    def append_or_fail(table, df):
        if table.path in map(str, failing_paths.copy()):
            raise InterruptedError
        original_append(table, df)

    monkeypatch.setattr(Table, "append", append_or_fail)
    return failing_paths


def test_regular_load_recovers_all_rows_after_reload_fails_in_any_phase(
    spark, first_day, tmp_path, stop_appends
):
    landing, baseline_output = first_day

    def interrupt_and_resume(phase):
        output = copytree(baseline_output, tmp_path / phase)
        stop_appends.update(
            failing_paths := {output / "history" / table for table in PHASES[phase]}
        )
        with pytest.raises(InterruptedError):
            load(spark.newSession(), landing, output, reload=True)
        stop_appends.difference_update(failing_paths)
        return load(spark.newSession(), landing, output), count_table_rows(output)

    with ThreadPoolExecutor(3) as pool:
        results = dict(zip(PHASES, pool.map(interrupt_and_resume, PHASES), strict=True))
    assert results == dict.fromkeys(
        PHASES, ({"a.csv": "ok"}, count_table_rows(baseline_output))
    )


def test_partially_reloaded_file_missing_from_landing_is_unfinished(
    spark, first_day, tmp_path, stop_appends
):
    output = copytree(first_day[1], tmp_path / "out")
    stop_appends.add(output / "history/worker_details")
    with pytest.raises(InterruptedError):
        load(spark, first_day[0], output, reload=True)
    write_feed_file(tmp_path, "notes.txt", [])
    assert load(spark, tmp_path, output) == {
        "a.csv": "unfinished",
        "notes.txt": "ignored",
    }


def test_incremental_run_does_not_reread_or_rewrite_processed_files(
    spark, first_day, tmp_path
):
    landing = copytree(first_day[0], tmp_path / "in")
    output = copytree(first_day[1], tmp_path / "out")
    for file in landing.glob("*/*"):
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    existing_files = {
        *output.glob("history/**/*.parquet"),
        *output.glob("exports/**/*.csv"),
    }
    write_feed_file(landing, "b.csv", make_lot())
    assert load(spark, landing, output) == {"a.csv": "ok", "b.csv": "unchecked"}
    assert all(file.exists() for file in existing_files)


def test_scans_only_requested_files(spark, tmp_path):
    for name in ("a.csv", "b [1]+ 100%'.csv", "c.csv"):
        write_feed_file(tmp_path, name, make_lot())
    lines_df = read_feed_files(spark, f"{tmp_path}/feed", names=["b [1]+ 100%'.csv"])
    assert len(lines_df.collect()) == len(make_lot())
    scan = lines_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_replacing_a_file_rewrites_only_part_of_its_month_partition(spark, tmp_path):
    month_lines = [
        row for i in range(40) for row in number_lines(f"{i}.csv", make_lot())
    ]
    load_payments(
        spark, write_tables(tmp_path / "month", feed_lines=month_lines), str(tmp_path)
    )
    original_files = set(tmp_path.glob("history/payments/*/*/*.parquet"))
    load_payments(
        spark,
        write_tables(
            tmp_path / "resent", feed_lines=number_lines("7.csv", make_lot() * 2)
        ),
        str(tmp_path),
    )
    assert (
        len(original_files) == 4 and sum(file.exists() for file in original_files) == 3
    )
    assert len(stored(tmp_path / "history/payments")) == 41


def test_loads_on_different_days_write_to_separate_partitions(spark, tmp_path):
    df = spark.createDataFrame(
        pa.table(
            {"file_name": ["a.csv"], "transfer_date": [datetime(2024, 1, 5).date()]}
        )
    )
    for day in (6, 7):
        Warehouse(spark, str(tmp_path), datetime(2024, 1, day)).history("t").append(df)
    assert len(list(tmp_path.glob("history/t/transfer_month=2024-01/shelf=*"))) == 2


def test_rejects_empty_file_and_audits_steps_before_run_ends(
    spark, tmp_path, monkeypatch
):
    output, audit_snapshot = tmp_path / "out", {}

    def snapshot_and_fail(*args):
        audit_snapshot.update(
            {
                name: stored(output / "history" / name)
                for name in ("audit", "step_audit")
            }
        )
        raise OSError("the export folder is full" + "!" * 200)

    write_feed_file(tmp_path, "a.csv", make_lot())
    write_feed_file(tmp_path, "empty.csv", [])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(outcomes, "write_comparison", snapshot_and_fail)
        load(spark, tmp_path, output, audit_steps=True)
    assert {target.table for target in TARGETS} < {
        row["table_name"] for row in audit_snapshot["audit"]
    }
    step_counts = Counter(row["step"] for row in audit_snapshot["step_audit"])
    assert step_counts == {"read": 2, "staging": 9, "history": 11, "log": 1}
    failures = [
        row for row in stored(output / "history/step_audit") if row["status"] == "ERROR"
    ]
    assert sorted((row["file_name"], row["step"]) for row in failures) == [
        ("a.csv", "control"),
        ("empty.csv", "read"),
    ]
    assert max(len(row["error_text"]) for row in failures) == 149
    errors = {
        row["file_name"]: row["error_message"]
        for row in stored(output / "history/audit")
        if row["error_class"]
    }
    assert (
        errors.keys() == {None, "empty.csv"} and "export folder is full" in errors[None]
    )
    assert load(spark, tmp_path, output) == {
        "a.csv": "unchecked",
        "empty.csv": "rejected",
    }


def test_failed_read_is_audited(spark, tmp_path, monkeypatch):
    def read_with_error(*args):
        return read_feed_files(*args).filter("raise_error('bad sector') IS NULL")

    write_feed_file(tmp_path, "a.csv", make_lot())
    monkeypatch.setattr(run, "read_feed_files", read_with_error)
    with pytest.raises(Exception, match="bad sector"):
        load(spark, tmp_path, tmp_path / "out", audit_steps=True)
    (step,) = stored(tmp_path / "out/history/step_audit")
    assert (step["file_name"], step["step"], step["error_id"], step["status"]) == (
        "a.csv",
        "read",
        "2.2",
        "ERROR",
    )
    assert (
        sum(
            "bad sector" in row["error_message"]
            for row in stored(tmp_path / "out/history/audit")
        )
        == 1
    )


def test_watch_output_supports_reconciliation_queries_checks_reports_and_restore(
    spark, tmp_path
):
    output = tmp_path / "ware house"
    watch_args = [
        "watch",
        str(tmp_path),
        str(output),
        "--database",
        "watched",
        "--files-per-increment",
        "1",
    ]

    def read_statuses():
        return {
            row["file_name"]: row["status"]
            for row in stored(output / "history/load_outcomes")
        }

    unpaid_lines = make_settlement("B0000002101", folio=8)[:2]
    sparse_id_lines = [
        ("a.csv", 62_500 * n, *line)
        for _, n, *line in number_lines(
            "a.csv", [*make_lot(), *unpaid_lines, ("xx", "noise")]
        )
    ]
    replay.write_feed_files(
        spark.createDataFrame(make_arrow_table("feed_lines", sparse_id_lines)),
        f"{tmp_path}/feed",
    )
    write_control_file(tmp_path, "FECHb.TXT", make_control_text())
    assert main(watch_args, spark) == 0 and read_statuses() == {"a.csv": "unchecked"}
    assert spark.table("watched.worker_details").count() == 2

    write_feed_file(tmp_path, "b.csv", make_lot(20240216, workers=3))
    write_feed_file(tmp_path, "empty.csv", [])
    write_control_file(tmp_path, "FECHa.txt", make_control_text())
    assert main(watch_args, spark) == EXIT_NEEDS_ATTENTION
    assert read_statuses() == {
        "a.csv": "ok",
        "b.csv": "failed",
        "empty.csv": "rejected",
    }
    assert len(list(output.glob("exports/reconciliation/*/*.csv"))) == 2
    monthly_counts_df = spark.sql(
        "SELECT transfer_month, count(*) FROM watched.worker_details GROUP BY 1 ORDER BY 1"
    )
    assert monthly_counts_df.collect() == [("2024-01", 2), ("2024-02", 3)]

    assert [row.reason for row in unpaid_records(spark, str(output)).collect()] == [
        "no_payment"
    ] * 2
    assert reconcile_counts(spark, str(output)).collect() == [("b.csv", "03", 3)]
    assert [
        row.workers for row in workforce_turnover(spark, str(output)).collect()
    ] == [3]
    assert main(["restore", str(output), "2024-01", f"{tmp_path}/again"], spark) == 0
    assert [file.read_bytes() for file in tmp_path.glob("again/feed/*")] == [
        (tmp_path / "feed/a.csv").read_bytes()
    ]


def test_database_only_load_succeeds_and_rerun_leaves_targets_unchanged(
    spark, first_day, tmp_path
):
    def load_and_list_data_files():
        load_landing_folder(spark, str(first_day[0]), database="settled")
        return [
            spark.table(f"settled.{target.table}").inputFiles() for target in TARGETS
        ]

    assert (
        all(original_files := load_and_list_data_files())
        and load_and_list_data_files() == original_files
    )
    with pytest.raises(ValueError, match="is a table in"):
        load(
            spark,
            first_day[0],
            copytree(first_day[1], tmp_path / "other"),
            database="settled",
        )
