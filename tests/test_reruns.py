"""Tests for idempotent reruns and failure recovery in jobs that write output."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from settlemill.plans.history.masters import (
    employer_master_upsert,
    worker_latest_upsert,
)
from settlemill.plans.loading.online_history import (
    payment_history_reload,
    settlement_load_restart,
)
from settlemill.plans.loading.staged import staged_typed_table
from settlemill.registry import discover_jobs
from settlemill.settings import overridden
from settlemill.sinks.tables import HistoryTable, Table
from settlemill.sinks.warehouse import BUCKETS_SETTING
from tests.support import (
    to_multiset,
    make_incidence_line,
    make_lot,
    number_lines,
    stored,
    write_tables,
)

WRITING_JOBS = (
    "audit_trail_append",
    "control_figures_load",
    "employer_master_upsert",
    "feed_line_quarantine",
    "feed_monthly_archive",
    "load_incidences",
    "load_log_append",
    "load_lot_headers",
    "payment_history_reload",
    "reconcile_amounts",
    "staged_file_to_table",
    "staged_typed_table",
    "staging_to_history_not_null",
    "stream_daily_collections",
    "unpaid_records",
)


@pytest.fixture(scope="module")
def two_runs(spark, odd_tables, tmp_path_factory):
    def run_twice(name, output_dir):
        def run():
            result = to_multiset(
                discover_jobs()[name](spark, odd_tables, str(output_dir))
            )
            return result, {
                path.relative_to(output_dir).as_posix(): len(stored(path))
                for path in output_dir.glob("*/*")
            }

        return run(), run()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_twice, name, tmp_path_factory.mktemp(name))
            for name in WRITING_JOBS
        }


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_does_not_duplicate_rows(two_runs, name):
    (first_result, first_counts), (second_result, second_counts) = two_runs[
        name
    ].result()
    audit_table = (
        "history/audit_refusals" if name == "audit_trail_append" else "history/audit"
    )
    assert any(first_counts.values())
    tracking_tables = [
        table
        for table in first_counts
        if table.startswith(("history/started_", "history/finished_"))
    ]
    assert all(
        first_counts[table] < second_counts[table] <= 2 * first_counts[table]
        for table in tracking_tables
    )
    ignored_tables = dict.fromkeys([audit_table, *tracking_tables])
    assert first_counts | ignored_tables == second_counts | ignored_tables
    assert (
        not second_result
        if name == "load_log_append"
        else second_result == first_result
    )


@pytest.mark.parametrize(
    "stopped_at", ["worker_history", "payment_history", "load_log"]
)
def test_restart_completes_interrupted_load(spark, tmp_path, monkeypatch, stopped_at):
    def make_row(name):
        return {
            "file_name": name,
            "transfer_date": date(2023, 5, 1),
            "processed_at": datetime(2023, 5, 2),
        }

    log_entry = {
        "nom_archivo": "done",
        "fec_archivo": date(2024, 1, 16),
        "cve_tabladm": 20,
        "cve_estatuscarga": 1,
    }
    data_dir = write_tables(
        tmp_path / "data",
        feed_lines=[
            row
            for name in ("done.csv", "half.csv", "new.csv")
            for row in number_lines(name, make_lot())
        ],
        worker_history=[
            make_row("done.csv"),
            make_row("half.csv"),
            make_row("2023.csv"),
            make_row("2023.csv"),
        ],
        payment_history=[make_row("half.csv")],
        load_log=[log_entry | {"fec_carga_dm": datetime(2024, 1, 17)}],
    )
    original_append = Table.append

    def append_or_fail(table, df):
        if table.path.endswith(stopped_at) and table.exists():
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        settlement_load_restart(spark, data_dir, str(tmp_path))
    assert len(stored(tmp_path / "history/load_log")) == 1

    assert sorted(
        settlement_load_restart(spark, data_dir, str(tmp_path)).drop("action").collect()
    ) == [
        ("2023.csv", 2, 0, 0),
        ("done.csv", 1, 0, 0),
        ("half.csv", 2, 1, Decimal(20)),
        ("new.csv", 2, 1, Decimal(20)),
    ]
    if stopped_at == "load_log":
        table_paths = [
            tmp_path / "history" / name
            for name in ("worker_history", "payment_history", "load_log")
        ]
        rows_before = [stored(path) for path in table_paths]
        actions = {
            row.action
            for row in settlement_load_restart(spark, data_dir, str(tmp_path)).collect()
        }
        assert actions == {"skipped", "untouched"}
        assert [stored(path) for path in table_paths] == rows_before


def test_late_arriving_file_does_not_reactivate_employment_or_overwrite_employer(
    spark, tmp_path
):
    recent_lines = make_lot(day=20240216, name="NEW")
    recent_lines[5] = make_incidence_line(
        "A0000001101", {"nss": 1, "movement_type": 2, "movement_date": 20231220}
    )
    for name, lines in (
        ("recent.csv", recent_lines),
        ("late.csv", make_lot(workers=3, name="OLD")),
    ):
        data_dir = write_tables(tmp_path / name, feed_lines=number_lines(name, lines))
        workers_df = worker_latest_upsert(spark, data_dir, str(tmp_path)).selectExpr(
            "int(nss)", "month(transfer_date)"
        )
        employers_df = employer_master_upsert(spark, data_dir, str(tmp_path)).select(
            "employer_name", "action"
        )
    assert sorted(workers_df.collect()) == [(0, 2), (2, 1)]
    assert employers_df.collect() == [("NEW", "inserted")]


def test_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    def run_upserts(name, lines):
        data_dir = write_tables(
            tmp_path / name,
            feed_lines=number_lines("a.csv", lines),
            employer_history=existing_rows,
            worker_history=[row | {"nss": "7"} for row in existing_rows],
        )
        row_counts = [
            job(spark, data_dir, str(tmp_path)).count()
            for job in (employer_master_upsert, worker_latest_upsert)
        ]
        return row_counts, set((tmp_path / "history").rglob("*.parquet"))

    existing_rows = [
        {"employer": f"B{number}", "period": "202301"} for number in range(100)
    ]
    (_, files_before), (row_counts, files_after) = run_upserts("none", []), run_upserts(
        "one", make_lot()
    )
    assert (
        row_counts == [101, 102]
        and len({file.parent.name for file in files_before ^ files_after}) == 1
    )
    assert run_upserts("again", make_lot()) == (row_counts, files_after)


def test_terminations_can_empty_bucket_after_bucket_count_changes(spark, tmp_path):
    termination_lines = make_lot()
    slots = [
        {"nss": nss, "movement_type": 2, "movement_date": 20240110} for nss in (0, 1)
    ]
    termination_lines[5] = make_incidence_line("A0000001101", *slots)
    row_counts = []
    for num_buckets, lines in ((1, make_lot()), (1000, termination_lines)):
        data_dir = write_tables(
            tmp_path / str(num_buckets), feed_lines=number_lines("a.csv", lines)
        )
        with overridden(spark, {BUCKETS_SETTING: num_buckets}):
            row_counts.append(
                worker_latest_upsert(spark, data_dir, str(tmp_path)).count()
            )
    assert row_counts == [2, 0] and len(stored(tmp_path / "history/job_ledger")) == 2


def test_unknown_type_name_is_rejected_before_writing(spark, odd_tables, tmp_path):
    with pytest.raises(ValueError, match="number"):
        staged_typed_table(
            spark, odd_tables, str(tmp_path), {"nss": "BOOL", "days": "number"}
        )
    assert not list(tmp_path.iterdir())


def test_restart_restores_payments_deleted_by_interrupted_reload(
    spark, tmp_path, monkeypatch
):
    def fail_append(table, df):
        raise InterruptedError

    def restart():
        (summary,) = settlement_load_restart(spark, data_dir, output_dir).collect()
        return summary.action, summary.worker_rows, summary.payment_rows

    data_dir = write_tables(tmp_path, feed_lines=number_lines("a.csv", make_lot()))
    output_dir = str(tmp_path / "warehouse")
    assert restart() == ("loaded", 2, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistoryTable, "append", fail_append)
        payment_history_reload(spark, data_dir, output_dir)
    assert not stored(tmp_path / "warehouse/history/payment_history")
    assert [restart(), restart()] == [("reloaded", 2, 1), ("skipped", 2, 1)]
