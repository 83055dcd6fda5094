"""End-to-end tests for successive loads of one landing folder."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from settlemill.cli import EXIT_NEEDS_ATTENTION, main
from settlemill.operators.targets import TARGETS
from settlemill.plans.loading.run import load_landing_folder
from tests.support import (
    make_control_text,
    write_feed_file,
    write_control_file,
    make_lot,
    stored,
)


@pytest.fixture(scope="module")
def days(spark, tmp_path_factory):
    """Return warehouse snapshots after the initial load, a rerun with a late-arriving control file, and a forced reload."""
    landing = tmp_path_factory.mktemp("landing")
    output = tmp_path_factory.mktemp("warehouse")

    def load_and_snapshot(**options):
        outcomes_df = load_landing_folder(
            spark, str(landing), str(output), "ISO-8859-1", **options
        )
        return SimpleNamespace(
            status={row.file_name: row.status for row in outcomes_df.collect()},
            history={table.name: stored(table) for table in output.glob("history/*")},
            staging={table.name: stored(table) for table in output.glob("staging/*")},
            reports=sorted(
                (file.parent.name, file.read_text())
                for file in output.glob("exports/*/*/*.csv")
            ),
        )

    write_feed_file(landing, "good.csv", make_lot(name="PEÑA"), "latin-1")
    write_feed_file(landing, "short.csv", make_lot(workers=1))
    write_feed_file(landing, "early.CSV", make_lot(day=20240216))
    write_feed_file(landing, "headless.csv", make_lot()[1:])
    write_feed_file(landing, "other.Csv", make_lot())
    write_control_file(landing, "FECHgood.TXT", make_control_text())
    write_control_file(landing, "FECHshort.txt", make_control_text())
    initial = load_and_snapshot()
    write_control_file(landing, "FECHearly.TXT", make_control_text())
    write_feed_file(landing, "good.v2.csv", make_lot())
    rerun = load_and_snapshot()
    write_feed_file(landing, "short.csv", make_lot(day=20240316))
    return initial, rerun, load_and_snapshot(reload=True)


def test_reports_load_status_per_file(days):
    initial, rerun, reloaded = days
    assert initial.status == {
        "good.csv": "ok",
        "short.csv": "failed",
        "early.CSV": "unchecked",
        "headless.csv": "rejected",
        "other.Csv": "ignored",
    }
    assert rerun.status == initial.status | {
        "early.CSV": "ok",
        "good.v2.csv": "skipped",
    }
    assert reloaded.status == rerun.status | {"short.csv": "ok", "good.v2.csv": "ok"}


def test_all_targets_are_written_with_load_metadata(days):
    initial = days[0]
    assert len(initial.staging) == 9
    for target in TARGETS:
        rows = initial.history[target.table]
        assert {row["file_name"] for row in rows} == {
            "good.csv",
            "short.csv",
            "early.CSV",
        }
        assert all(
            row["load_date"] == row["transfer_date"] and row["processed_at"]
            for row in rows
        )
    assert {row["employer_name"] for row in initial.history["employer_headers"]} == {
        "PEÑA",
        "ACME",
    }


def test_loaded_files_are_logged_with_record_counts(days):
    log_entries = sorted(
        (row["nom_archivo"], row["fec_archivo"], row["reg_totales"])
        for row in days[0].history["load_log"]
    )
    assert log_entries == [
        ("early", date(2024, 2, 16), 11),
        ("good", date(2024, 1, 16), 11),
        ("short", date(2024, 1, 16), 10),
    ]


def test_writes_and_rejected_files_are_audited(days):
    initial = days[0]
    audited_counts = {
        (row["layer"], row["table_name"]): row["row_count"]
        for row in initial.history["audit"]
    }
    assert all(
        audited_counts["te", target.table] == len(initial.history[target.table])
        for target in TARGETS
    )
    assert all(
        audited_counts["lt", table] == len(rows)
        for table, rows in initial.staging.items()
    )
    for snapshot in days:
        assert [
            row["file_name"]
            for row in snapshot.history["audit"]
            if row["status"] == "ERROR"
        ] == ["headless.csv"]


def test_reconciled_files_have_sorted_report_and_status(days):
    initial, _, reloaded = days
    assert [name for name, _ in initial.reports] == [
        "file_name=good.csv",
        "file_name=short.csv",
    ]
    lines = initial.reports[1][1].splitlines()
    assert (
        lines == sorted(lines)
        and lines[3] == "03|1|2|10.00|20.00|0.00|0.00|0.00|0.00|0.00|0.00"
    )
    failures_by_check = {
        check: [
            (row["file_name"], row["failed_types"])
            for row in initial.history[check]
            if row["status"] == "failed"
        ]
        for check in ("count_status", "amount_status")
    }
    assert failures_by_check == {
        "count_status": [("short.csv", ["03"])],
        "amount_status": [("short.csv", ["09", "10", "11"])],
    }
    assert len(reloaded.reports) == 4
    assert [row["status"] for row in reloaded.history["count_status"]] == ["passed"] * 4


def test_rerun_leaves_loaded_rows_unchanged(days):
    initial, rerun, _ = days
    for table in ("load_log", *(target.table for target in TARGETS)):
        assert rerun.history[table] == initial.history[table]


def test_reload_replaces_file_rows_when_transfer_date_changes(days):
    worker_counts = Counter(
        (row["file_name"], row["transfer_date"].month)
        for row in days[2].history["worker_details"]
    )
    assert worker_counts == {
        ("good.csv", 1): 2,
        ("good.v2.csv", 1): 2,
        ("early.CSV", 2): 2,
        ("short.csv", 3): 2,
    }


@pytest.mark.parametrize("other_files", [0, 1])
def test_load_without_feed_files_exits_with_needs_attention(
    spark, tmp_path, capsys, other_files
):
    if other_files:
        write_feed_file(tmp_path, "notes.txt", make_lot())
    assert (
        main(["load", str(tmp_path), str(tmp_path / "out")], spark)
        == EXIT_NEEDS_ATTENTION
    )
    assert capsys.readouterr().out == "1 ignored\n" * other_files
    assert [
        row["error_class"]
        for row in stored(tmp_path / "out/history/audit")
        if row["status"] == "ERROR"
    ] == [3]


def test_trial_run_loads_only_first_n_lines(spark, tmp_path):
    write_feed_file(tmp_path, "a.csv", make_lot() + make_lot(folio=8))
    (outcome,) = load_landing_folder(
        spark, str(tmp_path), trial_lines=len(make_lot())
    ).collect()
    assert (outcome.status, outcome.rows_loaded) == ("unchecked", len(make_lot()))


def test_trial_run_rejects_warehouse_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="trial"):
        load_landing_folder(spark, str(tmp_path), str(tmp_path / "out"), trial_lines=5)
