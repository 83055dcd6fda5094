"""Small test cases with hand-calculated expected results. All records and data errors are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from settlemill.registry import discover_jobs
from tests.support import (
    make_incidence_line,
    line,
    make_lot,
    number_lines,
    make_settlement,
    write_tables,
)

EMPLOYER_PERIOD = {"employer": "A0000001101", "period": 202312}
LOT_HEADER_LINES = make_lot()[:2]


@pytest.fixture
def answer(spark, tmp_path):
    def run_job(job_name, columns, lines=(), **tables):
        data_dir = write_tables(
            tmp_path / job_name, feed_lines=number_lines("a.csv", lines), **tables
        )
        df = discover_jobs()[job_name](spark, data_dir).select(columns.split())
        return [tuple(row) for row in df.orderBy(df.columns).collect()]

    return run_job


def control(record_type, record_count, main_amount="0", pension_amount="0"):
    return (
        "FECHa.TXT",
        f"0353{record_type}",
        str(record_count),
        main_amount,
        "0",
        pension_amount,
        "0",
        "OK",
    )


def make_minimal_settlement(folio, validation_fields, *payments):
    """Build a settlement containing only a header, a validation record and payments."""
    keys = {**EMPLOYER_PERIOD, "folio": folio}
    return [
        line("02", **keys),
        line("06", **keys, **validation_fields),
        *(line("07", **keys, **payment) for payment in payments),
    ]


def test_two_way_reconciliation_assigns_each_status(answer):
    entries = [
        control("00", 1),
        control("00", " 1"),
        control("01", 1),
        control("01", 2),
        control("02", "one"),
    ]
    entries += [
        control("03", 3, "20.00"),
        control("04", 9),
        control("05", 1, "20.01"),
        control("07", 1, "20"),
    ]
    entries += [control("08", 1), control("10", 0)]
    lines = [record for record in make_lot() if record[0] not in ("09", "10", "11")]
    assert answer(
        "reconciliation_two_way",
        "record_type entries status",
        lines,
        control_figures=entries,
    ) == [
        ("00", 1, "match"),
        ("01", 2, "conflict"),
        ("02", 1, "unreadable"),
        ("03", 1, "count_differs"),
        ("05", 1, "amount_differs"),
        ("06", 0, "no_control"),
        ("07", 1, "match"),
        ("08", 1, "not_loaded"),
        ("10", 1, "match"),
    ]


def test_one_matching_control_entry_reconciles_count_or_amount_pair(answer):
    entries = [
        control(record_type, 1)
        for record_type in ("00", "01", "02", "03", "05", "06", "09", "10")
    ]
    entries += [
        control("03", 2),
        control("09", 7, "20"),
        control("10", 1, "20", "0.01"),
        control("11", 1, " 20.0"),
    ]
    assert answer(
        "reconcile_counts", "record_type", make_lot(), control_figures=entries
    ) == [("07",)]
    assert answer(
        "reconcile_amounts", "record_type", make_lot(), control_figures=entries
    ) == [("10",)]


def test_deposit_balance_assigns_each_status(answer):
    amounts_due = {"main_amount": 600, "loan_amount": 400}
    half_payment = {"main_amount": 300, "loan_amount": 200}
    cases = [
        [],
        [half_payment],
        [half_payment] * 3,
        [{"main_amount": 1000}],
        [half_payment, half_payment],
    ]
    lines = LOT_HEADER_LINES + [
        record
        for folio, payments in enumerate(cases, 1)
        for record in make_minimal_settlement(folio, amounts_due, *payments)
    ]
    assert answer(
        "deposit_vs_payment_balance", "folio payments owed paid status", lines
    ) == [
        ("000001", 0, 10, 0, "unpaid"),
        ("000002", 1, 10, 5, "short"),
        ("000003", 3, 10, 15, "over"),
        ("000004", 1, 10, 10, "misallocated"),
        ("000005", 2, 10, 10, "balanced"),
    ]


def test_unpaid_records_reports_each_reason(answer):
    lines = [
        LOT_HEADER_LINES[0],
        *make_minimal_settlement(1, {}, {}),
        LOT_HEADER_LINES[1],
        *make_minimal_settlement(2, {}),
    ]
    lines += [
        *make_minimal_settlement(3, {}),
        line("08", employer="B0000002101", folio=3),
    ]
    lines += [
        *make_minimal_settlement(4, {}),
        line("07", **EMPLOYER_PERIOD, folio=44),
        *make_minimal_settlement(5, {}, {}),
    ]
    reasons = {2: "no_bank", 6: "no_payment", 8: "employer", 11: "folio"}
    expected = [
        (header_id + offset, reason)
        for header_id, reason in reasons.items()
        for offset in (0, 1)
    ]
    assert answer("unpaid_records", "id reason", lines) == expected


def test_aging_bucket_boundaries(answer):
    def make_payment(days_late):
        return {"pay_date": int(f"{date(2024, 1, 17) + timedelta(days_late):%Y%m%d}")}

    lines = LOT_HEADER_LINES + make_minimal_settlement(99, {}, make_payment(1))
    for folio, delay in enumerate([-3, 0, 1, 30, 31, 60, 61, 90, 91]):
        lines += make_minimal_settlement(
            folio, {"due_date": 20240117}, make_payment(-9), make_payment(delay), {}
        )
    assert answer("late_payment_aging", "bucket settlements max_delay", lines) == [
        ("1_30", 2, 30),
        ("31_60", 2, 60),
        ("61_90", 2, 90),
        ("on_time", 2, 0),
        ("over_90", 1, 91),
        ("unknown", 1, None),
    ]


def job(nss, employer, period, **overrides):
    load_metadata = {
        "file_name": "a.csv",
        "transfer_date": date(2023, 1, 1),
        "processed_at": datetime(2023, 1, 2),
    }
    return (
        load_metadata | {"nss": nss, "employer": employer, "period": period} | overrides
    )


def test_contribution_spell_spans_year_end_but_splits_at_gap(answer):
    days_by_period = {
        "202211": 30,
        "202212": 31,
        "202301": None,
        "202303": 5,
        "202313": 9,
    }
    rows = [
        job("1", "A", period, days=days, salary=Decimal(period[-2:]))
        for period, days in days_by_period.items()
    ]
    columns = "first_period last_period months days first_salary last_salary"
    assert answer(
        "worker_contribution_spells",
        columns,
        worker_history=[*rows, job("1", "A", "202212", days=2)],
    ) == [
        ("202211", "202301", 3, 61, 11, 1),
        ("202303", "202303", 1, 5, 3, 3),
    ]


def test_nested_sick_leave_does_not_end_episode(answer):
    leaves = [
        (20231201, 20),
        (20231203, 2),
        (20231210, 1),
        (20231221, 2),
        (20231221, 2),
        (20231224, 10),
    ]
    lines = make_lot()
    slots = [
        {"nss": 1, "movement_type": 12, "movement_date": start, "days": days}
        for start, days in leaves
    ]
    lines[5] = make_incidence_line(EMPLOYER_PERIOD["employer"], *slots)
    assert answer(
        "sick_leave_episodes", "start_date end_date days leaves claimed_days", lines
    ) == [
        (date(2023, 12, 1), date(2023, 12, 22), 22, 4, 25),
        (date(2023, 12, 24), date(2024, 1, 2), 10, 1, 10),
    ]


def test_record_accounting_reconciles_sent_and_loaded_counts(answer):
    paid_twice = make_settlement(folio=1, workers=3)
    lines = (
        LOT_HEADER_LINES
        + paid_twice
        + paid_twice[-1:]
        + make_settlement(folio=2)[:-1]
        + make_settlement(folio=3, workers=1)
    )
    actual = answer(
        "record_accounting",
        "record_type sent dropped_unpaid added_by_payments loaded",
        lines,
    )
    assert actual[2:5] == [("02", 3, 1, 1, 3), ("03", 6, 2, 3, 7), ("04", 3, 1, 1, 3)]
    assert actual[-1] == ("07", 3, 0, 0, 3)


def test_lot_count_check_detects_missing_line_and_truncated_lot(answer):
    counts = {
        "settlement_count": 1,
        "electronic_count": 1,
        "paper_count": 0,
        "bank_count": 1,
        "bank_total_count": 1,
    }
    valid_lot = [*make_lot()[:-1], line("11", record_count=12, **counts)]
    actual = answer(
        "lot_count_check",
        "lot_no field stated found",
        valid_lot + valid_lot[:3] + valid_lot[4:] + LOT_HEADER_LINES,
    )
    assert (
        actual[0] == (2, "record_count", 12, 11)
        and (3, "bank_count", None, 1) in actual
        and len(actual) == 7
    )


def test_turnover_is_relative_to_previous_reported_period(answer):
    staff = {
        ("A", "202211"): "12",
        ("A", "202301"): "234",
        ("B", "202211"): "4",
        ("B", "202212"): "23",
    }
    rows = [
        job(nss, employer, period)
        for (employer, period), workers in staff.items()
        for nss in workers * 2
    ]
    rows.append(job("9", "A", "202301", processed_at=datetime(2023, 1, 1)))
    columns = (
        "employer period workers previous_period joiners leavers from_other_employers"
    )
    assert answer("workforce_turnover", columns, worker_history=rows) == [
        ("A", "202211", 2, None, None, None, None),
        ("A", "202301", 3, "202211", 2, 1, 1),
        ("B", "202211", 1, None, None, None, None),
        ("B", "202212", 2, "202211", 2, 1, 1),
    ]


def test_load_run_verification_assigns_each_status(answer):
    def make_row(stem, day=2):
        return job(
            "1",
            "A",
            "202301",
            file_name=f"{stem}.v2.csv",
            processed_at=datetime(2023, 1, day),
        )

    def make_log_entry(stem, process_code=20):
        codes = {"cve_tabladm": process_code, "cve_estatuscarga": 1}
        return {"nom_archivo": stem, "fec_carga_dm": datetime(2023, 1, 2), **codes}

    failed_step = {
        "file_name": "c.csv",
        "run_started_at": datetime(2023, 1, 2),
        "error_text": "('full', '[2.2]')",
    }
    base_rows = [make_row("a", day=1), *map(make_row, "abce")]
    actual = answer(
        "load_run_verification",
        "stem run_at worker_rows surplus_rows failed_tables status",
        employer_history=base_rows,
        worker_history=[*base_rows, make_row("d"), make_row("e"), make_row("e")],
        payment_history=base_rows,
        load_log=[*map(make_log_entry, "acdef"), make_log_entry("b", process_code=21)],
        step_results=[
            failed_step | {"id": 1},
            failed_step | {"id": 2},
            failed_step | {"id": 3, "db_table": "te.x"},
        ],
    )
    assert [(stem, run_at.day, *rest) for stem, run_at, *rest in actual] == [
        ("a", 1, 1, 0, 0, "superseded"),
        ("a", 2, 1, 0, 0, "sound"),
        ("b", 2, 1, 0, 0, "unfinished"),
        ("c", 2, 1, 0, 2, "failed_steps"),
        ("d", 2, 1, 0, 0, "partial"),
        ("e", 2, 3, 2, 0, "doubled"),
        ("f", 2, 0, 0, 0, "sound"),
    ]
