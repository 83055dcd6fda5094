"""Evaluate the models on held-out data and injected anomalies."""

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from settlemill.definitions import expand_query
from settlemill.models.collection_forecast import (
    daily_collection_forecast,
    forecast_daily_shares,
)
from settlemill.models.contribution_anomalies import contribution_anomaly_scores
from settlemill.models.late_payment import (
    PROBABILITY_GRID,
    fit_prior,
    late_payment_model,
)
from settlemill.models.layout_drift import feed_layout_drift
from tests.support import to_multiset, run_duckdb_query, stored, write_tables


def read_sample_rows(sample_data, scale_factor, table):
    return pq.read_table(sample_data / scale_factor / f"{table}.parquet").to_pylist()


def test_late_payment_model_beats_baseline(spark, sample_data, tmp_path):
    predictions = late_payment_model(
        spark, str(sample_data / "sf0.1"), str(tmp_path)
    ).toArrow()
    is_late = predictions["late"].to_numpy()
    p_late = predictions["p_late"].to_numpy()
    metrics = {
        row["predictor"]: row
        for row in stored(tmp_path / "history/late_payment_quality")
    }
    assert metrics["model"]["auc"] == pytest.approx(
        np.sign(p_late[is_late][:, None] - p_late[~is_late]).mean() / 2 + 0.5
    )
    assert metrics["model"]["mean_squared_error"] == pytest.approx(
        ((p_late - is_late) ** 2).mean()
    )
    assert metrics["model"]["auc"] > max(0.75, metrics["baseline"]["auc"] - 0.03)
    assert (
        metrics["model"]["mean_squared_error"]
        < metrics["baseline"]["mean_squared_error"]
    )


def test_fit_prior_recovers_simulated_distribution():
    rng = np.random.default_rng(0)
    late_counts, employer_counts = np.unique(
        rng.binomial(12, [0.05] * 8000 + [0.7] * 2000), return_counts=True
    )
    prior = fit_prior(np.full_like(late_counts, 12), late_counts, employer_counts)
    mixture_weights = [
        prior[abs(PROBABILITY_GRID - late_rate) < 0.12].sum()
        for late_rate in (0.05, 0.7)
    ]
    assert mixture_weights == pytest.approx([0.8, 0.2], abs=0.03)


def test_forecast_beats_daily_mean_baseline(spark, sample_data, tmp_path):
    forecasts = daily_collection_forecast(
        spark, str(sample_data / "sf0.1"), str(tmp_path)
    ).collect()
    (metrics,) = stored(tmp_path / "history/collection_forecast_quality")
    assert set(Counter(row.bank for row in forecasts).values()) == {31} and all(
        row.forecast >= 0 for row in forecasts
    )
    assert metrics["forecast_squared_error"] == pytest.approx(
        sum((row.forecast - row.actual) ** 2 for row in forecasts)
    )
    assert metrics["forecast_squared_error"] < 0.2 * metrics["baseline_squared_error"]


def test_weekend_due_date_shifts_peak_to_friday():
    shares = forecast_daily_shares(
        {date(2023, 10, 17): 100, date(2023, 11, 17): 100, date(2023, 8, 17): 90},
        date(2023, 12, 1),
    )
    assert shares[date(2023, 12, 15)] == pytest.approx(1, abs=0.01)


def test_forecast_uses_training_data_regardless_of_age(spark, tmp_path):
    def run_forecast(*pay_dates):
        common_fields = {
            "bank": "802",
            "file_name": "a",
            "processed_at": datetime(2023, 2, 1),
        }
        payments = [
            common_fields | {"pay_date": pay_date, "folio": str(i)}
            for pay_date in pay_dates
            for i in range(20)
        ]
        data_dir = write_tables(tmp_path / str(pay_dates[0]), payment_history=payments)
        return {
            row.pay_date.day: row.forecast
            for row in daily_collection_forecast(spark, data_dir).collect()
        }

    for pay_dates in (
        [date(2023, 9, 12)],
        [date(2019, 11, 12)],
        [date(1, 1, 1), date(2021, 10, 12)],
    ):
        assert run_forecast(*pay_dates)[12] == pytest.approx(20, abs=0.1)


def test_held_out_data_does_not_leak_into_predictions(spark, sample_data, tmp_path):
    payments = read_sample_rows(sample_data, "sf0.01", "payment_history")
    delayed_payments = [
        (
            row | {"pay_date": date(2030, 1, 1)}
            if row["pay_date"] and (row["period"] or "") >= "202309"
            else row
        )
        for row in payments
    ]
    training_payments = [
        row
        for row in payments
        if row["pay_date"] and row["pay_date"] < date(2023, 12, 1)
    ]
    for job, label_col, modified_payments in (
        (late_payment_model, "late", delayed_payments),
        (daily_collection_forecast, "actual", training_payments),
    ):
        modified_dir = write_tables(
            tmp_path / label_col, payment_history=modified_payments
        )
        expected, actual = (
            sorted(to_multiset(job(spark, data_dir).drop(label_col)))
            for data_dir in (str(sample_data / "sf0.01"), modified_dir)
        )
        assert [row[:2] for row in expected] == [row[:2] for row in actual]
        assert [row[2] for row in expected] == pytest.approx([row[2] for row in actual])


def test_injected_contribution_anomalies_rank_first(spark, tmp_path):
    rng = random.Random(6)
    common_fields = {
        "period": "202301",
        "file_name": "a",
        "processed_at": datetime(2023, 2, 1),
    }
    premiums = {str(i): rng.choice((1, 3, 8)) for i in range(30)}
    anomaly_factors = {
        str(i): rng.choice((10, 0.1, 0.7, 0)) for i in range(0, 3000, 25)
    }
    workers = []
    for nss in map(str, range(3000)):
        employer = rng.choice(list(premiums))
        salary = rng.randrange(200, 2000)
        days = rng.randrange(10, 32)
        contribution = (
            days
            * (20 + salary * (0.05 + premiums[employer] / 100))
            * anomaly_factors.get(nss, 1)
        )
        amounts = {
            "salary": Decimal(salary),
            "days": days,
            "fixed_fee": Decimal(f"{contribution:.2f}"),
        }
        workers.append(common_fields | amounts | {"nss": nss, "employer": employer})
    employers = [
        common_fields | {"employer": name, "risk_premium": Decimal(premium)}
        for name, premium in premiums.items()
    ]
    data_dir = write_tables(
        tmp_path, worker_history=workers, employer_history=employers
    )

    ranked = sorted(contribution_anomaly_scores(spark, data_dir).collect())
    assert [row.audit_rank for row in ranked] == list(range(1, 3001))
    expected = {
        nss: "too_high" if factor > 1 else "too_low"
        for nss, factor in anomaly_factors.items()
    }
    assert {row.nss: row.finding for row in ranked[: len(anomaly_factors)]} == expected
    assert not any(row.finding for row in ranked[len(anomaly_factors) :])


def test_detects_injected_layout_drift_without_false_positives(
    spark, sample_data, tmp_path
):
    lines = read_sample_rows(sample_data, "sf0.01", "feed_lines")
    right_shifted_file, left_shifted_file = (
        name
        for name, _ in Counter(row["file_name"] for row in lines).most_common(4)[2:]
    )
    for row in (row for row in lines if row["resto"]):
        if (row["file_name"], row["tp_mov"]) == (right_shifted_file, "03"):
            row["resto"] = (row["resto"][:142] + "  " + row["resto"][142:])[:348]
        elif (row["file_name"], row["tp_mov"]) == (left_shifted_file, "05"):
            row["resto"] = row["resto"][:20] + row["resto"][21:] + " "

    drifted = (
        feed_layout_drift(spark, write_tables(tmp_path, feed_lines=lines))
        .filter("drifted")
        .collect()
    )
    drift_by_file = {
        row.file_name: (row.drifted_types, row.shift)
        for row in drifted
        if row.level == "file"
    }
    assert drift_by_file == {
        right_shifted_file: ("03", 2),
        left_shifted_file: ("05", -1),
    }
    banks_by_level = {
        level: {row.bank for row in drifted if row.level == level}
        for level in ("bank", "file_bank")
    }
    assert banks_by_level["bank"] == banks_by_level["file_bank"] != set()


def test_detects_layout_drift_for_bank_and_rejected_file(spark, sample_data, tmp_path):
    sql = expand_query(
        "SELECT file_name, id, tp_mov, resto, bank FROM carried_lines WHERE resto IS NOT NULL"
    )
    lines = run_duckdb_query(str(sample_data / "sf0.01"), sql).to_pylist()
    bank = Counter(row["bank"] for row in lines).most_common(4)[-1][0]
    first_file = min(row["file_name"] for row in lines)
    copied_lines = [row for row in lines if row["file_name"] == first_file]
    copied_lines = [
        row | {"file_name": "indented.csv", "resto": " " + row["resto"]}
        for row in copied_lines
    ]
    for row in (row for row in lines if row["bank"] == bank):
        row["resto"] = row["resto"][:60] + row["resto"][63:]

    drift_df = feed_layout_drift(
        spark, write_tables(tmp_path, feed_lines=lines + copied_lines)
    )
    drifted = drift_df.filter("drifted AND level = 'file_bank'").collect()
    assert {row.shift for row in drifted if row.file_name == "indented.csv"} == {1}
    assert {
        (row.bank, row.shift) for row in drifted if row.file_name != "indented.csv"
    } == {(bank, -3)}
