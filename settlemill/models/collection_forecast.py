"""Forecast the number of payments each bank will collect on each day of the coming month.

The forecast is the bank's recent monthly volume times the day's share of the month. Employers intend to pay on a
given day of the month, usually shortly before the due day. If that day falls on a weekend, on-time payments roll
back to Friday and late payments roll forward to Monday. Day-of-month weights are fitted to historical daily
totals under this rule, so the forecast accounts for where weekends fall in the target month.
"""

import calendar
from collections.abc import Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import DUE_DAY
from settlemill.functions.sql import to_aliased_columns
from settlemill.operators.history import deduplicate_history
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_table
from settlemill.storage import materialize

FIT_ITERATIONS = 200
_EPSILON = 1e-9

# Per-month exponential decay over the full history, for bank volumes and day-of-month weights respectively.
MONTHLY_DECAY = 0.7
PROFILE_DECAY = 0.95

# The baseline is a bank's daily mean over this many months.
BASELINE_MONTHS = 3


def forecast_daily_shares(
    daily_totals: Mapping[date, int], month: date
) -> dict[date, float]:
    """Estimate each day's share of the month's payments from a Poisson fit to historical daily totals."""
    forecast_days = _days_in_month(month)
    past_days = [
        day
        for start in sorted({day.replace(day=1) for day in daily_totals})
        for day in _days_in_month(start)
    ]
    weights = np.ones(len(_source_days(month)))
    if past_days:
        design_matrix = np.array([_source_days(day) for day in past_days])
        observed = np.array([daily_totals.get(day, 0) for day in past_days]) + 1e-6
        weighted_design = design_matrix.T * PROFILE_DECAY ** np.array(
            [_months_between(day, past_days[-1]) for day in past_days]
        )
        for _ in range(FIT_ITERATIONS):
            weights *= (
                weighted_design
                @ (observed / (design_matrix @ weights))
                / (weighted_design.sum(axis=1) + _EPSILON)
            )
            weights = np.maximum(weights, _EPSILON**2)
    expected = np.array([_source_days(day) for day in forecast_days]) @ weights
    return dict(zip(forecast_days, (expected / expected.sum()).tolist(), strict=True))


def forecast(daily_counts: DataFrame, month: date) -> DataFrame:
    """Return ``forecast`` and ``baseline`` per bank and day of ``month``, based on earlier daily ``payments``.

    Decay is relative to the latest month with payments. One total per calendar day is collected to the driver.
    """
    month_start = f"DATE '{month}'"
    training = daily_counts.filter(f"pay_date < {month_start}")
    totals = dict(training.groupBy("pay_date").sum("payments").collect())

    latest_month = max(totals, default=month).replace(day=1)
    ages = {_months_between(day, latest_month) for day in totals}
    age_expr = f"months_between(DATE '{latest_month}', trunc(pay_date, 'month'))"
    baseline_start = f"add_months({month_start}, -{BASELINE_MONTHS})"
    bank_stats = training.groupBy("bank").agg(
        *to_aliased_columns(
            volume=f"sum(payments * pow({MONTHLY_DECAY}, {age_expr})) / {sum(MONTHLY_DECAY**age for age in ages) or 1}D",
            baseline=f"sum(if(pay_date >= {baseline_start}, payments, 0)) / datediff({month_start}, {baseline_start})",
        )
    )
    shares = ", ".join(
        f"DATE '{day}', {share}D"
        for day, share in forecast_daily_shares(totals, month).items()
    )
    return bank_stats.selectExpr(
        "*", f"explode(map({shares})) AS (pay_date, share)"
    ).selectExpr("bank", "pay_date", "volume * share AS forecast", "baseline")


def daily_collection_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = "2023-12",
) -> DataFrame:
    """Forecast a month from earlier data, including the ``actual`` payment counts recorded so far.

    Reports the holdout error of the forecast and the baseline to the ``collection_forecast_quality`` table.
    """
    payments = deduplicate_history(
        read_table(spark, data_dir, "payment_history")
    ).dropna(subset=["bank", "pay_date"])
    daily_counts = materialize(
        payments.groupBy("bank", "pay_date").agg(
            *to_aliased_columns(payments="count(*)")
        )
    )
    forecasts = forecast(daily_counts, date.fromisoformat(f"{month}-01")).join(
        daily_counts, ["bank", "pay_date"], "left"
    )
    forecasts = forecasts.selectExpr(
        "bank", "pay_date", "coalesce(payments, 0) AS actual", "forecast", "baseline"
    )
    error_exprs = {
        f"{name}_squared_error": f"sum(pow({name} - actual, 2))"
        for name in ("forecast", "baseline")
    }
    Warehouse(spark, output).report(
        "collection_forecast_quality", forecasts.agg(*to_aliased_columns(**error_exprs))
    )
    return forecasts.drop("baseline")


def _months_between(earlier: date, later: date) -> int:
    return (later.year - earlier.year) * 12 + later.month - earlier.month


def _days_in_month(month: date) -> list[date]:
    return [
        month.replace(day=day + 1)
        for day in range(calendar.monthrange(month.year, month.month)[1])
    ]


def _roll_to_banking_day(intended_date: date) -> date:
    step = timedelta(-1 if intended_date.day <= DUE_DAY else 1)
    while intended_date.weekday() >= calendar.SATURDAY:
        intended_date += step
    return intended_date


def _source_days(day: date) -> np.ndarray:
    """Return an indicator vector of the days of the month whose payments roll to ``day``.

    Index 0 accounts for the few payments dated on a weekend.
    """
    indicators = np.zeros(32)
    indicators[0] = day.weekday() >= calendar.SATURDAY
    for intended_date in map(
        date.fromordinal, range(max(day.toordinal() - 2, 1), day.toordinal() + 3)
    ):
        indicators[intended_date.day] += _roll_to_banking_day(intended_date) == day
    return indicators
