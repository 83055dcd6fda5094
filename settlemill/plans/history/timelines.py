"""Gaps-and-islands queries: attribute versions, payment gaps, contribution spells and sick leave episodes.

Rows are first aggregated to one per key and month or day, so window partition sizes are bounded by the date range
regardless of how many rows an employer or worker has.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.dates import period_to_month_index, month_index_to_period
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import SICK_LEAVE
from settlemill.operators.history import HAS_EMPLOYER_AND_PERIOD
from settlemill.operators.payments import get_paid_movements
from settlemill.sources.tables import read_feed, read_table


def employer_attribute_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 versions of each employer's risk premium and postcode, with their validity periods."""
    periods = (
        read_table(spark, data_dir, "employer_history")
        .filter(HAS_EMPLOYER_AND_PERIOD)
        .groupBy("employer", "period")
        .agg(
            *to_aliased_columns(
                latest="max(struct(processed_at, risk_premium, postcode))"
            )
        )
        .selectExpr(
            "employer",
            "period",
            "struct(latest.risk_premium, latest.postcode) AS state",
        )
    )
    window_spec = "(PARTITION BY employer ORDER BY period)"
    version_starts = with_columns(
        periods,
        place=f"row_number() OVER {window_spec}",
        after_last="count(*) OVER (PARTITION BY employer) + 1",
        state_before=f"lag(state) OVER {window_spec}",
    ).filter("NOT (state <=> state_before)")
    return version_starts.selectExpr(
        "employer",
        f"row_number() OVER {window_spec} AS version_no",
        "state.*",
        "period AS valid_from",
        f"lead(period) OVER {window_spec} AS valid_to",
        f"coalesce(lead(place) OVER {window_spec}, after_last) - place AS periods",
    )


def employer_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of unpaid months between each employer's first paid period and the latest paid period overall."""
    payments = (
        read_table(spark, data_dir, "payment_history")
        .filter(HAS_EMPLOYER_AND_PERIOD)
        .selectExpr("employer", f"{period_to_month_index('period')} AS month")
    )
    months = payments.distinct().withColumn(
        "horizon", payments.agg(F.max("month")).scalar()
    )
    months = with_columns(
        months, next_paid="lead(month) OVER (PARTITION BY employer ORDER BY month)"
    )
    return (
        with_columns(months, last_missing="coalesce(next_paid - 1, horizon)")
        .filter("last_missing > month")
        .selectExpr(
            "employer",
            f"{month_index_to_period('month + 1')} AS first_missing",
            f"{month_index_to_period('last_missing')} AS last_missing",
            "last_missing - month AS months",
            "next_paid IS NULL AS still_open",
        )
    )


def worker_contribution_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of consecutive contribution months for each worker and employer."""
    months = (
        read_table(spark, data_dir, "worker_history")
        .filter(f"nss IS NOT NULL AND {HAS_EMPLOYER_AND_PERIOD}")
        .groupBy(
            "nss",
            "employer",
            *to_aliased_columns(month=period_to_month_index("period")),
        )
        .agg(*to_aliased_columns(days="max(days)", salary="max(salary)"))
    )
    return (
        with_columns(
            months,
            spell="month - row_number() OVER (PARTITION BY nss, employer ORDER BY month)",
        )
        .groupBy("nss", "employer", "spell")
        .agg(
            *to_aliased_columns(
                first_period=month_index_to_period("min(month)"),
                last_period=month_index_to_period("max(month)"),
                months="cast(count(*) AS int)",
                days="coalesce(sum(days), 0)",
                first_salary="min_by(salary, month)",
                last_salary="max_by(salary, month)",
            )
        )
        .drop("spell")
    )


def sick_leave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each worker's overlapping or adjacent sick leave intervals across employers and files."""
    intervals = (
        get_paid_movements(read_feed(spark, data_dir), SICK_LEAVE)
        .filter("days >= 1 AND movement_date < DATE '9999-01-01'")
        .selectExpr("nss", "leave_folio", "movement_date AS first_day", "days")
        .distinct()
        .groupBy("nss", "first_day")
        .agg(
            *to_aliased_columns(
                longest="cast(max(days) AS int)",
                leaves="count(*)",
                claimed_days="sum(days)",
            )
        )
    )
    intervals = with_columns(intervals, free_from="date_add(first_day, longest)")
    window_prefix = (
        "PARTITION BY nss ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    intervals = with_columns(
        intervals,
        continues=f"first_day <= max(free_from) OVER ({window_prefix} 1 PRECEDING)",
    )
    return (
        with_columns(
            intervals,
            episode=f"count_if(continues IS NOT TRUE) OVER ({window_prefix} CURRENT ROW)",
        )
        .groupBy("nss", "episode")
        .agg(
            *to_aliased_columns(
                start_date="min(first_day)",
                end_date="date_sub(max(free_from), 1)",
                days="datediff(max(free_from), min(first_day))",
                leaves="sum(leaves)",
                claimed_days="sum(claimed_days)",
            )
        )
        .drop("episode")
    )
