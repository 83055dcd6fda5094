"""Workforce turnover per employer between consecutive reported periods."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import period_to_month_index, month_index_to_period
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import WORKER
from settlemill.operators.history import HAS_EMPLOYER_AND_PERIOD, filter_latest_runs
from settlemill.operators.joins import attach
from settlemill.operators.payments import get_paid_records
from settlemill.operators.records import field_exprs
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import materialize

_JOB_PERIOD_KEY = ("nss", "employer", "period")


def workforce_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_turnover`` for all employers on the worker history plus the workers the feed would load."""
    history = filter_latest_runs(read_table(spark, data_dir, "worker_history"))
    incoming = get_paid_records(
        read_feed(spark, data_dir), [WORKER], field_exprs([WORKER], *_JOB_PERIOD_KEY)
    )
    return compute_turnover(
        history.select(*_JOB_PERIOD_KEY).union(incoming.select(*_JOB_PERIOD_KEY))
    )


def compute_turnover(employment_records: DataFrame) -> DataFrame:
    """Count distinct workers (``nss``), joiners and leavers per ``employer`` and ``period``.

    Each period is compared with the employer's previous period with workers, so an unreported month produces no
    leavers. ``from_other_employers`` counts joiners insured in the previous calendar month, which implies another
    employer. Worker lists are never collected: the lag is computed per worker, and windows run only over months.
    """
    valid_records = employment_records.filter(
        f"nss IS NOT NULL AND {HAS_EMPLOYER_AND_PERIOD}"
    )
    worker_months = materialize(
        valid_records.selectExpr(
            "nss", "employer", f"{period_to_month_index('period')} AS month"
        ).distinct()
    )
    insured_prior_month = worker_months.selectExpr(
        "nss", "month + 1 AS month", "true AS was_insured"
    ).distinct()
    worker_months = with_columns(
        worker_months,
        last_here="lag(month) OVER (PARTITION BY employer, nss ORDER BY month)",
    )
    grouped = attach(
        worker_months, insured_prior_month, ["nss", "month"], "left"
    ).groupBy("employer", "month", "last_here", "was_insured")
    prior_months_window = "PARTITION BY employer ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    joiners_expr = (
        "CASE WHEN last_here = previous THEN 0 WHEN previous IS NOT NULL THEN count END"
    )
    return (
        with_columns(
            with_columns(
                grouped.count(), previous=f"max(month) OVER ({prior_months_window})"
            ),
            joined=joiners_expr,
        )
        .groupBy("employer", "month", "previous")
        .agg(
            *to_aliased_columns(
                workers="sum(count)",
                joiners="sum(joined)",
                moved="sum(joined * int(was_insured IS TRUE))",
            )
        )
        .selectExpr(
            "employer",
            f"{month_index_to_period('month')} AS period",
            "workers",
            f"{month_index_to_period('previous')} AS previous_period",
            "joiners",
            "lag(workers) OVER (PARTITION BY employer ORDER BY month) + joiners - workers AS leavers",
            "moved AS from_other_employers",
        )
    )
