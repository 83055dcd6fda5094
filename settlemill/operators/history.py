"""Deduplicate history tables that contain rows appended by reruns."""

from pyspark.sql import DataFrame

from settlemill.functions.dates import is_period
from settlemill.functions.sql import with_columns
from settlemill.operators.joins import attach
from settlemill.storage import materialize

RUN_KEY = ["file_name", "processed_at"]
HAS_EMPLOYER_AND_PERIOD = f"employer IS NOT NULL AND {is_period('period')}"


def filter_latest_runs(history: DataFrame) -> DataFrame:
    """Return the rows from each file's latest run.

    Superseded runs are removed with an anti join. Reruns are rare, so that side is usually small enough to broadcast.
    """
    runs = history.select(RUN_KEY).distinct()
    stale_runs = with_columns(
        runs, latest="max(processed_at) OVER (PARTITION BY file_name)"
    ).filter("processed_at < latest")
    return attach(
        history, materialize(stale_runs.select(RUN_KEY)), RUN_KEY, "left_anti"
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Apply ``filter_latest_runs`` and drop exact duplicate rows."""
    return filter_latest_runs(history).distinct()
