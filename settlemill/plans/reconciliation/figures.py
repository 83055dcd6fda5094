"""Reconciliation of loaded row counts and amounts against the control figures."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.concurrency import run_concurrently
from settlemill.functions.numbers import totals
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import INCIDENCE, LOT_HEADER, RECORD_TYPES, TOTAL_TYPES
from settlemill.operators.control import (
    CHECK_METRICS,
    CONTROL_METRICS,
    COMPARISON_COLUMNS,
    add_loaded_prefix,
    reconcile_figures,
    control_entries,
    join_control_entries,
    with_control_stem,
)
from settlemill.operators.figures import (
    COUNTED_CASES,
    COUNTED_TYPES,
    FIGURE_KEY,
    FIGURES,
    loaded_figures,
    sum_settlement_figures,
)
from settlemill.sinks.delimited import write_reports
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import materialize


def record_status(
    checked: DataFrame, check: str, warehouse: Warehouse, examined: DataFrame
) -> DataFrame:
    """Write each checked file's pass/fail status and failed record types for one check in ``CHECK_METRICS``.

    Replaces the existing status rows of all files in ``examined``, including those that could not be checked this run.
    """
    file_statuses = checked.groupBy("file_name", "transfer_date").agg(
        *to_aliased_columns(**_check_status_exprs(check))
    )
    return warehouse.record(f"{check}_status", examined, file_statuses)


def write_comparison(
    figures: DataFrame, entries: DataFrame, warehouse: Warehouse, examined: DataFrame
) -> DataFrame:
    """Write a report per file comparing loaded and control figures, and return the lines of all reports.

    Existing reports for files in ``examined`` are overwritten, and left empty if there is no longer anything to compare.
    """
    report_lines = materialize(join_control_entries(figures, entries))
    reported_files_table = warehouse.table("reported_files", {"file_name": "string"})
    stale_reports = reported_files_table.read().join(examined, "file_name", "left_semi")
    run_concurrently(
        warehouse.spark,
        lambda: reported_files_table.append_new(
            report_lines.select("file_name").distinct(), ["file_name"]
        ),
        lambda: write_reports(
            report_lines, warehouse.export_folder("reconciliation"), stale_reports
        ),
    )
    return report_lines


def reconciliation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report per file with five loaded/control metric pairs per record type, whether or not they match."""
    feed = read_feed(spark, data_dir)
    return write_comparison(
        loaded_figures(feed),
        _entries(spark, data_dir),
        Warehouse(spark, output),
        feed.headers,
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the record types whose loaded row count matches no control entry, and write a status per file."""
    return _get_mismatches(
        _reconcile_feed(spark, data_dir, COUNTED_TYPES),
        "count",
        Warehouse(spark, output),
    )


def reconcile_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the totals records whose amounts match no control entry, and write a status per file.

    Lot headers are included so that a file with no totals records still gets a status.
    """
    return _get_mismatches(
        _reconcile_feed(spark, data_dir, (LOT_HEADER, *TOTAL_TYPES)),
        "amount",
        Warehouse(spark, output),
    )


def reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's count and amount check statuses and failed record types for the operations team."""
    status_exprs = {
        f"{check}_{name}": sql
        for check in CHECK_METRICS
        for name, sql in _check_status_exprs(check).items()
    }
    return (
        _reconcile_feed(spark, data_dir, COUNTED_TYPES)
        .groupBy("file_name", "transfer_date")
        .agg(*to_aliased_columns(**status_exprs))
    )


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the payment join drops or duplicates, per file and record type.

    ``sent`` counts the source records, or the complete slots for incidences. ``loaded`` equals
    ``sent - dropped_unpaid + added_by_payments``. Start here when investigating a count mismatch.
    """
    return (
        sum_settlement_figures(read_feed(spark, data_dir), RECORD_TYPES)
        .groupBy("file_name", "record_type")
        .agg(
            *to_aliased_columns(
                sent="sum(cases)",
                dropped_unpaid="sum(if(times = 0, cases, 0))",
                added_by_payments="sum(cases * greatest(times - 1, 0))",
                loaded="sum(cases * times)",
            )
        )
        .filter("sent > 0")
    )


def reconciliation_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reconciliation status for every record type in a file or its control entries, excluding incidences.

    Unlike the load's one-way checks, this also reports expected record types that are missing, files
    without control figures, and conflicting control lines.
    """
    record_types = [
        record_type for record_type in RECORD_TYPES if record_type != INCIDENCE
    ]
    loaded_totals = materialize(
        add_loaded_prefix(loaded_figures(read_feed(spark, data_dir), record_types))
    )
    single_entry_exprs = {
        f"control_{metric}": f"if(count(*) = 1, max(control_{metric}), NULL)"
        for metric in CONTROL_METRICS
    }
    control_totals = (
        _entries(spark, data_dir)
        .filter(f"record_type != '{INCIDENCE}'")
        .groupBy("control_stem", "record_type")
        .agg(*to_aliased_columns(entries="count(*)", **single_entry_exprs))
        .join(
            with_control_stem(
                loaded_totals.filter(f"record_type = '{LOT_HEADER}'").select(
                    "file_name"
                )
            ),
            "control_stem",
        )
    )
    comparison = with_columns(
        loaded_totals.join(control_totals, ["file_name", "record_type"], "full"),
        entries="coalesce(entries, 0)",
        **{
            f"loaded_{metric}": f"coalesce(loaded_{metric}, 0)"
            for metric in CONTROL_METRICS
        },
    )
    status_expr = f"""CASE
        WHEN entries = 0 THEN 'no_control'
        WHEN entries > 1 THEN 'conflict'
        WHEN {" OR ".join(f"control_{metric} IS NULL" for metric in CONTROL_METRICS)} THEN 'unreadable'
        WHEN {" AND ".join(f"loaded_{metric} = control_{metric}" for metric in CONTROL_METRICS)} THEN 'match'
        WHEN loaded_cases = 0 THEN 'not_loaded'
        WHEN loaded_cases != control_cases THEN 'count_differs'
        ELSE 'amount_differs' END"""
    return comparison.selectExpr(
        "file_name",
        "record_type",
        "entries",
        *COMPARISON_COLUMNS,
        f"{status_expr} AS status",
    )


def loaded_figures_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loaded figures by transfer date and record type, and add each date's total record count."""
    daily_totals = (
        loaded_figures(read_feed(spark, data_dir))
        .groupBy("transfer_date", "record_type")
        .agg(
            *to_aliased_columns(
                files="count(*)", cases="sum(cases)", **totals(*FIGURES)
            )
        )
    )
    return with_columns(
        daily_totals,
        date_total=f"sum({COUNTED_CASES}) OVER (PARTITION BY transfer_date)",
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_entries(read_table(spark, data_dir, "control_figures"))


def _reconcile_feed(
    spark: SparkSession, data_dir: str, record_types: tuple[str, ...]
) -> DataFrame:
    return reconcile_figures(
        loaded_figures(read_feed(spark, data_dir), record_types),
        _entries(spark, data_dir),
    )


def _check_status_exprs(check: str) -> dict[str, str]:
    return {
        "status": f"if(any({check}_mismatch), 'failed', 'passed')",
        "failed_types": f"sort_array(collect_set(if({check}_mismatch, record_type, NULL)))",
    }


def _get_mismatches(checked: DataFrame, check: str, warehouse: Warehouse) -> DataFrame:
    """Write file statuses and return the mismatches. Unused metrics are pruned so count checks decode no amounts."""
    metric_columns = [f"loaded_{metric}" for metric in CHECK_METRICS[check]]
    checked = materialize(
        checked.select(*FIGURE_KEY, *metric_columns, f"{check}_mismatch")
    )
    record_status(checked, check, warehouse, checked)
    return checked.filter(f"{check}_mismatch").select(
        "file_name", "record_type", *metric_columns
    )
