"""Maintain and query the load log and the audit trail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.concurrency import run_concurrently
from settlemill.functions.dates import format_year_month
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.operators.figures import COUNTED_TYPES, loaded_figures
from settlemill.operators.joins import attach, union_all
from settlemill.operators.load_log import (
    LOG_KEY,
    filter_completed_loads,
    build_log_rows,
    filter_by_run_time,
    exclude_loaded_files,
    with_log_key,
)
from settlemill.operators.steps import (
    HAS_FAILED,
    build_audit_rows,
    with_error_message,
    parse_error_text,
)
from settlemill.sinks.audit import AUDIT_TABLE
from settlemill.sinks.warehouse import HISTORY_LAYER, STAGING_LAYER, Warehouse
from settlemill.sources.tables import read_feed, read_table


def already_loaded_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed load counts for each accepted file and its transfer date, and whether the file is pending."""
    loads = filter_completed_loads(read_table(spark, data_dir, "load_log"))
    loads_per_file = loads.groupBy(LOG_KEY).agg(
        *to_aliased_columns(file_loads="count(*)", last_loaded_at="max(fec_carga_dm)")
    )
    loads_per_date = loads.groupBy("fec_archivo").agg(
        *to_aliased_columns(date_loads="count(*)")
    )
    files = attach(
        with_log_key(read_feed(spark, data_dir).files), loads_per_file, LOG_KEY, "left"
    )
    return attach(files, loads_per_date, ["fec_archivo"], "left").selectExpr(
        "file_name",
        "transfer_date",
        "coalesce(date_loads, 0) AS date_loads",
        "coalesce(file_loads, 0) AS file_loads",
        "last_loaded_at",
        "file_loads IS NULL AS pending",
    )


def load_log_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log every accepted file that is not logged yet, with its record count, and return the new rows.

    The warehouse's load log is seeded from the one in ``data_dir``.
    """
    warehouse = Warehouse(spark, output)
    log = warehouse.load_log()
    log.seed(read_table(spark, data_dir, "load_log"))
    load_totals = loaded_figures(read_feed(spark, data_dir), COUNTED_TYPES)
    log.append(
        build_log_rows(
            exclude_loaded_files(load_totals, log.read()), warehouse.run_time
        )
    )
    return filter_by_run_time(log.read(), warehouse.run_time).drop("fec_carga_dm")


def audit_trail_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently append raw step results to the audit table, and return the corresponding audit rows.

    A step is rejected unless it references a staging or history table and a known error code. The number of
    rejected steps is written to ``audit_refusals``.
    """
    warehouse = Warehouse(spark, output)
    steps = read_table(spark, data_dir, "step_results")
    audit_rows = with_error_message(
        parse_error_text(steps), read_table(spark, data_dir, "error_codes")
    )
    audit_rows = build_audit_rows(audit_rows.filter("message IS NOT NULL"))
    accepted = audit_rows.filter(
        f"table_name IS NOT NULL AND {is_in('layer', (STAGING_LAYER, HISTORY_LAYER))}"
    )
    step_flags = union_all(
        [steps.selectExpr("true AS reported"), accepted.selectExpr("true AS accepted")]
    )
    rejection_summary = step_flags.selectExpr(
        "count(reported) - count(accepted) AS refused_steps"
    )

    audit = warehouse.table(AUDIT_TABLE)
    run_concurrently(
        spark,
        lambda: audit.append_new(accepted, ["id"]),
        lambda: warehouse.report("audit_refusals", rejection_summary),
    )
    return audit.read().join(steps, "id", "left_semi").drop("file_name")


def latest_step_results(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` step results, newest first. Only those rows are moved to a single partition."""
    latest = (
        read_table(spark, data_dir, "step_results").orderBy(F.desc("id")).limit(count)
    )
    return latest.selectExpr(
        "id", "row_number() OVER (ORDER BY id DESC) AS position", "* EXCEPT (id)"
    )


def step_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed steps by month, table and error code, with the total step count for that month and table.

    Steps reported more than once are deduplicated before counting.
    """
    steps = read_table(spark, data_dir, "step_results").drop("id").distinct()
    steps = with_columns(parse_error_text(steps), month=format_year_month("started_at"))
    key_cols = ["month", "db_table"]
    failures = (
        steps.filter(HAS_FAILED)
        .groupBy(*key_cols, "code")
        .agg(
            *to_aliased_columns(
                failures="count(*)",
                files="count(DISTINCT file_name)",
                last_detail="max(struct(started_at, detail)).detail",
            )
        )
    )
    summary = attach(
        failures,
        steps.groupBy(key_cols).agg(*to_aliased_columns(steps="count(*)")),
        key_cols,
    )
    return with_error_message(
        summary, read_table(spark, data_dir, "error_codes")
    ).select(*key_cols, "code", "message", "failures", "files", "steps", "last_detail")
