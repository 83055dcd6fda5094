"""Reconcile the history tables, load log and step results of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.names import stem
from settlemill.functions.sql import to_aliased_columns
from settlemill.operators.joins import attach, union_all
from settlemill.operators.load_log import STATUS_DONE, FEED_PROCESS_ID
from settlemill.operators.steps import HAS_FAILED, parse_error_text
from settlemill.sources.tables import read_table
from settlemill.storage import materialize

HISTORY_TABLES = {
    "employer_rows": "employer_history",
    "worker_rows": "worker_history",
    "payment_rows": "payment_history",
}


def load_run_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and a status for every run found in any source, keyed by file stem and start time.

    ``status`` is the first match among ``superseded`` (a later run of the stem is logged as done), ``unfinished``
    (this run is not logged as done), ``failed_steps``, ``partial`` (only some history tables have rows),
    ``doubled`` (duplicate rows) and ``sound`` (no issues found).
    """
    stem_expr = f"{stem('file_name')} AS stem"
    failed_table_expr = f"if({HAS_FAILED}, struct(db_table), NULL) AS failed_table"
    steps = parse_error_text(read_table(spark, data_dir, "step_results"))
    log = read_table(spark, data_dir, "load_log")
    run_sources = [
        steps.selectExpr(stem_expr, "run_started_at AS run_at", failed_table_expr),
        log.filter(f"cve_tabladm = {FEED_PROCESS_ID}").selectExpr(
            "nom_archivo AS stem",
            "fec_carga_dm AS run_at",
            f"cve_estatuscarga = {STATUS_DONE} AS done",
        ),
    ]
    for count_col, table in HISTORY_TABLES.items():
        history = read_table(spark, data_dir, table)
        row_counts = history.groupBy(history.columns).agg(
            *to_aliased_columns(**{count_col: "count(*)"}, surplus_rows="count(*) - 1")
        )
        run_sources.append(
            row_counts.selectExpr(
                stem_expr, "processed_at AS run_at", count_col, "surplus_rows"
            )
        )

    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in (*HISTORY_TABLES, "surplus_rows")
    }
    runs = materialize(
        union_all(run_sources)
        .filter("stem IS NOT NULL")
        .groupBy("stem", "run_at")
        .agg(
            *to_aliased_columns(
                **sum_exprs,
                failed_tables="count(DISTINCT failed_table)",
                done="count_if(done) > 0",
            )
        )
    )
    status_expr = f"""CASE
        WHEN last_done > run_at THEN 'superseded'
        WHEN NOT done THEN 'unfinished'
        WHEN failed_tables > 0 THEN 'failed_steps'
        WHEN least({", ".join(HISTORY_TABLES)}) = 0 AND greatest({", ".join(HISTORY_TABLES)}) > 0 THEN 'partial'
        WHEN surplus_rows > 0 THEN 'doubled'
        ELSE 'sound' END"""
    latest_completed = (
        runs.filter("done")
        .groupBy("stem")
        .agg(*to_aliased_columns(last_done="max(run_at)"))
    )
    return attach(runs, latest_completed, ["stem"], "left").selectExpr(
        *runs.columns, f"{status_expr} AS status"
    )
