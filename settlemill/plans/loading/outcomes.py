"""Track the load status of each landed file by reconciling it with its control file, in either arrival order.

The ``load_outcomes`` table has one row per file, with one of the following ``status`` values:

* ``ignored``: the name does not match the feed file pattern;
* ``rejected``: the file is empty or does not start with a dated lot header, so nothing was loaded;
* ``unfinished``: the latest load was interrupted, and the file must land again to complete it;
* ``skipped``: the load log lists it as loaded, but into another warehouse or under another name;
* ``unchecked``: loaded, and will be reconciled when its control file arrives;
* ``failed``: loaded, but its counts or amounts do not match the control totals;
* ``ok``: loaded and reconciled.
"""

from functools import partial

from pyspark.sql import DataFrame

from settlemill.concurrency import run_concurrently
from settlemill.functions.names import control_file_stem, is_feed_name, stem
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.operators.carry import IS_ACCEPTED
from settlemill.operators.control import (
    CHECK_METRICS,
    reconcile_figures,
    control_entries,
    with_control_stem,
)
from settlemill.operators.figures import COUNTED_CASES
from settlemill.plans.loading.targets import read_loaded_figures
from settlemill.plans.reconciliation.control import write_control_lines
from settlemill.plans.reconciliation.figures import record_status, write_comparison
from settlemill.sinks.audit import AuditedWarehouse
from settlemill.sinks.ledger import Ledger
from settlemill.sinks.warehouse import BY_RUN_DATE, Warehouse
from settlemill.sources.schemas import (
    WAREHOUSE_TABLE_NAMES,
    TABLE_SCHEMAS,
    columns_of_type,
)
from settlemill.storage import materialize

OUTCOMES_TABLE = "load_outcomes"
ATTENTION_STATUSES = ("failed", "rejected", "unfinished")

_FILE_KEY = ["file_name", "transfer_date"]
_OUTCOME_COLUMNS = {
    **columns_of_type("string", "file_name", "status"),
    "transfer_date": "date",
    **columns_of_type(
        "bigint",
        "rows_loaded",
        "total_records",
        "control_entries",
        "count_mismatches",
        "amount_mismatches",
    ),
    "processed_at": "timestamp_ntz",
}


def read_latest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome of every file processed so far."""
    return warehouse.history(OUTCOMES_TABLE, _OUTCOME_COLUMNS, BY_RUN_DATE).read()


def ingest_control_files(
    names: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> None:
    """Write the ``lines`` of each ``control_file`` in ``names`` to the raw and typed tables, replacing older versions.

    The typed table is keyed by file stem, so lines from other files with the same stem are rewritten too.
    """
    warehouse.record(
        WAREHOUSE_TABLE_NAMES["control_figures"], names, lines, source="control_file"
    )
    stored_lines, new_files = (
        with_columns(df, stem=stem("control_file"))
        for df in (_read_control_lines(warehouse), names)
    )
    write_control_lines(stored_lines.join(new_files, "stem", "left_semi"), warehouse)


def update_outcomes(
    processed_files: DataFrame, control_names: DataFrame, warehouse: AuditedWarehouse
) -> None:
    """Update the outcomes, comparison report and check results for only the files affected by this run.

    These are ``processed_files``, keyed by ``file_name`` and ``transfer_date``; loaded files whose ``control_file`` is
    in ``control_names``; and files with an unfinished load. Reconciliation uses stored totals, so nothing is reloaded.
    """
    spark = warehouse.spark
    unfinished = Ledger(warehouse).unfinished()
    figures = read_loaded_figures(warehouse).join(unfinished, "file_name", "left_anti")
    stems = control_names.selectExpr(
        f"{control_file_stem('control_file')} AS control_stem"
    )
    files_to_recheck = (
        with_control_stem(figures)
        .join(stems, "control_stem", "left_semi")
        .select(_FILE_KEY)
    )
    other_files = (
        files_to_recheck.union(unfinished)
        .distinct()
        .join(processed_files, "file_name", "left_anti")
    )
    stopped = unfinished.selectExpr("file_name", "true AS stopped")
    files = materialize(
        with_control_stem(processed_files.select(_FILE_KEY).union(other_files)).join(
            stopped, "file_name", "left"
        )
    )
    figures, entries = run_concurrently(
        spark,
        lambda: materialize(figures.join(files, _FILE_KEY, "left_semi")),
        lambda: materialize(
            control_entries(_read_control_lines(warehouse)).join(
                files, "control_stem", "left_semi"
            )
        ),
    )

    def reconcile_and_record() -> DataFrame:
        checked = materialize(reconcile_figures(figures, entries))
        return run_concurrently(
            spark,
            lambda: warehouse.record(
                OUTCOMES_TABLE, files, _build_outcomes(files, figures, entries, checked)
            ),
            *(
                partial(record_status, checked, name, warehouse, files)
                for name in CHECK_METRICS
            ),
        )[0]

    def get_entry_counts() -> DataFrame:
        return outcomes.selectExpr("file_name", "control_entries AS row_count")

    loaded_files = files.join(figures, "file_name", "left_semi")
    with warehouse.step(
        "control",
        loaded_files,
        get_entry_counts,
        fails_if="row_count = 0",
        fault="it has no control entries",
    ):
        outcomes, _ = run_concurrently(
            spark,
            reconcile_and_record,
            lambda: write_comparison(figures, entries, warehouse, files),
        )


def _read_control_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse.history(
        WAREHOUSE_TABLE_NAMES["control_figures"],
        TABLE_SCHEMAS["control_figures"],
        BY_RUN_DATE,
    ).read()


def _build_outcomes(
    files: DataFrame, figures: DataFrame, entries: DataFrame, checked: DataFrame
) -> DataFrame:
    row_counts = figures.groupBy("file_name").agg(
        *to_aliased_columns(
            rows_loaded="sum(cases)", total_records=f"sum({COUNTED_CASES})"
        )
    )
    mismatches = checked.groupBy("file_name").agg(
        *to_aliased_columns(
            **{
                f"{check}_mismatches": f"count_if({check}_mismatch)"
                for check in CHECK_METRICS
            }
        )
    )
    status_expr = f"""CASE
        WHEN NOT {is_feed_name("file_name")} THEN 'ignored'
        WHEN NOT {IS_ACCEPTED} THEN 'rejected'
        WHEN stopped THEN 'unfinished'
        WHEN rows_loaded IS NULL THEN 'skipped'
        WHEN count_mismatches IS NULL THEN 'unchecked'
        WHEN count_mismatches + amount_mismatches > 0 THEN 'failed'
        ELSE 'ok' END"""
    outcomes = (
        files.join(entries.groupBy("control_stem").count(), "control_stem", "left")
        .join(row_counts, "file_name", "left")
        .join(mismatches, "file_name", "left")
    )
    outcomes = with_columns(
        outcomes, status=status_expr, control_entries="coalesce(count, 0)"
    )
    return outcomes.select(
        *(name for name in _OUTCOME_COLUMNS if name != "processed_at")
    )
