"""End-to-end load from a landing folder to the target tables, including archiving, reconciliation and logging."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlemill import replay
from settlemill.concurrency import run_concurrently
from settlemill.functions.names import is_feed_name
from settlemill.functions.numbers import total
from settlemill.functions.sql import (
    with_columns,
    literal,
    timestamp_literal,
    to_aliased_columns,
)
from settlemill.operators.blocks import take_first_lines
from settlemill.operators.carry import IS_ACCEPTED
from settlemill.operators.feed import MaterializedFeed
from settlemill.operators.figures import figure_expr
from settlemill.operators.joins import attach, union_all
from settlemill.operators.load_log import build_log_rows, filter_by_run_time
from settlemill.operators.targets import TARGETS
from settlemill.plans.loading.outcomes import (
    update_outcomes,
    read_latest_outcomes,
    ingest_control_files,
)
from settlemill.plans.loading.targets import load_all_targets, publish_targets
from settlemill.sinks.audit import (
    INVALID_FEED_DETAIL,
    AuditedWarehouse,
    read_audited_steps,
)
from settlemill.sinks.catalogue import (
    TRIAL_DATABASE,
    get_database_location,
    quote_table_name,
)
from settlemill.sinks.ledger import Ledger
from settlemill.sinks.named_files import write_empty_files
from settlemill.sinks.tables import HistoryTable, utc_now
from settlemill.sinks.warehouse import BY_RUN_DATE, Warehouse
from settlemill.sources.landing import (
    CONTROL_FOLDER,
    FEED_FOLDER,
    LISTING_COLUMNS,
    NoFeedFilesError,
    list_landing_folder,
    read_control_files,
    read_feed_files,
)
from settlemill.sources.schemas import WAREHOUSE_TABLE_NAMES
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch, materialize, scratch_scope

_IN_FEED_FOLDER = f"folder = '{FEED_FOLDER}'"


def load_landing_folder(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    encoding: str = "UTF-8",
    reload: bool = False,
    trial_lines: int | None = None,
    database: str | None = None,
    audit_steps: bool = False,
) -> DataFrame:
    """Incrementally load the files in ``landing``/feed and reconcile them against ``landing``/control.

    Returns the outcome (see ``outcomes``) of every landed file and every unfinished load. Only files that are new,
    changed, no longer logged or unfinished are read; the rest are resolved from the folder listing and their stored
    outcomes. The cost of a run therefore scales with its new files, and each run completes any interrupted load.

    ``reload`` reloads logged files, replacing their existing rows. With a ``database``, the targets can be queried
    there by name as soon as the run ends, and ``output`` defaults to its location. ``audit_steps`` enables per-file
    auditing of each step. ``trial_lines`` limits every file to that many lines. It is only allowed for runs without
    persistent output, since it would log partially loaded files as complete.
    """
    if trial_lines and (output or database):
        raise ValueError("trial_lines is only for trial runs, which have no output")
    if database and not output:
        output = get_database_location(spark, database)
    with AuditedWarehouse(
        spark, output, "settlement-load", by_file=audit_steps
    ) as warehouse:
        listing = materialize(
            _flag_due_files(list_landing_folder(spark, landing), warehouse, reload)
        )
        feed_file_count, feed_names, control_names = _collect_due_file_names(listing)
        if not feed_file_count:
            warehouse.report_failure(NoFeedFilesError(f"{landing}/{FEED_FOLDER}"))
        due_files = listing.filter("is_due").drop("is_due")
        due_control_files = due_files.filter(f"NOT {_IN_FEED_FOLDER}").selectExpr(
            "file_name AS control_file"
        )

        def load_feed_files() -> DataFrame:
            lines = read_feed_files(
                spark, f"{landing}/{FEED_FOLDER}", encoding, feed_names
            )
            if trial_lines:
                lines = take_first_lines(lines, trial_lines).drop("row_no")
            file_filter = (
                None
                if reload
                else partial(Ledger(warehouse).pending, log=warehouse.load_log().read())
            )
            return load_files(
                due_files.filter(_IN_FEED_FOLDER), lines, file_filter, warehouse
            )

        def load_control_files() -> None:
            lines = read_control_files(
                spark, f"{landing}/{CONTROL_FOLDER}", encoding, control_names
            )
            ingest_control_files(due_control_files, lines, warehouse)

        # Mark due files as seen only at the end of the run, so they are retried after a failure at any earlier point.
        seen_table = _seen_files_table(warehouse)
        seen_rows = warehouse.stamped(due_files)
        seen_table.remove_files(due_files, like=seen_rows)
        with scratch_scope():
            processed_files, _ = run_concurrently(
                spark, load_feed_files, load_control_files
            )
            run_concurrently(
                spark,
                lambda: update_outcomes(processed_files, due_control_files, warehouse),
                warehouse.flush,
            )
            seen_table.append(seen_rows)
            if database:
                publish_targets(warehouse, database)
    landed_files = listing.filter(_IN_FEED_FOLDER).selectExpr(
        "file_name", "true AS has_landed"
    )
    outcomes = (
        read_latest_outcomes(warehouse)
        .drop("control_entries", "processed_at")
        .join(landed_files, "file_name", "left")
    )
    return outcomes.filter("has_landed OR status = 'unfinished'").drop("has_landed")


def load_files(
    names: DataFrame,
    lines: DataFrame,
    choose: Callable[[DataFrame], DataFrame] | None,
    warehouse: AuditedWarehouse,
    staged: bool = True,
) -> DataFrame:
    """Read the ``lines`` of the files in ``names``, report rejected files, and load and log those ``choose`` selects.

    Returns each ``file_name`` with its ``transfer_date``, which is null unless the file is accepted. The ledger and
    load log are written last. A retry with the same run time does not duplicate log rows.
    """
    spark = warehouse.spark
    names = names.select("file_name")
    feed_names = names.filter(is_feed_name("file_name"))

    def count_lines_read() -> DataFrame:
        aggregations = to_aliased_columns(
            row_count="max(lines_so_far)", transfer_date="max(transfer_date)"
        )
        return feed.openings.groupBy("file_name").agg(*aggregations)

    def write_load_log(figures: DataFrame) -> None:
        with warehouse.step(
            "log",
            feed.files,
            lambda: feed.files.selectExpr("file_name", "1L AS row_count"),
        ):
            table = warehouse.load_log()
            table.append(
                build_log_rows(figures, warehouse.run_time).exceptAll(
                    filter_by_run_time(table.read(), warehouse.run_time)
                )
            )

    def load_selected_files() -> None:
        if not feed.files.isEmpty():
            figures = load_all_targets(feed, warehouse, staged)
            run_concurrently(
                spark,
                lambda: write_load_log(figures),
                lambda: Ledger(warehouse).finish(feed.files),
            )

    with warehouse.step(
        "read",
        feed_names,
        count_lines_read,
        fails_if=f"NOT {IS_ACCEPTED}",
        fault=INVALID_FEED_DETAIL,
    ):
        feed = MaterializedFeed(
            lines, choose=choose, bundled_by=[*warehouse.shelves().values()]
        )
    rejected_files = feed_names.join(
        feed.headers.filter(IS_ACCEPTED), "file_name", "left_anti"
    )
    run_concurrently(
        spark, load_selected_files, lambda: warehouse.report_rejected(rejected_files)
    )
    return names.join(feed.headers, "file_name", "left")


def settlement_load_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored feed lines and control totals into a landing folder and run the end-to-end load."""
    with Scratch(spark) as scratch:
        return load_landing_folder(
            spark, _replay_landing_files(spark, data_dir, scratch), output
        )


def load_step_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end load and return the per-file audit of each step, including listed files with no lines."""
    warehouse = Warehouse(spark, output)
    listed_files = (
        read_table(spark, data_dir, "landing_files")
        .filter(_IN_FEED_FOLDER)
        .select("file_name")
    )
    empty_files = listed_files.subtract(
        read_table(spark, data_dir, "feed_lines").select("file_name").distinct()
    )
    with Scratch(spark) as scratch:
        landing = _replay_landing_files(spark, data_dir, scratch)
        write_empty_files(
            empty_files.selectExpr("file_name AS name"), f"{landing}/{FEED_FOLDER}"
        )
        load_landing_folder(spark, landing, warehouse.root, audit_steps=True)
    steps = read_audited_steps(warehouse).filter(
        f"run_started_at >= {timestamp_literal(warehouse.run_time)}"
    )
    return steps.select(
        "file_name", "step", "record_type", "row_count", "error_id", "status"
    )


def catalogue_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    run_days: str = "2024-02-10,2024-12-20",
) -> DataFrame:
    """Replay stored files as incremental loads into catalogue tables, querying each by name for a summary per run.

    One load runs at the start of each of the ``run_days``, and a final one covers all remaining files, listed or not.
    Without a ``database``, the tables are registered in the trial database.
    """
    if not database:
        database = TRIAL_DATABASE
        output = Warehouse(spark, output).root
    lines = read_table(spark, data_dir, "feed_lines")
    listing = read_table(spark, data_dir, "landing_files")
    days = sorted(map(date.fromisoformat, run_days.split(",")))
    missed_runs_expr = " + ".join(
        f"if(arrived_at < TIMESTAMP_NTZ '{day}', 0, 1)" for day in days
    )
    summaries = []
    with Scratch(spark) as scratch:
        landing = scratch.new_path()
        files = lines.select("file_name").distinct().join(listing, "file_name", "left")
        files = scratch.keep(
            files.groupBy("file_name").agg(
                *to_aliased_columns(run_no=f"min(1 + {missed_runs_expr})")
            )
        )
        for run_no in range(1, len(days) + 2):
            # Safe to broadcast: the file names are smaller than the folder listing, which the load already holds in memory.
            batch_lines = attach(
                lines,
                files.filter(f"run_no = {run_no}").hint("broadcast"),
                ["file_name"],
                "left_semi",
            )
            replay.write_feed_files(batch_lines, f"{landing}/{FEED_FOLDER}")
            is_new = f"processed_at >= {timestamp_literal(utc_now())}"
            load_landing_folder(spark, landing, output, database=database)
            summaries.append(
                materialize(_describe_targets(spark, database, run_no, is_new))
            )
    return union_all(summaries)


def _replay_landing_files(spark: SparkSession, data_dir: str, scratch: Scratch) -> str:
    landing = scratch.new_path()
    lines = read_table(spark, data_dir, "feed_lines")
    control_figures = read_table(spark, data_dir, "control_figures")
    run_concurrently(
        spark,
        lambda: replay.write_feed_files(lines, f"{landing}/{FEED_FOLDER}"),
        lambda: replay.write_control_files(
            control_figures, f"{landing}/{CONTROL_FOLDER}"
        ),
    )
    return landing


def _seen_files_table(warehouse: Warehouse) -> HistoryTable:
    return warehouse.history(
        WAREHOUSE_TABLE_NAMES["landing_files"],
        LISTING_COLUMNS,
        BY_RUN_DATE,
        source="path",
    )


def _flag_due_files(
    listing: DataFrame, warehouse: Warehouse, reload: bool
) -> DataFrame:
    """Add an ``is_due`` flag for files that need to be read. Changes are detected by file size and timestamp."""
    outcomes = read_latest_outcomes(warehouse)
    pending_files = Ledger(warehouse).pending(
        outcomes.filter(IS_ACCEPTED), warehouse.load_log().read()
    )
    up_to_date_files = outcomes.join(
        pending_files, "file_name", "left_anti"
    ).selectExpr("file_name", "true AS stands")
    seen_files = with_columns(_seen_files_table(warehouse).read(), was_seen="true")
    skip_condition = f"NOT {reload} AND was_seen AND (stands OR NOT {_IN_FEED_FOLDER})"
    joined = listing.join(seen_files, listing.columns, "left").join(
        up_to_date_files, "file_name", "left"
    )
    return joined.selectExpr(
        *listing.columns, f"({skip_condition}) IS NOT TRUE AS is_due"
    )


def _collect_due_file_names(
    listing: DataFrame,
) -> tuple[int, list[str] | None, list[str] | None]:
    """Return the feed file count and the due file names in the feed and control folders (None if all are due).

    The names are safe to collect: they are a subset of the folder listings, which Spark holds in memory to plan a read.
    """

    def due_names_expr(folder: str) -> str:
        in_folder = f"folder = '{folder}'"
        return f"if(any({in_folder} AND NOT is_due), collect_list(if({in_folder} AND is_due, file_name, NULL)), NULL)"

    feed_count_expr = f"count_if({_IN_FEED_FOLDER} AND {is_feed_name('file_name')})"
    return listing.selectExpr(
        feed_count_expr, due_names_expr(FEED_FOLDER), due_names_expr(CONTROL_FOLDER)
    ).first()


def _describe_targets(
    spark: SparkSession, database: str, run_no: int, is_new: str
) -> DataFrame:
    target_dfs = [
        spark.table(quote_table_name(database, target.table)).select(
            "file_name",
            *to_aliased_columns(
                table_name=literal(target.table),
                is_new=is_new,
                main=figure_expr(target.record_types[0], "main"),
            ),
        )
        for target in TARGETS
    ]
    table_names = spark.sql(
        f"SELECT explode(array({', '.join(literal(target.table) for target in TARGETS)})) AS table_name"
    )
    aggregations = to_aliased_columns(
        table_rows="count(file_name)",
        files="count(DISTINCT file_name)",
        new_rows="count_if(is_new)",
        main=total("main"),
    )
    return (
        union_all([table_names, *target_dfs])
        .groupBy("table_name")
        .agg(*aggregations)
        .selectExpr(f"{run_no} AS run_no", "*")
    )
