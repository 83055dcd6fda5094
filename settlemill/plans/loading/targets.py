"""Load the target tables, together or individually."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlemill.concurrency import run_concurrently
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import HEADER_TYPES, PAYMENT_TYPES
from settlemill.operators import targets
from settlemill.operators.feed import Feed, MaterializedFeed
from settlemill.operators.figures import (
    FIGURE_COLUMNS,
    get_figure_input_columns,
    loaded_figures,
    sum_figures,
)
from settlemill.operators.targets import TARGETS, Target
from settlemill.settings import (
    BLOCK_COPARTITION_SETTINGS,
    WIDE_ROW_SETTINGS,
    overridden,
)
from settlemill.sinks.audit import AuditedWarehouse
from settlemill.sinks.catalogue import (
    create_database,
    register_table,
    is_registered,
    register_partitions,
)
from settlemill.sinks.ledger import Ledger
from settlemill.sinks.tables import HistoryTable
from settlemill.sinks.warehouse import BY_RUN_DATE, BY_TRANSFER_MONTH, Warehouse
from settlemill.sources.schemas import TABLE_SCHEMAS, Columns, create_empty_df
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch

FIGURES_TABLE = "loaded_figures"


def get_history_table(
    target: Target, warehouse: Warehouse, columns: Columns | None = None
) -> HistoryTable:
    """Return a target's history table. Header and total tables are too small to need ``shelf`` subpartitions."""
    return warehouse.history(
        target.table, columns, None if target.is_large else BY_TRANSFER_MONTH
    )


def load_target(
    target: Target,
    feed: Feed,
    warehouse: AuditedWarehouse,
    replaced: DataFrame | None,
    staged: bool = True,
) -> HistoryTable:
    """Write the feed's rows to a target's history table, overwriting existing rows from the ``replaced`` files.

    Adds ``load_date`` (the booking date, which is the file's transfer date) and ``processed_at`` to each row.
    Rejected rows go to the target's quarantine table. A bundled (pre-partitioned) feed must be partitioned by
    ``warehouse.shelves()``, because its settlement rows are written without another shuffle.
    """

    def write_history() -> HistoryTable:
        def count_rows_by_file() -> DataFrame:
            return rows.groupBy("file_name").agg(
                *to_aliased_columns(row_count="count(*)")
            )

        audit_step = partial(
            warehouse.step,
            files=feed.files,
            outcome=count_rows_by_file,
            record_type=target.record_types[0],
        )
        rows, history = _build_timestamped_rows(
            target, feed, warehouse
        ), get_history_table(target, warehouse)
        if feed.is_bundled and target.keeps_bundles:
            history.rebalance = False
        if staged and target.staged:
            with audit_step("staging"):
                rows = warehouse.stage(target.table, rows)
        with audit_step("history"):
            history.replace_files(replaced, rows)
        return history

    def write_quarantine() -> None:
        warehouse.record(f"{target.table}_quarantine", replaced, target.refused(feed))

    return (
        run_concurrently(warehouse.spark, write_history, write_quarantine)[0]
        if target.refused
        else write_history()
    )


def load_all_targets(
    feed: MaterializedFeed, warehouse: AuditedWarehouse, staged: bool = True
) -> DataFrame:
    """Load all eleven targets and the archive, then store and return the loaded totals per file and record type.

    A staged load computes the totals from the written tables, so reconciliation also validates the writes. The
    totals are stored so that a file can be reconciled when its control file arrives days later. This function opens
    the load's ledger entry; the caller must mark it as finished.
    """
    spark = warehouse.spark
    replaced = Ledger(warehouse).start(feed.files)
    load_tasks = [
        partial(load_target, target, feed, warehouse, replaced, staged)
        for target in TARGETS
    ]
    load_tasks.append(lambda: archive_lines(feed.stored_lines(), warehouse, replaced))
    write_figures = partial(warehouse.record, FIGURES_TABLE, replaced)
    with overridden(spark, WIDE_ROW_SETTINGS | BLOCK_COPARTITION_SETTINGS):
        if not staged:
            return run_concurrently(
                spark, lambda: write_figures(loaded_figures(feed)), *load_tasks
            )[0]
        run_concurrently(spark, *load_tasks)
    return run_concurrently(
        spark,
        lambda: write_figures(_compute_written_figures(warehouse)),
        warehouse.flush,
    )[0]


def archive_lines(
    lines: DataFrame, warehouse: Warehouse, replaced: DataFrame | None
) -> None:
    """Archive raw lines with their ``transfer_date``, overwriting earlier copies of the ``replaced`` files."""
    file_partitions = (
        None
        if replaced is None
        else replaced.withColumnRenamed("transfer_month", "backup_month")
    )
    warehouse.archive().replace_files(file_partitions, lines)


def publish_targets(warehouse: Warehouse, database: str) -> None:
    """Register all eleven targets and their current partitions in ``database`` so they can be queried by name."""
    spark = warehouse.spark
    create_database(spark, database, warehouse.root)
    partitions = (
        Ledger(warehouse)
        .places()
        .select("transfer_month", "shelf")
        .distinct()
        .collect()
    )
    unregistered = [
        target
        for target in TARGETS
        if not is_registered(
            get_history_table(target, warehouse), database, target.table
        )
    ]
    empty_feed = (
        MaterializedFeed(create_empty_df(spark, TABLE_SCHEMAS["feed_lines"]))
        if unregistered
        else None
    )

    def publish(target: Target) -> None:
        history = get_history_table(target, warehouse)
        if target in unregistered:
            history.columns = dict(
                with_columns(
                    _build_timestamped_rows(target, empty_feed, warehouse),
                    **history.partition,
                ).dtypes
            )
            register_table(history, database, target.table)
        register_partitions(history, database, target.table, partitions)

    run_concurrently(spark, *(partial(publish, target) for target in TARGETS))


def read_loaded_figures(warehouse: Warehouse) -> DataFrame:
    """Read the per-file totals stored by ``load_all_targets``."""
    return warehouse.history(FIGURES_TABLE, FIGURE_COLUMNS, BY_RUN_DATE).read()


def compute_history_figures(warehouse: Warehouse) -> DataFrame:
    """Compute totals per file and record type across the full history of all targets."""
    targets_by_type = {target.record_types[0]: target for target in TARGETS}
    return sum_figures(
        {
            tp_mov: get_history_table(
                target, warehouse, get_figure_input_columns(tp_mov)
            ).read()
            for tp_mov, target in targets_by_type.items()
        }
    )


def load_lot_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every lot header (00), not just the first in each file."""
    return _load_single_target(targets.LOT_HEADERS, spark, data_dir, output)


def load_bank_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the collecting bank headers (01)."""
    return _load_single_target(targets.BANK_HEADERS, spark, data_dir, output)


def load_employer_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load employer headers (02) with cleaned names and addresses, once per payment that settles them."""
    return _load_single_target(targets.EMPLOYER_HEADERS, spark, data_dir, output)


def load_worker_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the workers' salaries, days and contributions (03), once per payment that settles them."""
    return _load_single_target(targets.WORKER_DETAILS, spark, data_dir, output)


def load_incidences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load incidence records (04) as one row per slot and payment, numbered within each file."""
    return _load_single_target(targets.INCIDENCES, spark, data_dir, output)


def load_employer_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load employer summaries (05) with their rates and totals, once per payment that settles them."""
    return _load_single_target(targets.EMPLOYER_SUMMARIES, spark, data_dir, output)


def load_validations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load validation records (06) with deposits, refunds and factors, once per payment that settles them."""
    return _load_single_target(targets.VALIDATIONS, spark, data_dir, output)


def load_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load electronic (07) and paper (08) payments, including unmatched ones."""
    return _load_single_target(targets.PAYMENTS, spark, data_dir, output)


def load_pay_date_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the totals per bank and pay date (09) as reported by the sender."""
    return _load_single_target(targets.PAY_DATE_TOTALS, spark, data_dir, output)


def load_bank_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the totals per collecting bank (10) as reported by the sender."""
    return _load_single_target(targets.BANK_TOTALS, spark, data_dir, output)


def load_lot_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the closing totals of each lot (11) as reported by the sender."""
    return _load_single_target(targets.LOT_TOTALS, spark, data_dir, output)


def _load_single_target(
    target: Target, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    """Load one target, ignoring the load log, and return the new history rows without audit or partition columns."""
    with AuditedWarehouse(spark, output, "target-load") as warehouse, Scratch(
        spark
    ) as scratch:
        feed = _build_target_feed(
            target, read_table(spark, data_dir, "feed_lines"), scratch
        )
        ledger = Ledger(warehouse, target.table)
        replaced = ledger.start(feed.files)
        with overridden(spark, WIDE_ROW_SETTINGS | BLOCK_COPARTITION_SETTINGS):
            history = load_target(target, feed, warehouse, replaced)
        ledger.finish(feed.files)
    return warehouse.of_this_run(history.read()).drop(
        "load_date", "processed_at", *history.partition
    )


def _build_timestamped_rows(
    target: Target, feed: Feed, warehouse: Warehouse
) -> DataFrame:
    return warehouse.stamped(with_columns(target.rows(feed), load_date="transfer_date"))


def _build_target_feed(target: Target, lines: DataFrame, scratch: Scratch) -> Feed:
    """Build the feed for a single target.

    Incidences are few and are read three times, so materializing them with headers and payments saves two scans.
    """
    if target is targets.INCIDENCES:
        return MaterializedFeed(
            lines,
            scratch,
            record_types=(*target.record_types, *HEADER_TYPES, *PAYMENT_TYPES),
        )
    return Feed(lines, scratch).shared()


def _compute_written_figures(warehouse: Warehouse) -> DataFrame:
    def read_written_rows(target: Target) -> DataFrame:
        columns = get_figure_input_columns(target.record_types[0])
        if target.staged:
            return warehouse.staging(target.table, columns).read()
        history = get_history_table(
            target, warehouse, {**columns, "processed_at": "timestamp_ntz"}
        )
        return warehouse.of_this_run(history.read())

    return sum_figures(
        {target.record_types[0]: read_written_rows(target) for target in TARGETS}
    )
