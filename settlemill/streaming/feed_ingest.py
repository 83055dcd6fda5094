"""Exactly-once streaming ingestion of feed files, with reconciliation as their control files arrive."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlemill import replay
from settlemill.concurrency import run_concurrently
from settlemill.functions.names import is_feed_name
from settlemill.functions.sql import with_columns, literal, timestamp_literal
from settlemill.operators.carry import IS_ACCEPTED
from settlemill.operators.joins import union_all
from settlemill.plans.loading.outcomes import (
    update_outcomes,
    read_latest_outcomes,
    ingest_control_files,
)
from settlemill.plans.loading.run import load_files
from settlemill.plans.loading.targets import compute_history_figures, publish_targets
from settlemill.settings import get_small_file_settings, overridden
from settlemill.sinks.audit import AuditedWarehouse
from settlemill.sinks.ledger import Ledger
from settlemill.sinks.tables import Table, utc_now
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import (
    CONTROL_FOLDER,
    FEED_FOLDER,
    list_files,
    read_control_stream,
    read_feed_stream,
)
from settlemill.sources.schemas import TABLE_SCHEMAS
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch, materialize, scratch_scope
from settlemill.streaming.runner import start

# Takes DataFrames of file names and their lines, loads those files, and returns the same result as ``load_files``.
Loader = Callable[[DataFrame, DataFrame], DataFrame]


def start_feed_ingest(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch's files into all targets and log them, skipping files logged by other jobs."""

    def ingest_batch(
        batch_df: DataFrame, loader: Loader, audited_warehouse: AuditedWarehouse
    ) -> None:
        materialized_df = Scratch(audited_warehouse.spark).keep(batch_df, compact=True)
        loader(materialized_df.select("file_name").distinct(), materialized_df)

    return _start_ingest_query(lines_df, ingest_batch, "feed_ingest", warehouse, every)


def watch_landing_folder(
    landing: str,
    warehouse: Warehouse,
    every: str | None = None,
    encoding: str = "UTF-8",
    files_per_increment: int | None = None,
    database: str | None = None,
) -> StreamingQuery:
    """Ingest a landing folder like ``start_feed_ingest``, keeping each file's outcome and report up to date.

    A feed file is loaded without waiting for its control file. It is reconciled immediately, and again whenever one of
    its control files arrives. If ``database`` is set, the targets are published there as tables after each micro-batch.
    """
    spark = warehouse.spark
    feed_folder = f"{landing}/{FEED_FOLDER}"
    feed_df = read_feed_stream(spark, feed_folder, encoding, files_per_increment)
    control_df = read_control_stream(spark, f"{landing}/{CONTROL_FOLDER}", encoding)

    def reconcile_batch(
        batch_df: DataFrame, loader: Loader, audited_warehouse: AuditedWarehouse
    ) -> None:
        def find_new_empty_files() -> DataFrame:
            empty_files_df = list_files(spark, feed_folder).filter(
                f"size = 0 AND {is_feed_name('file_name')}"
            )
            return materialize(
                empty_files_df.join(
                    read_latest_outcomes(audited_warehouse), "file_name", "left_anti"
                ).select("file_name")
            )

        def load_feed_lines() -> DataFrame:
            new_lines_df = materialized_df.filter(f"folder = '{FEED_FOLDER}'").select(
                *TABLE_SCHEMAS["feed_lines"]
            )
            return loader(
                materialize(
                    new_lines_df.select("file_name")
                    .union(new_empty_files_df)
                    .distinct()
                ),
                new_lines_df,
            )

        def load_control_lines() -> DataFrame:
            new_lines_df = materialized_df.filter(
                f"folder = '{CONTROL_FOLDER}'"
            ).select(*TABLE_SCHEMAS["control_figures"])
            ingest_control_files(new_lines_df, new_lines_df, audited_warehouse)
            return new_lines_df

        # Micro-batches get no predicate pushdown, so materialize once to avoid reparsing both folders' files on each use.
        materialize_batch = partial(
            Scratch(audited_warehouse.spark).keep, batch_df, "folder", compact=True
        )
        materialized_df, new_empty_files_df = run_concurrently(
            spark, materialize_batch, find_new_empty_files
        )
        update_outcomes(
            *run_concurrently(spark, load_feed_lines, load_control_lines),
            audited_warehouse,
        )
        if database:
            publish_targets(audited_warehouse, database)

    stream_df = union_all(
        [
            with_columns(feed_df, folder=literal(FEED_FOLDER)),
            with_columns(control_df, folder=literal(CONTROL_FOLDER)),
        ]
    )
    return _start_ingest_query(
        stream_df, reconcile_batch, "feed_reconcile", warehouse, every
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_batches: int = replay.DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay stored feed files into a watched folder and return the loaded totals per file and record type."""
    warehouse = Warehouse(spark, output)
    warehouse.load_log().seed(read_table(spark, data_dir, "load_log"))
    folder = f"{warehouse.root}/inbox/{FEED_FOLDER}"
    for batch_df in replay.split_by_key(
        read_table(spark, data_dir, "feed_lines"), "file_name", num_batches
    ):
        replay.write_feed_files(batch_df, folder)
        with overridden(spark, get_small_file_settings(spark)):
            start_feed_ingest(
                read_feed_stream(spark, folder), warehouse
            ).awaitTermination()
    return compute_history_figures(warehouse).select(
        "file_name", "record_type", "transfer_date", "cases", "main", "pension"
    )


def stream_feed_reconcile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_batches: int = replay.DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay stored feed and control files into watched folders in independent orders; return each file's status."""
    warehouse = Warehouse(spark, output)
    landing_dir = f"{warehouse.root}/inbox"
    for feed_df, control_df in zip(
        replay.split_by_key(
            read_table(spark, data_dir, "feed_lines"), "file_name", num_batches
        ),
        replay.split_by_key(
            read_table(spark, data_dir, "control_figures"), "control_file", num_batches
        ),
        strict=True,
    ):
        run_concurrently(
            spark,
            partial(replay.write_feed_files, feed_df, f"{landing_dir}/{FEED_FOLDER}"),
            partial(
                replay.write_control_files,
                control_df,
                f"{landing_dir}/{CONTROL_FOLDER}",
            ),
        )
        with overridden(spark, get_small_file_settings(spark)):
            watch_landing_folder(landing_dir, warehouse).awaitTermination()
    accepted_df = read_latest_outcomes(warehouse).filter(IS_ACCEPTED)
    return accepted_df.select(
        "file_name",
        "transfer_date",
        "control_entries",
        "count_mismatches",
        "amount_mismatches",
        "status",
    )


def _start_ingest_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Loader, AuditedWarehouse], None],
    checkpoint_name: str,
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler`` as a separate audited run.

    Retries are idempotent: a retried batch reuses its original run time, so it overwrites the first attempt's rows
    and finds its log rows already written. Run times also distinguish this stream's log rows from other jobs'. The log
    identifies files only by stem and date, and a file must not be skipped because an earlier one had the same key.
    """
    spark = warehouse.spark
    checkpoint_dir = warehouse.progress_folder(checkpoint_name)
    run_times_table = Table(
        spark,
        f"{checkpoint_dir}/run_times",
        {"increment": "bigint", "fec_carga_dm": "timestamp_ntz"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        audited_warehouse = AuditedWarehouse(
            batch_df.sparkSession,
            warehouse.root,
            "feed-ingest",
            _get_or_create_run_time(run_times_table, batch_id),
        )
        with audited_warehouse, scratch_scope():
            external_log_df = (
                audited_warehouse.load_log()
                .read()
                .join(run_times_table.read(), "fec_carga_dm", "left_anti")
            )
            select_pending = partial(
                Ledger(audited_warehouse).pending, log=external_log_df
            )
            batch_handler(
                batch_df,
                partial(
                    load_files,
                    choose=select_pending,
                    warehouse=audited_warehouse,
                    staged=False,
                ),
                audited_warehouse,
            )

    return start(stream_df, "append", process_batch, checkpoint_dir, every)


def _get_or_create_run_time(run_times_table: Table, batch_id: int) -> datetime:
    existing_row = run_times_table.read().filter(f"increment = {batch_id}").first()
    if existing_row:
        return existing_row.fec_carga_dm
    now = utc_now()
    run_times_table.append(
        run_times_table.spark.sql(
            f"SELECT {batch_id}L AS increment, {timestamp_literal(now)} AS fec_carga_dm"
        )
    )
    return now
