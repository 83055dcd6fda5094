"""Incrementally load the narrow online worker and payment history tables.

The source tables in ``data_dir`` are never modified: the warehouse is seeded with copies of them on its first run.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from settlemill.concurrency import run_concurrently
from settlemill.functions.numbers import total
from settlemill.functions.sql import with_columns, timestamp_literal, to_aliased_columns
from settlemill.operators.carry import IS_ACCEPTED
from settlemill.operators.feed import Feed, MaterializedFeed
from settlemill.operators.figures import COUNTED_TYPES, loaded_figures
from settlemill.operators.joins import union_all
from settlemill.operators.load_log import build_log_rows
from settlemill.operators.targets import PAYMENTS, WORKER_DETAILS
from settlemill.sinks.audit import AuditedWarehouse
from settlemill.sinks.ledger import ALL_TABLES, COPIED, Ledger
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.schemas import TABLE_SCHEMAS
from settlemill.sources.tables import read_feed, read_table

ONLINE_TARGETS = {"worker_history": WORKER_DETAILS, "payment_history": PAYMENTS}


def settlement_load_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted load: skip logged files, reload partially loaded files, and load the rest.

    A file is logged only after it is written to both history tables, so this job can itself be safely restarted at
    any point. A logged file whose reload was interrupted also counts as incomplete, since its rows may have been
    deleted. Returns each file's ``action`` (skipped, reloaded, loaded or untouched) and its history table totals.
    """
    with AuditedWarehouse(spark, output, "settlement-restart") as warehouse:
        log = warehouse.load_log()
        ledger = _get_ledger(warehouse)
        histories = {
            name: warehouse.history(name, TABLE_SCHEMAS[name])
            for name in ONLINE_TARGETS
        }
        seed_log = partial(log.seed, read_table(spark, data_dir, "load_log"))
        run_concurrently(
            spark,
            partial(_seed_online_history, ONLINE_TARGETS, data_dir, warehouse),
            seed_log,
        )

        def get_pending_files(files: DataFrame) -> DataFrame:
            existing_files = union_all(
                table.read().select("file_name") for table in histories.values()
            ).distinct()
            return ledger.pending(files, log.read()).join(
                with_columns(existing_files, left_rows="true"), "file_name", "left"
            )

        feed = MaterializedFeed(
            read_table(spark, data_dir, "feed_lines"), choose=get_pending_files
        )
        if not feed.files.isEmpty():
            replaced = ledger.start(feed.files)
            new_log_rows, *_ = run_concurrently(
                spark,
                lambda: feed.scratch.keep(
                    build_log_rows(
                        loaded_figures(feed, COUNTED_TYPES), warehouse.run_time
                    )
                ),
                *(
                    partial(_load_online, name, feed, warehouse, replaced)
                    for name in ONLINE_TARGETS
                ),
            )
            ledger.finish(feed.files)
            log.append(new_log_rows)
    return _build_restart_summary(
        feed, histories["worker_history"].read(), histories["payment_history"].read()
    )


def payment_history_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the payments of all accepted files regardless of the load log, replacing their existing rows.

    Returns the full updated history, with new rows flagged as ``reloaded``. To recover from an interrupted reload,
    rerun it or run ``settlement_load_restart``.
    """
    with AuditedWarehouse(spark, output, "payment-reload") as warehouse:
        feed = read_feed(spark, data_dir)
        ledger = _get_ledger(warehouse, "payment_history")
        run_concurrently(
            spark,
            feed.shared,
            partial(_seed_online_history, ["payment_history"], data_dir, warehouse),
        )
        history = _load_online(
            "payment_history", feed, warehouse, ledger.start(feed.files)
        )
        ledger.finish(feed.files)
    return history.selectExpr(
        *_unstamped_columns("payment_history"),
        f"processed_at = {timestamp_literal(warehouse.run_time)} AS reloaded",
    )


def _unstamped_columns(name: str) -> list[str]:
    return [column for column in TABLE_SCHEMAS[name] if column != "processed_at"]


def _get_ledger(warehouse: Warehouse, tables: str = ALL_TABLES) -> Ledger:
    return Ledger(warehouse, tables, "online_loads")


def _seed_online_history(
    names: Iterable[str], data_dir: str, warehouse: Warehouse
) -> None:
    spark = warehouse.spark
    seed_dfs = {
        name: read_table(spark, data_dir, name)
        for name in names
        if not warehouse.history(name).exists()
    }
    if seed_dfs:
        _get_ledger(warehouse, COPIED).start(
            union_all(seed_dfs.values()).select("file_name", "transfer_date").distinct()
        )
        run_concurrently(
            spark,
            *(
                partial(warehouse.history(name).append, df)
                for name, df in seed_dfs.items()
            ),
        )


def _load_online(
    name: str, feed: Feed, warehouse: Warehouse, replaced: DataFrame | None
) -> DataFrame:
    """Load the feed into an online history table and return the full updated table."""
    df = warehouse.stamped(
        ONLINE_TARGETS[name].rows(feed).select(_unstamped_columns(name))
    )
    history = warehouse.history(name)
    history.replace_files(replaced, warehouse.stage(name, df))
    return history.read()


def _build_restart_summary(
    feed: MaterializedFeed, workers: DataFrame, payments: DataFrame
) -> DataFrame:
    summary_inputs = [
        feed.files.selectExpr(
            "file_name", "if(left_rows, 'reloaded', 'loaded') AS done"
        ),
        feed.headers.filter(IS_ACCEPTED).selectExpr("file_name", "true AS accepted"),
        workers.selectExpr("file_name", "true AS is_worker"),
        payments.selectExpr("file_name", "true AS is_payment", "main_amount"),
    ]
    action_expr = """CASE
        WHEN any(done = 'reloaded') THEN 'reloaded'
        WHEN any(done = 'loaded') THEN 'loaded'
        WHEN any(accepted) THEN 'skipped'
        ELSE 'untouched' END"""
    return (
        union_all(summary_inputs)
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                action=action_expr,
                worker_rows="count(is_worker)",
                payment_rows="count(is_payment)",
                main_amount=total("main_amount"),
            )
        )
    )
