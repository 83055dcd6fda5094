"""Streaming queries for running payment totals and payment deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from settlemill import replay
from settlemill.functions.names import is_feed_name
from settlemill.functions.numbers import TOTAL, totals
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.layouts import ACCOUNT_AMOUNTS, PAYMENT_TYPES
from settlemill.operators.records import decode, field_exprs
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.schemas import TABLE_SCHEMAS, columns_of_type
from settlemill.sources.tables import read_table
from settlemill.streaming.runner import (
    get_large_state_settings,
    replay_increments,
    get_small_state_settings,
    start,
)

PAYMENT_DEDUP_KEYS = (
    "employer",
    "period",
    "folio",
    "bank",
    "record_type",
    "pay_date",
    *ACCOUNT_AMOUNTS,
)


def start_daily_collections(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of payment counts and total amounts per pay date and record type.

    There is no watermark, so late data is always counted. The state holds two rows per calendar day.
    """
    payments_df = decode(
        lines.filter(
            f"{is_feed_name('file_name')} AND {is_in('tp_mov', PAYMENT_TYPES)}"
        ),
        {
            "record_type": "tp_mov",
            **field_exprs(PAYMENT_TYPES, "pay_date", *ACCOUNT_AMOUNTS),
        },
    )
    daily_totals_df = payments_df.groupBy("pay_date", "record_type").agg(
        *to_aliased_columns(payments="count(*)", **totals(*ACCOUNT_AMOUNTS))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_daily_totals_table(warehouse).replace_partitions(batch_df)

    checkpoint_dir = warehouse.progress_folder("daily_collections")
    return start(
        daily_totals_df,
        "complete",
        write_batch,
        checkpoint_dir,
        every,
        get_small_state_settings(warehouse.spark),
    )


def stream_daily_collections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored feed lines in arbitrary order and return the final totals per pay date."""
    warehouse = Warehouse(spark, output)
    batches = replay.split_by_key(
        read_table(spark, data_dir, "feed_lines"), "file_name, id"
    )
    replay_increments(start_daily_collections, batches, "feed_lines", warehouse)
    return _get_daily_totals_table(warehouse).read()


def start_payment_dedupe(
    payments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate payments across the whole stream, appending each in the micro-batch where it first appears.

    Uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a payment to one task
    without partial aggregation. In a stream, ``current_timestamp`` is the batch timestamp and is stable across retries.
    """
    flagged_df = (
        with_columns(payments, seen_at="current_timestamp()")
        .groupBy(*PAYMENT_DEDUP_KEYS)
        .agg(*to_aliased_columns(is_new="min(seen_at) = max(seen_at)"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_distinct_payments_table(warehouse, batch_id).replace_partitions(
            batch_df.filter("is_new").drop("is_new")
        )

    checkpoint_dir = warehouse.progress_folder("payment_dedupe")
    return start(
        flagged_df,
        "update",
        write_batch,
        checkpoint_dir,
        every,
        get_large_state_settings(warehouse.spark),
    )


def stream_payment_dedupe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the payment history by load run, in arbitrary order, and return the deduplicated payments."""
    warehouse = Warehouse(spark, output)
    batches = replay.split_by_key(
        read_table(spark, data_dir, "payment_history"), "file_name, processed_at"
    )
    replay_increments(start_payment_dedupe, batches, "payment_history", warehouse)
    return _get_distinct_payments_table(warehouse).read()


def _get_daily_totals_table(warehouse: Warehouse) -> Table:
    columns = {
        "pay_date": "date",
        "record_type": "string",
        "payments": "bigint",
        **columns_of_type(TOTAL, *ACCOUNT_AMOUNTS),
    }
    return warehouse.current("daily_collections", columns)


def _get_distinct_payments_table(warehouse: Warehouse, batch_id: int = 0) -> Table:
    """Return the deduplicated payments table, partitioned by micro-batch so a retry overwrites its own partition."""
    columns = {
        name: TABLE_SCHEMAS["payment_history"][name] for name in PAYMENT_DEDUP_KEYS
    }
    return warehouse.table("distinct_payments", columns, increment=str(batch_id))
