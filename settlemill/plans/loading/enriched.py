"""Intermediate representations of the feed, between raw lines and target tables."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.numbers import TOTAL
from settlemill.functions.sql import to_aliased_columns
from settlemill.layouts import (
    EMPLOYER_HEADER,
    INCIDENCE,
    OUTCOME_LAYOUT,
    SLOT_LAYOUT,
    WORKER,
)
from settlemill.operators.carry import (
    SETTLEMENT_KEY,
    compute_block_start_state,
    forward_fill,
)
from settlemill.operators.feed import Feed
from settlemill.operators.figures import record_figure_exprs
from settlemill.operators.joins import attach
from settlemill.operators.payments import (
    PAY_KEY,
    get_keyed_records,
    get_matchable_payments,
)
from settlemill.operators.records import decode, field_exprs, explode_slots
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.schemas import TABLE_SCHEMAS
from settlemill.sources.tables import read_feed

_HEADER_COLUMNS = (
    "file_name",
    "id",
    "employer",
    "period",
    "folio",
    "bank",
    "transfer_date",
)
_CONTENT_EXPRS = (
    f"cast(coalesce(main, 0) AS {TOTAL}) AS main_total",
    "coalesce(workers, array()) AS workers",
    "coalesce(payments, array()) AS payments",
)


def feed_carry_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the accepted files with its row number and forward-filled header values."""
    lines = read_feed(spark, data_dir).lines
    return forward_fill(lines, compute_block_start_state(lines)).selectExpr(
        *TABLE_SCHEMAS["feed_lines"],
        "row_no",
        "carried_folio AS folio",
        "bank",
        "transfer_date",
        "day_seq",
        "group_no",
    )


def incidence_slots_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incidence slots of each settlement, paid or unpaid, with occurrence counts in ``copies``."""
    records = (
        read_feed(spark, data_dir)
        .carried([INCIDENCE])
        .withColumnRenamed("carried_folio", "folio")
    )
    slots = explode_slots(
        decode(records, field_exprs([INCIDENCE], "employer", *OUTCOME_LAYOUT))
    )
    key_cols = [
        "file_name",
        "bank",
        "group_no",
        "folio",
        "employer",
        *SLOT_LAYOUT,
        *OUTCOME_LAYOUT,
    ]
    return slots.groupBy(key_cols).agg(*to_aliased_columns(copies="count(*)"))


def settlement_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each settlement as one JSON line with all its workers and payments, and return the export.

    Each document is a single row that must fit in task memory, which limits it to about ten million workers. For
    larger settlements, ``settlement_document_parts`` exports the same content in rows of bounded size.
    """
    feed = read_feed(spark, data_dir).shared()
    workers = (
        _aggregate_workers_by_block(feed)
        .groupBy(SETTLEMENT_KEY)
        .agg(
            *to_aliased_columns(main="sum(main)", workers=_merge_arrays_expr("workers"))
        )
    )
    payments = (
        _aggregate_payments_by_block(feed)
        .groupBy(PAY_KEY)
        .agg(*to_aliased_columns(payments=_merge_arrays_expr("payments")))
    )
    documents = (
        _get_employer_headers(feed)
        .join(payments, PAY_KEY, "left")
        .join(workers, SETTLEMENT_KEY, "left")
    )
    return _export_documents(
        documents.selectExpr(*_HEADER_COLUMNS, *_CONTENT_EXPRS),
        Warehouse(spark, output),
        "settlement_documents",
    )


def settlement_document_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export settlements as JSON lines of bounded size: one ``part`` for each block of lines that they span.

    Every part repeats the settlement's header. Concatenating the arrays in ascending ``part`` order reconstructs
    the full document.
    """
    feed = read_feed(spark, data_dir).shared()
    headers = feed.scratch.keep(_get_employer_headers(feed).drop("resto"))
    payments = _aggregate_payments_by_block(feed).join(
        headers.select(*PAY_KEY, "lot_no"), PAY_KEY
    )
    part_key = [*SETTLEMENT_KEY, "block"]
    parts = (
        _aggregate_workers_by_block(feed)
        .join(payments.select(*part_key, "payments"), part_key, "full")
        .join(headers.select(part_key), part_key, "full")
    )
    documents = attach(parts, headers.drop("block"), SETTLEMENT_KEY).selectExpr(
        *_HEADER_COLUMNS, "block AS part", *_CONTENT_EXPRS
    )
    return _export_documents(
        documents, Warehouse(spark, output), "settlement_document_parts"
    )


def _get_employer_headers(feed: Feed) -> DataFrame:
    return get_keyed_records(
        feed,
        [EMPLOYER_HEADER],
        field_exprs([EMPLOYER_HEADER], "employer", "period", "folio"),
    )


def _aggregate_workers_by_block(feed: Feed) -> DataFrame:
    """Aggregate workers per settlement and block, reusing the existing block partitioning."""
    columns = {
        **field_exprs([WORKER], "nss", "salary"),
        "main": record_figure_exprs([WORKER])["main"],
    }
    return (
        feed.carried([WORKER], columns)
        .groupBy(*SETTLEMENT_KEY, "block")
        .agg(
            *to_aliased_columns(
                main="sum(main)",
                workers="sort_array(collect_list(struct(id, nss, salary, main)))",
            )
        )
    )


def _aggregate_payments_by_block(feed: Feed) -> DataFrame:
    payment_expr = (
        "struct(payment_id AS id, payment_type AS record_type, pay_date, main_amount)"
    )
    return (
        get_matchable_payments(feed, "pay_date", "main_amount")
        .withColumnRenamed("payment_block", "block")
        .groupBy(*PAY_KEY, "block")
        .agg(*to_aliased_columns(payments=f"sort_array(collect_list({payment_expr}))"))
    )


def _merge_arrays_expr(array_col: str) -> str:
    return f"flatten(sort_array(collect_list({array_col})))"


def _export_documents(
    documents: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    export_dir = warehouse.export_folder(name)
    documents.write.json(export_dir, "overwrite", ignoreNullFields=False)
    return warehouse.spark.read.json(export_dir, documents.schema, mode="FAILFAST")
