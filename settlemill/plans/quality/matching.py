"""Data quality checks for settlement records that are inconsistent with their payments or with each other."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import (
    ABSENCE,
    EMPLOYER_HEADER,
    INCIDENCE,
    PAYMENT_TYPES,
    SETTLEMENT_TYPES,
    SICK_LEAVE,
    WORKER,
)
from settlemill.operators.carry import SETTLEMENT_KEY
from settlemill.operators.figures import record_figure_exprs
from settlemill.operators.joins import attach
from settlemill.operators.payments import (
    IS_MATCHABLE,
    PAY_KEY,
    BLOCK_PAY_KEY,
    get_keyed_records,
    get_payments_by_block,
)
from settlemill.operators.records import (
    case_by_record_type,
    decode,
    field_exprs,
    null_unless_record_type,
    slot_array_expr,
)
from settlemill.settings import BLOCK_COPARTITION_SETTINGS, overridden
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed
from settlemill.storage import materialize


def unpaid_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the settlement records the load drops for having no matching payment, and quarantine the full records.

    ``reason`` names the first match condition that fails: ``no_bank``, ``no_payment``, ``employer`` or ``folio``.
    """
    feed = read_feed(spark, data_dir).shared()
    payments, block_payments = get_payments_by_block(feed, SETTLEMENT_TYPES)
    unpaid = get_keyed_records(feed, SETTLEMENT_TYPES).join(
        block_payments, BLOCK_PAY_KEY, "left_anti"
    )
    group_key = ["file_name", "bank", "group_no"]
    for flag, join_key in {
        "group_paid": group_key,
        "employer_paid": [*group_key, "payer"],
    }.items():
        unpaid = attach(
            unpaid,
            with_columns(
                payments.select(join_key).dropna().distinct(), **{flag: "true"}
            ),
            join_key,
            "left",
        )
    reason_expr = """CASE
        WHEN bank IS NULL THEN 'no_bank'
        WHEN group_paid IS NULL THEN 'no_payment'
        WHEN employer_paid IS NULL THEN 'employer'
        ELSE 'folio' END"""
    column_exprs = {
        "record_type": "tp_mov",
        **field_exprs(SETTLEMENT_TYPES, "employer"),
        **record_figure_exprs(SETTLEMENT_TYPES),
    }
    quarantine_records = decode(unpaid, {**column_exprs, "reason": reason_expr}).select(
        "file_name",
        "id",
        "record_type",
        "bank",
        "group_no",
        "employer",
        "reason",
        "main",
        "pension",
        "resto",
    )
    with overridden(spark, BLOCK_COPARTITION_SETTINGS):
        return (
            Warehouse(spark, output)
            .record("unpaid_quarantine", feed.files, quarantine_records)
            .drop("resto")
        )


def payment_match_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that match no settlement (``orphan``), or share one and so fan out its rows (``shared``)."""
    payment_exprs = {
        "payment_id": "id",
        "record_type": "tp_mov",
        **field_exprs(PAYMENT_TYPES, "employer", "folio", "main_amount"),
    }
    record_types = [EMPLOYER_HEADER, WORKER, *PAYMENT_TYPES]
    block_counts = materialize(
        get_keyed_records(
            read_feed(spark, data_dir),
            record_types,
            null_unless_record_type(PAYMENT_TYPES, payment_exprs),
        )
        .groupBy(*PAY_KEY, "block", *payment_exprs)
        .agg(
            *to_aliased_columns(
                headers=f"count_if(tp_mov = '{EMPLOYER_HEADER}')",
                workers=f"count_if(tp_mov = '{WORKER}')",
            )
        )
    )
    match_counts = (
        block_counts.filter(IS_MATCHABLE)
        .groupBy(PAY_KEY)
        .agg(
            *to_aliased_columns(
                sharing="if(sum(headers) > 0, count(payment_id), 0)",
                paid_workers="sum(workers)",
            )
        )
    )
    return (
        attach(
            block_counts.filter("payment_id IS NOT NULL"), match_counts, PAY_KEY, "left"
        )
        .selectExpr(
            "file_name",
            "payment_id AS id",
            "record_type",
            "bank",
            "group_no",
            "employer",
            "folio",
            "main_amount",
            "if(sharing > 0, 'shared', 'orphan') AS issue",
            "coalesce(sharing, 0) AS payments",
            "coalesce(paid_workers, 0) AS worker_records",
        )
        .filter("payments != 1")
    )


def incidence_vs_worker_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workers whose stated sick or absent days differ from their incidence slots, or who have only slots."""
    worker_exprs = field_exprs([WORKER], "nss", "sick_days", "absent_days")
    slot_days_expr = _days_struct_expr(
        "slot.nss",
        f"if(slot.movement_type = '{SICK_LEAVE}', slot.days, 0)",
        f"if(slot.movement_type = '{ABSENCE}', slot.days, 0)",
    )
    days_array_expr = case_by_record_type(
        {
            WORKER: f"array({_days_struct_expr(*worker_exprs.values())})",
            INCIDENCE: f"transform({slot_array_expr('nss', 'movement_type', 'days')}, slot -> {slot_days_expr})",
        }
    )
    record_type_by_source = {"stated": WORKER, "slot": INCIDENCE}
    sum_exprs = {
        f"{source}_{day_type}": f"sum(if(tp_mov = '{record_type}', {day_type}, 0))"
        for day_type in ("sick", "absent")
        for source, record_type in record_type_by_source.items()
    }
    return (
        read_feed(spark, data_dir)
        .carried([WORKER, INCIDENCE], {"statements": days_array_expr})
        .selectExpr(*SETTLEMENT_KEY, "tp_mov", "inline_outer(statements)")
        .filter("nss IS NOT NULL")
        .groupBy(*SETTLEMENT_KEY, "nss")
        .agg(
            *to_aliased_columns(
                worker_records=f"count_if(tp_mov = '{WORKER}')",
                slots=f"count_if(tp_mov = '{INCIDENCE}')",
                **sum_exprs,
            )
        )
        .filter(
            "stated_sick != slot_sick OR stated_absent != slot_absent OR worker_records = 0"
        )
    )


def _days_struct_expr(nss: str, sick_days: str, absent_days: str) -> str:
    return f"struct({nss} AS nss, coalesce({sick_days}, 0) AS sick, coalesce({absent_days}, 0) AS absent)"
