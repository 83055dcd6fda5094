"""Internal consistency checks for a feed: details vs. summaries, deposits vs. payments, totals vs. their components.

Each check selects only the columns it compares before the shuffle, and pre-aggregates one side before the join,
so the cost of a settlement stays proportional to its line count, however large it is.
"""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.numbers import TOTAL, sum_amounts, total, totals
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.layouts import (
    ACCOUNT_AMOUNTS,
    BANK_HEADER,
    BANK_TOTAL,
    ELECTRONIC_PAYMENT,
    EMPLOYER_HEADER,
    LAYOUTS,
    LOT_TOTAL,
    PAPER_PAYMENT,
    PAY_DATE_TOTAL,
    PAYMENT_TYPES,
    RECORD_TYPES,
    CONTROL_TOTAL_COLUMNS,
    SUMMARY,
    TOTAL_TYPES,
    VALIDATION,
    WORKER,
)
from settlemill.operators.carry import SETTLEMENT_KEY
from settlemill.operators.figures import FIGURES, record_figure_exprs
from settlemill.operators.joins import attach
from settlemill.operators.payments import with_payment_totals
from settlemill.operators.records import (
    case_by_record_type,
    field_value,
    field_exprs,
    null_unless_record_type,
)
from settlemill.sources.tables import read_feed
from settlemill.storage import materialize

# Maps each count field of a lot total to the record types it counts.
LOT_COUNTS = {
    "record_count": RECORD_TYPES,
    "settlement_count": (EMPLOYER_HEADER,),
    "electronic_count": (ELECTRONIC_PAYMENT,),
    "paper_count": (PAPER_PAYMENT,),
    "bank_count": (BANK_HEADER,),
    "bank_total_count": (BANK_TOTAL,),
}


def worker_vs_summary_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in each figure between employer summaries and their settlements' summed worker records."""
    record_types = [WORKER, SUMMARY]
    summary_exprs = {"summary_id": "id", **field_exprs([SUMMARY], "employer", "period")}
    block_totals = materialize(
        read_feed(spark, data_dir)
        .carried(
            record_types,
            {
                **null_unless_record_type([SUMMARY], summary_exprs),
                **record_figure_exprs(record_types),
            },
        )
        .groupBy(*SETTLEMENT_KEY, "block", *summary_exprs)
        .agg(*to_aliased_columns(records="count(*)", **totals(*FIGURES)))
    )
    worker_totals = (
        block_totals.filter("summary_id IS NULL")
        .groupBy(SETTLEMENT_KEY)
        .agg(
            *to_aliased_columns(
                workers="sum(records)",
                **{f"workers_{figure}": total(figure) for figure in FIGURES},
            )
        )
    )
    diff_exprs = {
        f"{name}_diff": f"cast({name} - coalesce(workers_{name}, 0) AS {TOTAL})"
        for name in FIGURES
    }
    return attach(
        block_totals.filter("summary_id IS NOT NULL"),
        worker_totals,
        SETTLEMENT_KEY,
        "left",
    ).select(
        "file_name",
        *to_aliased_columns(id="summary_id"),
        "employer",
        "period",
        *to_aliased_columns(workers="coalesce(workers, 0)", **diff_exprs),
        *to_aliased_columns(
            balanced=" AND ".join(
                f"{diff_expr} = 0" for diff_expr in diff_exprs.values()
            )
        ),
    )


def deposit_vs_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the deposit stated in each validation record with the sum of its payments."""
    records = with_payment_totals(
        read_feed(spark, data_dir),
        VALIDATION,
        field_exprs(
            [VALIDATION, *PAYMENT_TYPES],
            "employer",
            "period",
            "folio",
            *ACCOUNT_AMOUNTS,
        ),
        {
            "payments": "count(*)",
            **{f"paid_{amount}": total(amount) for amount in ACCOUNT_AMOUNTS},
        },
    )
    records = with_columns(
        records,
        payments="coalesce(payments, 0)",
        owed=f"cast({sum_amounts(*ACCOUNT_AMOUNTS)} AS {TOTAL})",
        paid=f"cast({sum_amounts(*(f'paid_{amount}' for amount in ACCOUNT_AMOUNTS))} AS {TOTAL})",
    )
    status_expr = f"""CASE
        WHEN payments = 0 THEN 'unpaid'
        WHEN paid < owed THEN 'short'
        WHEN paid > owed THEN 'over'
        WHEN {" OR ".join(f"{amount} != paid_{amount}" for amount in ACCOUNT_AMOUNTS)} THEN 'misallocated'
        ELSE 'balanced' END"""
    return records.selectExpr(
        "file_name",
        "id",
        "employer",
        "period",
        "folio",
        "payments",
        "owed",
        "paid",
        f"{status_expr} AS status",
    )


def pay_date_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banks and pay dates whose stated totals differ from the actual payments in the lot."""
    record_types = [*PAYMENT_TYPES, PAY_DATE_TOTAL]
    metrics = ("count", "main", "pension")

    def stated_totals_expr(payment_type: str) -> str:
        value_exprs = (
            field_value(LAYOUTS[PAY_DATE_TOTAL][f"r{payment_type}_{metric}"])
            for metric in metrics
        )
        return _totals_struct_expr(f"'{payment_type}'", *value_exprs)

    payment_expr = _totals_struct_expr(
        "tp_mov",
        "1L",
        *field_exprs(PAYMENT_TYPES, "main_amount", "pension_amount").values(),
    )
    totals_array_expr = case_by_record_type(
        {
            **dict.fromkeys(PAYMENT_TYPES, f"array({payment_expr})"),
            PAY_DATE_TOTAL: f"array({', '.join(map(stated_totals_expr, PAYMENT_TYPES))})",
        }
    )
    condition_by_source = {
        "stated": f"tp_mov = '{PAY_DATE_TOTAL}'",
        "found": f"tp_mov != '{PAY_DATE_TOTAL}'",
    }
    sum_exprs = {
        f"{source}_count": f"coalesce(sum(if({condition}, count, 0)), 0)"
        for source, condition in condition_by_source.items()
    } | {
        f"{source}_{amount}": total(f"if({condition}, {amount}, 0)")
        for amount in metrics[1:]
        for source, condition in condition_by_source.items()
    }
    return (
        read_feed(spark, data_dir)
        .carried(
            record_types,
            {**field_exprs(record_types, "pay_date"), "claims": totals_array_expr},
        )
        .selectExpr("*", "inline(claims)")
        .groupBy("file_name", "lot_no", "bank", "pay_date", "payment_type")
        .agg(*to_aliased_columns(**sum_exprs))
        .filter(" OR ".join(f"stated_{metric} != found_{metric}" for metric in metrics))
    )


def trailer_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailer fields that differ from their children's sum: bank vs. pay-date totals, lot vs. bank totals."""
    trailers = materialize(
        read_feed(spark, data_dir)
        .carried(TOTAL_TYPES, field_exprs(TOTAL_TYPES, *CONTROL_TOTAL_COLUMNS))
        .select("file_name", "id", "tp_mov", "lot_no", "bank", *CONTROL_TOTAL_COLUMNS)
    )
    join_key = ["file_name", "lot_no", "record_type", "bank"]
    children = with_columns(
        trailers.filter(f"tp_mov != '{LOT_TOTAL}'"),
        record_type=f"if(tp_mov = '{PAY_DATE_TOTAL}', '{BANK_TOTAL}', '{LOT_TOTAL}')",
        bank=f"if(tp_mov = '{PAY_DATE_TOTAL}', bank, NULL)",
    )
    parents = with_columns(
        trailers.filter(f"tp_mov != '{PAY_DATE_TOTAL}'"),
        record_type="tp_mov",
        bank=f"if(tp_mov = '{BANK_TOTAL}', bank, NULL)",
    )
    child_totals = children.groupBy(join_key).agg(
        *to_aliased_columns(
            **{f"sum_{name}": total(name) for name in CONTROL_TOTAL_COLUMNS}
        )
    )
    stack_args = ", ".join(
        f"'{name}', cast(coalesce({name}, 0) AS {TOTAL}), coalesce(sum_{name}, 0)"
        for name in CONTROL_TOTAL_COLUMNS
    )
    return (
        attach(parents, child_totals, join_key, "left")
        .selectExpr(
            "*",
            f"stack({len(CONTROL_TOTAL_COLUMNS)}, {stack_args}) AS (field, stated, children_sum)",
        )
        .filter("stated != children_sum")
        .select("file_name", "id", "field", "record_type", "stated", "children_sum")
    )


def lot_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts in lot totals that differ from the actual counts, to detect missing or duplicate lines.

    No control file is required. ``stated`` is null if the count cannot be parsed or the lot is truncated before its
    total. If a lot has several totals, the last one is used.
    """
    count_structs = ", ".join(
        f"struct('{name}' AS field, max_by({name}, if(tp_mov = '{LOT_TOTAL}', id, NULL)) AS stated, "
        f"count_if({is_in('tp_mov', record_types)}) AS found)"
        for name, record_types in LOT_COUNTS.items()
    )
    return (
        read_feed(spark, data_dir)
        .carried(
            RECORD_TYPES,
            null_unless_record_type([LOT_TOTAL], field_exprs([LOT_TOTAL], *LOT_COUNTS)),
        )
        .groupBy("file_name", "lot_no")
        .agg(*to_aliased_columns(counts=f"array({count_structs})"))
        .selectExpr("file_name", "lot_no", "inline(counts)")
        .filter("NOT (stated <=> found)")
    )


def _totals_struct_expr(
    payment_type: str, count: str, main_amount: str, pension_amount: str
) -> str:
    return f"struct({payment_type} AS payment_type, {count} AS count, {main_amount} AS main, {pension_amount} AS pension)"
