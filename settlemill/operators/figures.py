"""Compute the counts and amounts used to reconcile a load.

Every record has four *figures*: the ``main`` contribution, its late-payment charges (``extra``), and likewise
``pension`` and ``pension_extra``. They are summed over the loaded rows per file and record type, with the row
count in ``cases``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from settlemill.functions.numbers import (
    AMOUNT_TYPE,
    TOTAL,
    shift_decimal_point,
    total,
    totals,
    whole_number,
)
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.layouts import (
    BRANCHES,
    INCIDENCE,
    LAYOUTS,
    PAPER_PAYMENT,
    PAYMENT_TYPES,
    RECORD_TYPES,
    SETTLEMENT_TYPES,
    SUMMARY,
    TOTAL_TYPES,
    VALIDATION,
    WORKER,
)
from settlemill.operators.feed import Feed
from settlemill.operators.joins import union_all
from settlemill.operators.payments import IS_MATCHABLE, PAY_KEY, get_keyed_records
from settlemill.operators.records import (
    all_digits,
    case_by_record_type,
    decode,
    field_slice,
    slot_array_expr,
)
from settlemill.sources.schemas import Columns, columns_of_type

FIGURES = ("main", "extra", "pension", "pension_extra")
_KEY_COLUMNS = {"file_name": "string", "transfer_date": "date", "record_type": "string"}
FIGURE_KEY = list(_KEY_COLUMNS)
FIGURE_COLUMNS = {**_KEY_COLUMNS, "cases": "bigint", **columns_of_type(TOTAL, *FIGURES)}

# The fields summed into each figure, by record type. Unlisted figures default to 0.
ADDENDS = {
    WORKER: {
        "main": BRANCHES,
        "extra": ("surcharges",),
        "pension": ("retirement", "old_age_employer", "old_age_worker"),
        "pension_extra": ("retirement_surcharges", "old_age_surcharges"),
    },
    SUMMARY: {
        "main": BRANCHES,
        "extra": ("branch_update", "branch_surcharges"),
        "pension": ("retirement", "old_age"),
        "pension_extra": ("pension_update", "pension_surcharges"),
    },
    **dict.fromkeys(
        (VALIDATION, *PAYMENT_TYPES),
        {"main": ("main_amount",), "pension": ("pension_amount",)},
    ),
    **dict.fromkeys(
        TOTAL_TYPES,
        {"main": ("r07_main", "r08_main"), "pension": ("r07_pension", "r08_pension")},
    ),
}

# Incidences and paper payments are excluded from record counts because senders count them differently.
COUNTED_TYPES = tuple(
    tp_mov for tp_mov in RECORD_TYPES if tp_mov not in (INCIDENCE, PAPER_PAYMENT)
)
COUNTED_CASES = f"if({is_in('record_type', COUNTED_TYPES)}, cases, 0)"


def record_figure_exprs(record_types: Sequence[str]) -> dict[str, str]:
    """Return SQL expressions for the four figures of raw records, for use in ``decode``."""

    def cents_expr(record_type: str, figure: str) -> str:
        slices = [
            field_slice(LAYOUTS[record_type][name])
            for name in _get_addends(record_type, figure)
        ]
        return (
            " + ".join(
                whole_number(digits, "0", checked=all_digits(record_type))
                for digits in slices
            )
            or "0"
        )

    return {
        figure: shift_decimal_point(
            case_by_record_type(
                {tp_mov: cents_expr(tp_mov, figure) for tp_mov in record_types}
            ),
            2,
        )
        for figure in FIGURES
    }


def get_figure_input_columns(record_type: str) -> Columns:
    """Return the columns that ``sum_figures`` reads from a record type's target table."""
    addends = (name for figure in FIGURES for name in _get_addends(record_type, figure))
    return {**_KEY_COLUMNS, **columns_of_type(AMOUNT_TYPE, *addends)}


def figure_expr(record_type: str, figure: str) -> str:
    """Return SQL that computes a figure from a row of the record type's target table."""
    return (
        f"cast({' + '.join(_get_addends(record_type, figure)) or 0} AS {AMOUNT_TYPE})"
    )


def sum_figures(tables_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate ``cases`` and figures per file and record type from the given target tables."""

    def select_figures(record_type: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *FIGURE_KEY,
            *(f"{figure_expr(record_type, figure)} AS {figure}" for figure in FIGURES),
        )

    all_rows = union_all(
        select_figures(record_type, df) for record_type, df in tables_by_type.items()
    )
    return all_rows.groupBy(FIGURE_KEY).agg(
        *to_aliased_columns(cases="count(*)", **totals(*FIGURES))
    )


def loaded_figures(feed: Feed, record_types: Sequence[str] = RECORD_TYPES) -> DataFrame:
    """Compute the ``cases`` and figures that loading ``feed`` would produce, per file and record type."""
    if not set(record_types) & set(SETTLEMENT_TYPES):
        records = decode(
            feed.records(record_types),
            {"record_type": "tp_mov", **record_figure_exprs(record_types)},
        )
        return records.groupBy(FIGURE_KEY).agg(
            *to_aliased_columns(cases="count(*)", **totals(*FIGURES))
        )
    return (
        sum_settlement_figures(feed, record_types)
        .filter("cases * times > 0")
        .groupBy(FIGURE_KEY)
        .agg(
            *to_aliased_columns(
                cases="sum(cases * times)",
                **{figure: total(f"{figure} * times") for figure in FIGURES},
            )
        )
    )


def sum_settlement_figures(feed: Feed, record_types: Sequence[str]) -> DataFrame:
    """Aggregate ``cases`` and figures per settlement, block and record type, with a load multiplier, ``times``.

    A settlement record is loaded once per payment. Instead of joining records to payments, this pre-aggregates
    each settlement's records within their block, which needs no extra shuffle, and then counts its payments.
    Even the largest settlement is thus reduced to a few rows per block before the window function runs.
    """
    required_types = sorted({*record_types, *PAYMENT_TYPES})
    row_count = case_by_record_type(
        {
            tp_mov: _complete_slot_count_expr() if tp_mov == INCIDENCE else "1"
            for tp_mov in required_types
        }
    )
    block_totals = (
        get_keyed_records(
            feed,
            required_types,
            {"cases": row_count, **record_figure_exprs(required_types)},
        )
        .withColumnRenamed("tp_mov", "record_type")
        .groupBy(*PAY_KEY, "block", "transfer_date", "record_type")
        .agg(*to_aliased_columns(cases="sum(cases)", **totals(*FIGURES)))
    )
    block_payment_count = (
        f"if({is_in('record_type', PAYMENT_TYPES)} AND {IS_MATCHABLE}, cases, 0)"
    )
    payment_count = (
        f"sum({block_payment_count}) OVER (PARTITION BY {', '.join(PAY_KEY)})"
    )
    multiplier = f"if({is_in('record_type', SETTLEMENT_TYPES)}, {payment_count}, 1)"
    return with_columns(block_totals, times=multiplier).filter(
        is_in("record_type", record_types)
    )


def _get_addends(record_type: str, figure: str) -> Sequence[str]:
    return ADDENDS.get(record_type, {}).get(figure, ())


def _complete_slot_count_expr() -> str:
    """Return SQL that counts the slots of an incidence record that have both a worker and a movement type."""
    slots = slot_array_expr("nss", "movement_type")
    return f"size(filter({slots}, slot -> slot.nss IS NOT NULL AND slot.movement_type IS NOT NULL))"
