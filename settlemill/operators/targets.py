"""Define the eleven target tables and build their rows from a feed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from settlemill import layouts
from settlemill.functions.numbers import AMOUNT_TYPE
from settlemill.operators.feed import Feed
from settlemill.operators.numbering import add_row_numbers
from settlemill.operators.payments import join_payments
from settlemill.operators.records import decode, field_exprs, explode_slots

# The target tables are shared with other sources. The origin code identifies this feed, and the columns for
# fines are populated only by those other sources.
FEED_ORIGIN = "1"
FINES = ("fine_main", "fine_main_update", "fine_pension", "fine_pension_update")

_LINE_KEY = ("file_name", "id")
_DELIVERY_COLUMNS = ("tp_mov AS record_type", "transfer_date", "day_seq")
_ORIGIN = f"'{FEED_ORIGIN}' AS origin"


@dataclass(frozen=True)
class Target:
    """A target table definition: its record types, row builder, staging flag and optional rejected-row builder."""

    table: str
    record_types: tuple[str, ...]
    build: Callable[[Feed, tuple[str, ...]], DataFrame]
    staged: bool = True
    refused: Callable[[Feed], DataFrame] | None = None

    @property
    def is_large(self) -> bool:
        """Whether the table has rows for every settlement, rather than a few per file."""
        return self.record_types[0] in (
            *layouts.SETTLEMENT_TYPES,
            *layouts.PAYMENT_TYPES,
        )

    @property
    def keeps_bundles(self) -> bool:
        """Whether the table's rows preserve the partitioning of the payment join."""
        return self.build is _build_settlement_rows

    def rows(self, feed: Feed) -> DataFrame:
        """Build this table's rows from ``feed``."""
        return self.build(feed, self.record_types)


def incomplete_slots(feed: Feed) -> DataFrame:
    """Return the slots that the incidence table rejects because they have a worker but no movement type."""
    return (
        explode_slots(feed.records([layouts.INCIDENCE]))
        .filter("movement_type IS NULL")
        .selectExpr(
            *_LINE_KEY, "slot_no", *_DELIVERY_COLUMNS, *layouts.SLOT_LAYOUT, "resto"
        )
    )


def _build_envelope_rows(feed: Feed, record_types: tuple[str, ...]) -> DataFrame:
    """Build one row per header or totals record. These are sparse, so they are rebalanced to avoid small files."""
    column_exprs = field_exprs(record_types)
    return decode(
        feed.records(record_types).hint("rebalance"), column_exprs
    ).selectExpr(*_LINE_KEY, *_DELIVERY_COLUMNS, *column_exprs)


def _build_payment_rows(feed: Feed, record_types: tuple[str, ...]) -> DataFrame:
    """Build one row per payment record, including unmatched payments."""
    column_exprs = field_exprs(record_types)
    return decode(feed.carried(record_types), column_exprs).selectExpr(
        *_LINE_KEY, *_DELIVERY_COLUMNS, "bank", *column_exprs
    )


def _build_settlement_rows(feed: Feed, record_types: tuple[str, ...]) -> DataFrame:
    """Build one row per record and payment. Decoding follows the join because raw records are cheaper to shuffle."""
    column_exprs = field_exprs(record_types)
    folio = [] if "folio" in column_exprs else ["carried_folio AS folio"]
    fines = [
        f"cast(0 AS {AMOUNT_TYPE}) AS {fine}"
        for fine in FINES
        if layouts.SUMMARY in record_types
    ]
    return decode(join_payments(feed, record_types), column_exprs).selectExpr(
        *_LINE_KEY,
        "payment_id",
        *_DELIVERY_COLUMNS,
        "bank",
        *folio,
        *column_exprs,
        "pay_date",
        *fines,
        _ORIGIN,
    )


def _build_incidence_rows(feed: Feed, record_types: tuple[str, ...]) -> DataFrame:
    """Build one row per complete slot and payment, numbered sequentially within each file."""
    column_exprs = field_exprs(record_types)
    records = decode(join_payments(feed, record_types), column_exprs)
    slots = explode_slots(records).filter("movement_type IS NOT NULL").drop("resto")
    return add_row_numbers(
        slots,
        ["id", "slot_no", "payment_id"],
        "sequence_no",
        ["file_name"],
        feed.scratch,
    ).selectExpr(
        *_LINE_KEY,
        "slot_no",
        "payment_id",
        "sequence_no",
        *_DELIVERY_COLUMNS,
        "bank",
        "carried_folio AS folio",
        *layouts.SLOT_LAYOUT,
        *column_exprs,
        "pay_date",
        _ORIGIN,
    )


LOT_HEADERS = Target(
    "lot_headers", (layouts.LOT_HEADER,), _build_envelope_rows, staged=False
)
BANK_HEADERS = Target(
    "bank_headers", (layouts.BANK_HEADER,), _build_envelope_rows, staged=False
)
EMPLOYER_HEADERS = Target(
    "employer_headers", (layouts.EMPLOYER_HEADER,), _build_settlement_rows
)
WORKER_DETAILS = Target("worker_details", (layouts.WORKER,), _build_settlement_rows)
INCIDENCES = Target(
    "incidences", (layouts.INCIDENCE,), _build_incidence_rows, refused=incomplete_slots
)
EMPLOYER_SUMMARIES = Target(
    "employer_summaries", (layouts.SUMMARY,), _build_settlement_rows
)
VALIDATIONS = Target("validations", (layouts.VALIDATION,), _build_settlement_rows)
PAYMENTS = Target("payments", layouts.PAYMENT_TYPES, _build_payment_rows)
PAY_DATE_TOTALS = Target(
    "pay_date_totals", (layouts.PAY_DATE_TOTAL,), _build_envelope_rows
)
BANK_TOTALS = Target("bank_totals", (layouts.BANK_TOTAL,), _build_envelope_rows)
LOT_TOTALS = Target("lot_totals", (layouts.LOT_TOTAL,), _build_envelope_rows)

TARGETS = (
    LOT_HEADERS,
    BANK_HEADERS,
    EMPLOYER_HEADERS,
    WORKER_DETAILS,
    INCIDENCES,
    EMPLOYER_SUMMARIES,
    VALIDATIONS,
    PAYMENTS,
    PAY_DATE_TOTALS,
    BANK_TOTALS,
    LOT_TOTALS,
)
