"""Match settlement records (02 to 06) to their payments (07, 08).

A payment matches a record in the same file on bank, settlement number, folio and employer. Folios are compared
numerically, with malformed values treated as 0. Employers are compared after cleaning, except that worker, summary
and validation records use the raw field, so a padded registration on those never matches. A null bank or employer
never matches either.

Records are numerous, wide and can be heavily skewed towards one settlement, so they are not shuffled by payment
key. Instead, each payment is replicated to the blocks that already contain its settlement's records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from settlemill.functions.numbers import whole_number
from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.functions.text import cleaned
from settlemill.layouts import (
    EMPLOYER_HEADER,
    INCIDENCE,
    LAYOUTS,
    LOT_HEADER,
    PAYMENT_TYPES,
    SUMMARY,
    VALIDATION,
    WORKER,
)
from settlemill.operators.feed import Feed
from settlemill.operators.joins import attach
from settlemill.operators.records import (
    case_by_record_type,
    field_exprs,
    null_unless_record_type,
    slice_of,
    explode_slots,
)

PAY_KEY = ["file_name", "bank", "group_no", "payer", "folio_no"]
BLOCK_PAY_KEY = [*PAY_KEY, "block"]
IS_MATCHABLE = "(bank IS NOT NULL AND payer IS NOT NULL)"

TYPES_WITHOUT_FOLIO = (WORKER, INCIDENCE)
TYPES_WITH_RAW_EMPLOYER = (WORKER, SUMMARY, VALIDATION)


def get_keyed_records(
    feed: Feed,
    record_types: Sequence[str],
    column_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the forward-filled records from ``Feed.carried`` with the ``PAY_KEY`` join columns."""
    key_exprs = {
        "payer": case_by_record_type(
            {record_type: _payer_expr(record_type) for record_type in record_types}
        ),
        "_own_folio": case_by_record_type(
            {
                record_type: _raw_field_expr(record_type, "folio")
                for record_type in record_types
            }
        ),
    }
    records = feed.carried(record_types, {**(column_exprs or {}), **key_exprs})
    folio = f"if({is_in('tp_mov', TYPES_WITHOUT_FOLIO)}, carried_folio, _own_folio)"
    return with_columns(records, folio_no=whole_number(folio, "0")).drop("_own_folio")


def get_matchable_payments(feed: Feed, *field_names: str) -> DataFrame:
    """Return the ``PAY_KEY``, ID, block, type and requested fields of payments with a non-null bank and payer."""
    return (
        get_keyed_records(
            feed,
            PAYMENT_TYPES,
            field_exprs(PAYMENT_TYPES, *field_names) if field_names else None,
        )
        .filter(IS_MATCHABLE)
        .selectExpr(
            *PAY_KEY,
            "id AS payment_id",
            "block AS payment_block",
            "tp_mov AS payment_type",
            *field_names,
        )
    )


def get_payments_by_block(
    feed: Feed, record_types: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``PAY_KEY`` of all payments, and the matchable payments replicated to each candidate ``block``.

    The replicated rows include ``payment_id`` and ``pay_date``. A candidate block is one where a record of the given
    types can have the payment's settlement number and folio. Records without their own folio need not be read:
    they inherit it from a header in their block or from the block's start state.
    """
    required_types = sorted(
        {LOT_HEADER, EMPLOYER_HEADER, *PAYMENT_TYPES, *record_types}
        - set(TYPES_WITHOUT_FOLIO)
    )
    records = get_keyed_records(
        feed.shared(),
        required_types,
        null_unless_record_type(PAYMENT_TYPES, field_exprs(PAYMENT_TYPES, "pay_date")),
    )
    records = feed.reusable(
        records.select(*PAY_KEY, *feed.place, "id", "tp_mov", "pay_date")
    )
    is_payment = is_in("tp_mov", PAYMENT_TYPES)
    settlement_key = ["file_name", "group_no", "folio_no"]
    block_start_keys = feed.openings.selectExpr(
        "file_name", "open_group", whole_number("open_folio", "0"), *feed.place
    )
    settlement_blocks = (
        records.filter(f"NOT {is_payment}")
        .select(*settlement_key, *feed.place)
        .union(block_start_keys)
        .distinct()
    )
    payments = records.filter(f"{is_payment} AND {IS_MATCHABLE}").selectExpr(
        *PAY_KEY, "id AS payment_id", "pay_date"
    )
    return records.filter(is_payment).select(PAY_KEY), payments.join(
        settlement_blocks, settlement_key
    )


def join_payments(feed: Feed, record_types: Sequence[str]) -> DataFrame:
    """Return one row per keyed record and matching payment, with ``payment_id`` and ``pay_date``.

    With ``settings.BLOCK_COPARTITION_SETTINGS``, the output of a bundled feed keeps each bundle in one partition.
    """
    _, block_payments = get_payments_by_block(feed, record_types)
    records = get_keyed_records(feed, record_types)
    if feed.is_bundled:
        return records.repartition("bundle").join(
            block_payments.repartition("bundle"), ["bundle", *BLOCK_PAY_KEY]
        )
    return records.join(block_payments, BLOCK_PAY_KEY)


def get_paid_records(
    feed: Feed, record_types: Sequence[str], column_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the keyed records that have at least one matching payment, without duplicating them."""
    _, block_payments = get_payments_by_block(feed, record_types)
    return get_keyed_records(feed, record_types, column_exprs).join(
        block_payments, BLOCK_PAY_KEY, "left_semi"
    )


def get_paid_movements(feed: Feed, movement_type: str) -> DataFrame:
    """Return the slots of the given movement type from paid incidence records, with their ``employer``."""
    records = get_paid_records(feed, [INCIDENCE], field_exprs([INCIDENCE], "employer"))
    return explode_slots(records, movement_type)


def with_payment_totals(
    feed: Feed,
    record_type: str,
    column_exprs: Mapping[str, str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row per record of a type, with ``agg_exprs`` over its matching payments (null if there are none).

    Records and payments are forward-filled together, and ``column_exprs`` are decoded on both.
    """
    lines = get_keyed_records(feed, [record_type, *PAYMENT_TYPES], column_exprs)
    lines = feed.scratch.keep(lines.select(*PAY_KEY, "id", "tp_mov", *column_exprs))
    payment_totals = (
        lines.filter(f"tp_mov != '{record_type}' AND {IS_MATCHABLE}")
        .groupBy(PAY_KEY)
        .agg(*to_aliased_columns(**agg_exprs))
    )
    return attach(
        lines.filter(f"tp_mov = '{record_type}'"), payment_totals, PAY_KEY, "left"
    )


def _raw_field_expr(record_type: str, field_name: str) -> str:
    field = LAYOUTS[record_type].get(field_name)
    return slice_of("resto", field) if field else "cast(NULL AS string)"


def _payer_expr(record_type: str) -> str:
    employer = _raw_field_expr(record_type, "employer")
    return employer if record_type in TYPES_WITH_RAW_EMPLOYER else cleaned(employer)
