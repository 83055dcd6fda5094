"""Fixed-width record layouts for the settlement feed.

Each feed line has the form ``id^tp_mov^resto``: the line number within the file, the record type, and a
348-character record. A file contains one or more lots::

    00 lot header
      01 bank header
        02 employer header, 03 per worker, 04 incidences, 05 summary, 06 validation, 07 or 08 payment
        ... further settlements ...
        09 totals per pay date
      10 bank totals
    11 lot totals

All record parsers take their field positions from this module, so layout changes are made in one place.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from settlemill.functions import dates, numbers, text

RECORD_LENGTH = 348

LOT_HEADER = "00"
BANK_HEADER = "01"
EMPLOYER_HEADER = "02"
WORKER = "03"
INCIDENCE = "04"
SUMMARY = "05"
VALIDATION = "06"
ELECTRONIC_PAYMENT = "07"
PAPER_PAYMENT = "08"
PAY_DATE_TOTAL = "09"
BANK_TOTAL = "10"
LOT_TOTAL = "11"

HEADER_TYPES = (LOT_HEADER, BANK_HEADER, EMPLOYER_HEADER)
SETTLEMENT_TYPES = (EMPLOYER_HEADER, WORKER, INCIDENCE, SUMMARY, VALIDATION)
PAYMENT_TYPES = (ELECTRONIC_PAYMENT, PAPER_PAYMENT)
TOTAL_TYPES = (PAY_DATE_TOTAL, BANK_TOTAL, LOT_TOTAL)
RECORD_TYPES = (
    LOT_HEADER,
    BANK_HEADER,
    *SETTLEMENT_TYPES,
    *PAYMENT_TYPES,
    *TOTAL_TYPES,
)


@dataclass(frozen=True)
class FieldType:
    """Decoding and validation rules for a fixed-width field.

    Numeric and date types also define ``well_formed``, which checks whether ``decode`` can parse the raw value
    without falling back to a default. Non-ASCII characters always fail this check.
    """

    decode: Callable[..., str]
    well_formed: Callable[[str], str] | None = None

    @property
    def in_digits(self) -> bool:
        """Whether this is a base-10 numeric type, whose ``decode`` accepts ``checked`` like ``whole_number``."""
        return self.well_formed is numbers.is_digits


@dataclass(frozen=True)
class Field:
    """A field in a fixed-width record. ``start`` is a 1-based position in code points."""

    name: str
    start: int
    length: int
    kind: FieldType


def _rate_field_type(decimals: int) -> FieldType:
    return FieldType(
        partial(numbers.implied_decimal, decimals=decimals, result=numbers.RATE_TYPE),
        numbers.is_digits,
    )


CODE = FieldType(text.trimmed)
FREE_TEXT = FieldType(text.cleaned)
OFFICE = FieldType(text.office_code)
LOAN = FieldType(text.loan_number)
LEAVE_FOLIO = FieldType(lambda value: text.clean_or_default(value, "0"))
COUNT = FieldType(numbers.whole_number, numbers.is_digits)
DIRTY_COUNT = FieldType(lambda value: numbers.whole_number(text.cleaned(value)))
MONEY = FieldType(numbers.implied_decimal, numbers.is_digits)
BASE62_MONEY = FieldType(numbers.base62_amount, numbers.is_base62)
DATE = FieldType(dates.compact_date, dates.is_date)
START_DATE = FieldType(dates.start_date, dates.is_date)
MOVEMENT_DATE = FieldType(dates.movement_date)

Layout = dict[str, Field]

# The seven insurance branches that make up the main contribution, and the four destination accounts.
BRANCHES = (
    "fixed_fee",
    "excess_fee",
    "cash_benefit",
    "retiree_medical",
    "work_risk",
    "disability",
    "nursery",
)
ACCOUNTS = ("main", "pension", "housing", "loan")
ACCOUNT_AMOUNTS = tuple(f"{account}_amount" for account in ACCOUNTS)


def _layout(*fields: Field) -> Layout:
    return {field.name: field for field in fields}


def _contiguous_fields(
    start: int, length: int, field_type: FieldType, *names: str
) -> list[Field]:
    """Build contiguous fields of the same length and type."""
    return [
        Field(name, start + index * length, length, field_type)
        for index, name in enumerate(names)
    ]


def _numbered_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{number}" for number in range(1, count + 1)]


def _employer_registration_fields(start: int) -> list[Field]:
    """Build the three employer registration fields beginning at ``start``."""
    return [
        Field("employer_key", start, 8, CODE),
        Field("modality", start + 8, 2, CODE),
        Field("check_digit", start + 10, 1, CODE),
    ]


def _control_total_fields(start: int) -> list[Field]:
    """Build the sender's control total fields: a count and four account totals each for record types 06, 07 and 08."""
    fields = []
    for record_type in (VALIDATION, *PAYMENT_TYPES):
        fields.append(Field(f"r{record_type}_count", start, 10, COUNT))
        fields += _contiguous_fields(
            start + 10,
            14,
            MONEY,
            *(f"r{record_type}_{account}" for account in ACCOUNTS),
        )
        start = fields[-1].start + fields[-1].length
    return fields


CONTROL_TOTAL_COLUMNS = tuple(field.name for field in _control_total_fields(1))

# The positions below are defined by the feed's interchange format.
_OUTCOME_FIELDS = [
    Field("result", 338, 2, CODE),
    *_contiguous_fields(340, 3, CODE, *_numbered_names("diag", 3)),
]
_ROUTING_FIELDS = [
    *_contiguous_fields(1, 2, CODE, "service", "operation", "origin_type"),
    Field("origin_entity", 7, 3, CODE),
    Field("target_type", 10, 2, CODE),
    Field("target_entity", 12, 3, CODE),
    Field("record_date", 15, 8, DATE),
]
_RECORD_SEQ = Field("record_seq", 23, 3, CODE)
_RECEPTION_MODE = Field("reception_mode", 26, 2, CODE)
_EMPLOYER_FIELDS = [Field("employer", 1, 11, CODE), Field("tax_id", 12, 13, CODE)]
_PERIOD = Field("period", 25, 6, CODE)
_FOLIO = Field("folio", 31, 6, CODE)

_PAYMENT_LAYOUT = _layout(
    Field("service", 1, 2, CODE),
    Field("branch_office", 3, 8, CODE),
    Field("employer", 11, 11, CODE),
    *_employer_registration_fields(11),
    Field("info_flag", 22, 1, CODE),
    *_contiguous_fields(23, 6, CODE, "folio", "period"),
    *_contiguous_fields(
        35, 8, DATE, "pay_date", "pension_value_date", "main_value_date"
    ),
    *_contiguous_fields(59, 12, MONEY, *ACCOUNT_AMOUNTS),
    *_OUTCOME_FIELDS,
)

LAYOUTS: dict[str, Layout] = {
    LOT_HEADER: _layout(
        *_ROUTING_FIELDS, _RECORD_SEQ, _RECEPTION_MODE, *_OUTCOME_FIELDS
    ),
    BANK_HEADER: _layout(
        *_ROUTING_FIELDS,
        _RECORD_SEQ,
        _RECEPTION_MODE,
        Field("software_version", 28, 3, CODE),
        *_OUTCOME_FIELDS,
    ),
    EMPLOYER_HEADER: _layout(
        Field("employer", 1, 11, FREE_TEXT),
        Field("tax_id", 12, 13, FREE_TEXT),
        _PERIOD,
        _FOLIO,
        Field("employer_name", 37, 50, FREE_TEXT),
        *_contiguous_fields(87, 40, FREE_TEXT, "street", "town"),
        Field("state", 167, 2, CODE),
        Field("postcode", 169, 5, FREE_TEXT),
        Field("phone", 174, 15, FREE_TEXT),
        Field("risk_premium", 189, 7, _rate_field_type(5)),
        Field("risk_period", 196, 6, CODE),
        Field("activity", 202, 40, FREE_TEXT),
        *_contiguous_fields(242, 2, OFFICE, "delegation", "subdelegation"),
        Field("wage_zone", 246, 1, CODE),
        Field("housing_pct", 247, 2, _rate_field_type(1)),
        *_contiguous_fields(249, 1, CODE, "subsidy_flag", "contribution_type"),
        Field("total_days", 251, 7, COUNT),
        Field("worker_count", 258, 9, COUNT),
        Field("document_type", 267, 2, CODE),
        Field("credit_no", 269, 9, CODE),
        *_employer_registration_fields(1),
        *_OUTCOME_FIELDS,
    ),
    WORKER: _layout(
        *_EMPLOYER_FIELDS,
        _PERIOD,
        Field("nss", 31, 11, CODE),
        Field("worker_tax_id", 42, 13, FREE_TEXT),
        Field("person_id", 55, 18, FREE_TEXT),
        Field("loan_no", 73, 10, LOAN),
        Field("loan_start", 83, 8, START_DATE),
        Field("movement_count", 91, 2, COUNT),
        Field("worker_name", 93, 50, FREE_TEXT),
        Field("salary", 143, 7, MONEY),
        *_contiguous_fields(150, 1, CODE, "worker_type", "short_week"),
        *_contiguous_fields(152, 2, COUNT, "days", "sick_days", "absent_days"),
        *_contiguous_fields(158, 7, MONEY, *BRANCHES, "surcharges"),
        *_contiguous_fields(
            214, 2, COUNT, "bim_days", "bim_sick_days", "bim_absent_days"
        ),
        *_contiguous_fields(220, 7, MONEY, "retirement", "retirement_surcharges"),
        *_contiguous_fields(
            234, 7, MONEY, "old_age_employer", "old_age_worker", "old_age_surcharges"
        ),
        *_contiguous_fields(255, 7, MONEY, "voluntary", "housing", "loan_repayment"),
        *_contiguous_fields(
            276, 3, BASE62_MONEY, "share_excess", "share_cash", "share_medical"
        ),
        *_contiguous_fields(285, 3, BASE62_MONEY, "share_disability", "share_old_age"),
        Field("municipality", 291, 3, CODE),
        Field("housing_target", 294, 2, CODE),
        *_contiguous_fields(296, 7, MONEY, "housing_billed", "loan_billed"),
        Field("match_code", 310, 2, CODE),
        *_employer_registration_fields(1),
        *_OUTCOME_FIELDS,
    ),
    INCIDENCE: _layout(
        Field("employer", 1, 11, FREE_TEXT),
        *_employer_registration_fields(1),
        *_OUTCOME_FIELDS,
    ),
    SUMMARY: _layout(
        *_EMPLOYER_FIELDS,
        _PERIOD,
        _FOLIO,
        *_contiguous_fields(
            37, 10, _rate_field_type(6), "update_rate", "surcharge_rate"
        ),
        *_contiguous_fields(57, 9, MONEY, *BRANCHES),
        Field("branch_subtotal", 120, 11, MONEY),
        *_contiguous_fields(
            131, 9, MONEY, "branch_update", "branch_surcharges", "retirement", "old_age"
        ),
        Field("pension_subtotal", 167, 11, MONEY),
        *_contiguous_fields(178, 9, MONEY, "pension_update", "pension_surcharges"),
        Field("voluntary", 196, 11, MONEY),
        *_contiguous_fields(
            207, 9, MONEY, "housing", "housing_with_loan", "loan_repayment"
        ),
        *_contiguous_fields(
            234, 9, MONEY, "housing_update", "housing_surcharges", "complementary"
        ),
        *_employer_registration_fields(1),
        *_OUTCOME_FIELDS,
    ),
    VALIDATION: _layout(
        *_EMPLOYER_FIELDS,
        _PERIOD,
        _FOLIO,
        Field("rate_sum", 37, 10, _rate_field_type(6)),
        Field("file_size", 47, 10, COUNT),
        Field("due_date", 57, 8, DATE),
        Field("disks", 65, 2, COUNT),
        Field("software_version", 67, 4, CODE),
        *_contiguous_fields(71, 12, MONEY, *ACCOUNT_AMOUNTS),
        Field("checksum", 119, 19, CODE),
        *_contiguous_fields(138, 9, MONEY, *_numbered_names("refund", 11)),
        *_contiguous_fields(237, 3, CODE, *_numbered_names("factor", 11)),
        Field("absence_factor", 270, 3, MONEY),
        *_employer_registration_fields(1),
        *_OUTCOME_FIELDS,
    ),
    ELECTRONIC_PAYMENT: _PAYMENT_LAYOUT,
    PAPER_PAYMENT: _PAYMENT_LAYOUT,
    PAY_DATE_TOTAL: _layout(
        *_ROUTING_FIELDS,
        *_contiguous_fields(
            23, 8, DATE, "pay_date", "pension_value_date", "main_value_date"
        ),
        *_control_total_fields(47),
        *_OUTCOME_FIELDS,
    ),
    BANK_TOTAL: _layout(
        *_ROUTING_FIELDS,
        _RECORD_SEQ,
        *_control_total_fields(26),
        Field("pay_date_count", 224, 7, COUNT),
        *_OUTCOME_FIELDS,
    ),
    LOT_TOTAL: _layout(
        *_ROUTING_FIELDS,
        _RECORD_SEQ,
        *_control_total_fields(26),
        *_contiguous_fields(
            224,
            7,
            COUNT,
            "record_count",
            "settlement_count",
            "electronic_count",
            "paper_count",
        ),
        *_contiguous_fields(252, 7, COUNT, "bank_count", "bank_total_count"),
        *_OUTCOME_FIELDS,
    ),
}

# Trailing fields common to all records: the sender's result code, followed by three diagnostic codes.
OUTCOME_LAYOUT = _layout(*_OUTCOME_FIELDS)

# An incidence record contains seven contiguous slots. SLOT_LAYOUT positions are relative to the start of a slot.
SLOT_COUNT = 7
FIRST_SLOT_START = 12
SLOT_LENGTH = 38
SLOT_LAYOUT = _layout(
    Field("nss", 1, 11, FREE_TEXT),
    Field("movement_type", 12, 2, FREE_TEXT),
    Field("movement_date", 14, 8, MOVEMENT_DATE),
    Field("leave_folio", 22, 8, LEAVE_FOLIO),
    Field("days", 30, 2, DIRTY_COUNT),
    Field("salary", 32, 7, MONEY),
)

# Movement type codes used in slots.
TERMINATION = "02"
ABSENCE = "11"
SICK_LEAVE = "12"

# The result code of an accepted record, and the diagnostic code that means "none".
RESULT_ACCEPTED = "01"
NO_DIAGNOSTIC = "000"
