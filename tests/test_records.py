"""Tests for fixed-width record layouts and decoding."""

import random
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest

from settlemill import layouts
from settlemill.operators.records import all_digits, decode, field_exprs, explode_slots
from tests.support import make_arrow_table, make_incidence_line, line, number_lines

EMPLOYER_ID_FIELDS = ("employer_key", "modality", "check_digit")
IMPLIED_DECIMALS = {
    "housing_pct": 1,
    "risk_premium": 5,
    "update_rate": 6,
    "surcharge_rate": 6,
    "rate_sum": 6,
}


def get_non_employer_fields(record_type):
    return [
        field
        for field in layouts.LAYOUTS[record_type].values()
        if field.name not in EMPLOYER_ID_FIELDS
    ]


def generate_raw_and_expected_value(field, rng, alphabet):
    number = rng.randrange(10**field.length)
    if field.kind in (layouts.DATE, layouts.START_DATE):
        day = date.fromordinal(rng.randrange(700_000, 740_000))
        return day.strftime("%Y%m%d"), day
    if field.kind is layouts.BASE62_MONEY:
        return f"{number % 10}Az", Decimal(number % 10 * 3844 + 10 * 62 + 61).scaleb(-2)
    if field.kind is layouts.COUNT:
        return number, number
    if field.kind.well_formed:
        return number, Decimal(number).scaleb(-IMPLIED_DECIMALS.get(field.name, 2))
    text = "".join(rng.choices(alphabet, k=field.length))
    return text, text


@pytest.mark.parametrize("record_type", layouts.RECORD_TYPES)
def test_fields_are_contiguous_except_for_filler(record_type):
    fields = sorted(get_non_employer_fields(record_type), key=lambda field: field.start)
    gaps = [
        current.name
        for previous, current in pairwise(fields)
        if previous.start + previous.length != current.start
    ]
    assert (fields[0].start, gaps) == (1, ["result"])
    assert fields[-1].start + fields[-1].length - 1 == layouts.RECORD_LENGTH


@pytest.mark.parametrize("record_type", layouts.RECORD_TYPES)
def test_encode_decode_round_trip(spark, record_type):
    rng = random.Random(record_type)
    records = [
        {
            field.name: generate_raw_and_expected_value(field, rng, alphabet)
            for field in get_non_employer_fields(record_type)
        }
        for alphabet in ("ABCdef", "Añ€\U0001f600")
    ]
    lines = [
        line(record_type, **{name: pair[0] for name, pair in record.items()})
        for record in records
    ]
    lines_df = spark.createDataFrame(
        make_arrow_table("feed_lines", number_lines("a.csv", lines))
    )
    decoded = decode(lines_df, field_exprs([record_type])).select(*records[0]).collect()
    assert [row.asDict() for row in decoded] == [
        {name: pair[1] for name, pair in record.items()} for record in records
    ]


@pytest.mark.parametrize("record_type", ["03", "05", "07", "11"])
def test_all_digits_fast_path_matches_per_field_validation(spark, record_type):
    # Synthetic data: a valid record, plus variants corrupted or truncated at each position.
    valid = "1" * layouts.RECORD_LENGTH
    layout = layouts.LAYOUTS[record_type]
    corrupted = [
        valid[:pos] + bad_char + valid[pos + 1 :]
        for pos in range(len(valid))
        for bad_char in " -\n\U0001f600"
    ]
    texts = [valid, None, *corrupted, *(valid[:pos] for pos in range(len(valid)))]
    lines_df = spark.createDataFrame(
        make_arrow_table(
            "feed_lines", number_lines("a.csv", [(record_type, text) for text in texts])
        )
    )
    fast_path_df = decode(
        lines_df, {**field_exprs([record_type]), "tested_once": all_digits(record_type)}
    )
    assert fast_path_df.first().tested_once
    assert (
        fast_path_df.drop("tested_once").collect()
        == decode(lines_df, field_exprs([record_type], *layout)).collect()
    )


def test_explode_preserves_slot_numbers_after_empty_slots(spark):
    slots = [
        {"nss": "ñ", "days": 1},
        {},
        {"nss": "???", "days": 3},
        {},
        {},
        {},
        {"nss": 7, "days": "2_"},
    ]
    lines_df = spark.createDataFrame(
        make_arrow_table(
            "feed_lines",
            number_lines("a.csv", [make_incidence_line("E", *slots), ("04", None)]),
        )
    )
    exploded = (
        explode_slots(lines_df)
        .select("slot_no", "nss", "days", "leave_folio", "movement_date")
        .collect()
    )
    assert exploded == [
        (1, "ñ", 1, "0", date.max),
        (7, "00000000007", 2, "0", date.max),
    ]
