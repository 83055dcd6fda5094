"""Edge-case tests for the scalar functions. The corrupted strings are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from settlemill.functions import dates, names, numbers, text
from settlemill.functions.sql import literal
from settlemill.operators.control import record_type_of

INVALID_NUMBERS = (
    None,
    "",
    "   ",
    "-1",
    "+1",
    "1.5",
    "1e3",
    "1 2",
    "12\n",
    "\t12",
    "٣",
    "１２",
)
INVALID_DATES = (
    None,
    "",
    "00000000",
    "00000101",
    "20230229",
    "20241301",
    "2024011",
    "2024-1-1",
    " 2024011",
    "２0240101",
)

CASES = {
    "trimmed": (text.trimmed, {" a b ": "a b", "  ": None, None: None, "\ta ": "\ta "}),
    "cleaned": (
        text.cleaned,
        {
            " A$B_C ": "A B C",
            'a\\|,"}@b{': "ab{",
            "a     ????b": "ab",
            "a    $??,??b": "ab",
            "a    ????b": "a    b",
            "yyyy?mmdd": None,
            "Peña": "Peña",
            None: None,
        },
    ),
    "office_code": (
        text.office_code,
        {"00": "99", " 0": "99", "01": "01", "10": "10", "  ": None},
    ),
    "loan_number": (
        text.loan_number,
        {"?" * 10: "0" * 10, "?" * 9 + " ": "?" * 9, " 12": "12"},
    ),
    "tokens": (text.tokens, {" a  b\tc ": ["a", "b\tc"], "": []}),
    "text_between": (
        lambda value: text.text_between(value, "[", "]"),
        {"x['1']": "1", "[a[b]": "a", "[z\nz": "z\nz"},
    ),
    "whole_number": (
        numbers.whole_number,
        {"007": 7, " 7 ": 7, **dict.fromkeys(INVALID_NUMBERS)},
    ),
    "implied_decimal": (
        numbers.implied_decimal,
        {
            "99999999999999": Decimal("999999999999.99"),
            " 5": Decimal("0.05"),
            **dict.fromkeys(INVALID_NUMBERS, 0),
        },
    ),
    "rate": (
        lambda value: numbers.implied_decimal(value, 6, numbers.RATE_TYPE),
        {"1234567891": Decimal("1234.567891")},
    ),
    "base62_amount": (
        numbers.base62_amount,
        {"00A": Decimal("0.10"), "010": Decimal("0.62"), "zzz": Decimal("2383.27")}
        | dict.fromkeys(("zz", " 1z", "ñ00", None), 0),
    ),
    "printed_count": (
        numbers.printed_count,
        {" 1,008 ": 1008, "0": 0, "9" * 16: None, "1.0": None, "-1": None},
    ),
    "printed_amount": (
        numbers.printed_amount,
        {
            "1,234.5": Decimal("1234.50"),
            " -0.01": Decimal("-0.01"),
            "1.234": None,
            ".5": None,
            "1.": None,
            "": None,
        },
    ),
    "compact_date": (
        dates.compact_date,
        {
            "20240229": date(2024, 2, 29),
            "15821010": date(1582, 10, 10),
            **dict.fromkeys(INVALID_DATES),
        },
    ),
    "start_date": (
        dates.start_date,
        {"00010101": date.min, **dict.fromkeys(INVALID_DATES, date(1900, 1, 1))},
    ),
    "movement_date": (
        dates.movement_date,
        {
            "20240105": date(2024, 1, 5),
            "20240230": None,
            **dict.fromkeys((None, "00000000", "yyyymmdd"), date.max),
        },
    ),
    "is_period": (
        dates.is_period,
        {
            "190001": True,
            "299912": True,
            "189912": False,
            "202313": False,
            "202301\n": False,
        },
    ),
    "next_period": (
        lambda value: dates.month_index_to_period(
            f"{dates.period_to_month_index(value)} + 1"
        ),
        {"202312": "202401"},
    ),
    "due_date": (
        dates.due_date,
        {"202312": date(2024, 1, 17), "202402": date(2024, 3, 17)},
    ),
    "stem": (names.stem, {"a.v2.csv": "a", "a": "a", ".csv": ""}),
    "is_feed_name": (
        names.is_feed_name,
        {"a.csv": True, "a.CSV": True, "a.Csv": False, "a.csv.tmp": False},
    ),
    "normal_name": (
        names.normal_name,
        {"AÑO  Reenvío.CSV": "ano__reenvio.csv", "Çà": "Çà"},
    ),
    "control_type": (
        record_type_of,
        {" 035307 ": "07", "0353071": "07", "03537": None, "TOTALES": None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_scalar_function(spark, name):
    build_expr, expected = CASES[name]
    values = ", ".join(
        "NULL" if value is None else literal(value) for value in expected
    )
    result_df = spark.sql(f"SELECT explode(array({values})) AS value").selectExpr(
        "value", build_expr("value")
    )
    assert dict(result_df.collect()) == expected
