"""SQL expressions for numbers and monetary amounts. Amounts stay exact decimals from parsing through aggregation."""

import string

from settlemill.functions.sql import matches_fully

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
TOTAL = "decimal(28,2)"

# Alphabet for the base-62 amounts in worker records, in ascending order of value.
BASE62_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase


def is_digits(value: str) -> str:
    """Check whether the value consists of ASCII digits, ignoring leading and trailing spaces."""
    return matches_fully(value, " *[0-9]+ *")


def whole_number(
    value: str, otherwise: str = "NULL", *, checked: str | None = None
) -> str:
    """Parse a digit field as a bigint, falling back to ``otherwise``.

    Where the ``checked`` predicate is true, the value is known to be digits and validation is skipped.
    """
    is_valid = f"{checked} OR {is_digits(value)}" if checked else is_digits(value)
    return f"if({is_valid}, cast({value} AS bigint), {otherwise})"


def shift_decimal_point(
    unscaled_value: str, decimals: int, result: str = AMOUNT_TYPE
) -> str:
    """Shift the decimal point of an integer (up to 15 digits) left by ``decimals`` places."""
    return (
        f"cast(cast({unscaled_value} AS decimal(15,0)) * 1E-{decimals}BD AS {result})"
    )


def implied_decimal(
    value: str,
    decimals: int = 2,
    result: str = AMOUNT_TYPE,
    *,
    checked: str | None = None,
) -> str:
    """Parse digits with implied decimal places. Blank, signed or otherwise invalid values become 0."""
    return shift_decimal_point(
        whole_number(value, "0", checked=checked), decimals, result
    )


def is_base62(value: str) -> str:
    """Check whether the value is exactly three base-62 digits."""
    return matches_fully(value, "[0-9A-Za-z]{3}")


def base62_amount(value: str) -> str:
    """Decode an amount stored in cents as three base-62 digits. Invalid values become 0."""
    cents = " + ".join(
        f"(instr('{BASE62_DIGITS}', substring({value}, {position}, 1)) - 1) * {62 ** (3 - position)}"
        for position in (1, 2, 3)
    )
    return shift_decimal_point(f"coalesce(int({is_base62(value)}) * ({cents}), 0)", 2)


def cast_if_matches(value: str, pattern: str, result: str) -> str:
    """Cast ``value`` to the ``result`` type if it fully matches ``pattern``, otherwise return null."""
    return f"if({matches_fully(value, pattern)}, try_cast({value} AS {result}), NULL)"


def printed_count(value: str) -> str:
    """Parse a control file count with padding and comma thousands separators, returning null if invalid."""
    return cast_if_matches(_strip_thousands_separators(value), "[0-9]{1,15}", "bigint")


def printed_amount(value: str) -> str:
    """Parse a control file amount with padding and comma thousands separators, returning null if invalid."""
    return cast_if_matches(
        _strip_thousands_separators(value), r"-?[0-9]{1,15}(\.[0-9]{1,2})?", AMOUNT_TYPE
    )


def sum_amounts(*amounts: str) -> str:
    """Sum amounts within a row, treating nulls as 0."""
    return "(" + " + ".join(f"coalesce({amount}, 0)" for amount in amounts) + ")"


def total(amount: str) -> str:
    """Return the exact sum of an amount over a group, or 0 if there are no non-null values."""
    return f"cast(coalesce(sum({amount}), 0) AS {TOTAL})"


def totals(*amounts: str) -> dict[str, str]:
    """Map each amount column name to its ``total`` expression."""
    return {amount: total(amount) for amount in amounts}


def _strip_thousands_separators(value: str) -> str:
    return f"trim(replace({value}, ','))"
