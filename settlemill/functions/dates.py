"""SQL expressions for dates (``yyyyMMdd``) and contribution periods (``yyyyMM``), independent of session time zone."""

from settlemill.functions.sql import matches_fully
from settlemill.functions.text import clean_or_default

# Sentinel values for missing start and end dates in non-nullable columns.
UNKNOWN_START = "1900-01-01"
OPEN_END = "9999-12-31"

# A period's contributions are due on this day of the following month.
DUE_DAY = 17


def compact_date(value: str) -> str:
    """Parse ``yyyyMMdd`` as a Gregorian date in year 1 or later, returning null if invalid."""
    iso_date = f"overlay(overlay({value}, '-', 7, 0), '-', 5, 0)"
    return f"if({matches_fully(value, '(?!0000)[0-9]{8}')}, try_cast({iso_date} AS date), NULL)"


def is_date(value: str) -> str:
    """Check whether ``compact_date`` can parse the value."""
    return f"({compact_date(value)} IS NOT NULL)"


def start_date(value: str) -> str:
    """Parse a start date, falling back to ``UNKNOWN_START`` if invalid."""
    return f"coalesce({compact_date(value)}, DATE '{UNKNOWN_START}')"


def movement_date(value: str) -> str:
    """Parse a worker's movement date, returning ``OPEN_END`` if blank or all zeros and null if invalid."""
    digits = clean_or_default(value, "00000000")
    return f"if({digits} = '00000000', DATE '{OPEN_END}', {compact_date(digits)})"


def format_year_month(date_expr: str) -> str:
    """Format a date or ``TIMESTAMP_NTZ`` as ``yyyy-MM``."""
    return f"substring(cast({date_expr} AS string), 1, 7)"


def epoch_micros(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return (
        f"(({timestamp} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
    )


def is_period(value: str) -> str:
    """Check whether the value is a valid period between 190001 and 299912."""
    return matches_fully(value, "(19|2[0-9])[0-9]{2}(0[1-9]|1[0-2])")


def period_to_month_index(period: str) -> str:
    """Convert a valid period to a month index, so consecutive periods differ by 1 across year boundaries."""
    return f"(try_cast(substring({period}, 1, 4) AS int) * 12 + try_cast(substring({period}, 5, 2) AS int) - 1)"


def month_index_to_period(month_index: str) -> str:
    """Convert a month index to a period. Inverse of ``period_to_month_index``."""
    return f"cast(({month_index}) div 12 * 100 + ({month_index}) % 12 + 1 AS string)"


def period_start(period: str) -> str:
    """Return the first day of a period."""
    return compact_date(f"concat({period}, '01')")


def due_date(period: str) -> str:
    """Return the payment due date (inclusive) for a period."""
    return f"date_add(last_day({period_start(period)}), {DUE_DAY})"
