"""SQL expressions for cleaning codes and free text. Only U+0020 counts as a space; other whitespace is preserved."""

from settlemill.functions.sql import literal, matches_fully

# Artifacts that source systems leave in free text: space placeholders, invalid characters and missing-value
# fillers, listed in the order they are removed.
SPACE_PLACEHOLDERS = "$_"
INVALID_CHARACTERS = '\\|,"}@'
FILLERS = ("     ????", "?", "yyyymmdd")

# Sentinel codes for an unknown office and an unknown housing loan (as received and as stored).
UNKNOWN_OFFICE = "99"
UNKNOWN_LOAN_RAW = "??????????"
UNKNOWN_LOAN = "0000000000"


def trimmed(value: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({value}), '')"


def cleaned(value: str) -> str:
    """Remove source artifacts and trim spaces, returning null if empty. Case and accents are preserved."""
    spaces = " " * len(SPACE_PLACEHOLDERS)
    expr = f"translate({value}, {literal(SPACE_PLACEHOLDERS + INVALID_CHARACTERS)}, '{spaces}')"
    for filler in FILLERS:
        expr = f"replace({expr}, {literal(filler)})"
    return trimmed(expr)


def clean_or_default(value: str, default: str) -> str:
    """Clean text for a non-nullable column, falling back to ``default`` if the result is null."""
    return f"coalesce({cleaned(value)}, {literal(default)})"


def office_code(value: str) -> str:
    """Normalize a delegation or subdelegation code. Senders use all zeros for an unknown office."""
    return f"if({matches_fully(value, ' *0+ *')}, '{UNKNOWN_OFFICE}', {trimmed(value)})"


def loan_number(value: str) -> str:
    """Normalize a housing loan number. Senders use question marks for an unknown loan."""
    return trimmed(f"replace({value}, '{UNKNOWN_LOAN_RAW}', '{UNKNOWN_LOAN}')")


def tokens(value: str) -> str:
    """Split on spaces into an array of non-empty tokens."""
    return f"regexp_extract_all({value}, '[^ ]+', 0)"


def text_between(value: str, opening: str, closing: str) -> str:
    """Extract the text between the first ``opening`` and the next delimiter of either kind, removing apostrophes."""
    pattern = rf"\{opening}([^\{opening}\{closing}]*)"
    apostrophe = literal("'")
    return f"replace(regexp_extract({value}, {literal(pattern)}, 1), {apostrophe})"


def has_line_break(value: str) -> str:
    """Check whether the value contains a carriage return or line feed. Null evaluates to false."""
    return rf"coalesce(contains({value}, '\r') OR contains({value}, '\n'), false)"
