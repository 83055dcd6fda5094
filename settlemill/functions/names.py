"""Naming conventions for files in the landing folder."""

import string

from settlemill.functions.sql import literal

# Case-sensitive extensions for feed and control files, and the control file name prefix.
FEED_EXTENSIONS = (".csv", ".CSV")
CONTROL_EXTENSIONS = (".txt", ".TXT")
CONTROL_PREFIX = "FECH"

# Spanish letters with diacritics and their ASCII equivalents.
ACCENTED = "áéíóúüñ"
UNACCENTED = "aeiouun"


def has_extension(name: str, extensions: tuple[str, ...]) -> str:
    """Check whether the file name ends with one of ``extensions``."""
    return (
        "("
        + " OR ".join(
            f"endswith({name}, {literal(extension)})" for extension in extensions
        )
        + ")"
    )


def is_feed_name(name: str) -> str:
    """Check whether the file name has a feed extension."""
    return has_extension(name, FEED_EXTENSIONS)


def stem(name: str) -> str:
    """Return the part of the file name before the first dot."""
    return f"substring_index({name}, '.', 1)"


def expected_control_stem(feed_name: str) -> str:
    """Return the expected control file name for a feed file, without the extension."""
    return f"concat('{CONTROL_PREFIX}', {stem(feed_name)})"


def control_file_stem(name: str) -> str:
    """Return a control file's stem for matching against ``expected_control_stem``, or null for other files."""
    return f"if({has_extension(name, CONTROL_EXTENSIONS)}, regexp_replace({name}, '[.][^.]*$', ''), NULL)"


def archive_name(prefix: str, delivery_date: str) -> str:
    """Build the archive name for a daily delivery: the prefix followed by ``yyyyMMdd``."""
    return f"concat({literal(prefix)}, replace(cast({delivery_date} AS string), '-'))"


def normal_name(name: str) -> str:
    """Normalize a name: lowercase it, replace spaces with underscores and strip Spanish diacritics."""
    source_chars = " " + string.ascii_uppercase + ACCENTED + ACCENTED.upper()
    replacement_chars = "_" + string.ascii_lowercase + UNACCENTED + UNACCENTED
    return f"translate({name}, '{source_chars}', '{replacement_chars}')"
