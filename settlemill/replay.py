"""Replay of stored tables as the source files and increments they were loaded from.

The loaders and streams read their input from folders. To run them on data that now exists only as a table, for a
backfill or a warehouse rebuild, the table is replayed into a folder first. Replaying never adds rows.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from settlemill.functions.sql import with_columns, literal
from settlemill.functions.text import has_line_break
from settlemill.sinks.named_files import write_named_files
from settlemill.sources.schemas import CONTROL_FIELDS

DEFAULT_INCREMENTS = 3

IS_SERIALIZABLE_LINE = f"NOT ({has_line_break('tp_mov')} OR {has_line_break('resto')} OR coalesce(contains(tp_mov, '^'), false))"

# The file format has no quoting, so line breaks and carets within a field are escaped as Unicode non-characters.
# These preserve the field's length and, like the characters they replace, are neither digits nor spaces.
_SEPARATORS = "\r\n^"
_PLACEHOLDERS = "\ufdd0\ufdd1\ufdd2"


def write_feed_files(lines: DataFrame, folder: str) -> None:
    """Write feed lines as one caret-delimited file per ``file_name``."""
    line_expr = f"concat(id, '^', {_serialize_field('tp_mov')}, '^', {_serialize_field('resto', ends_line=True)})"
    write_named_files(
        lines.selectExpr("file_name AS name", "id AS line_no", f"{line_expr} AS text"),
        folder,
    )


def write_control_files(control: DataFrame, folder: str) -> None:
    """Write control figures as one caret-delimited file per ``control_file``."""
    line_expr = f"concat_ws('^', {', '.join(map(_serialize_field, CONTROL_FIELDS))})"
    write_named_files(
        control.selectExpr(
            "control_file AS name", "0 AS line_no", f"{line_expr} AS text"
        ),
        folder,
    )


def restore_separators(control: DataFrame) -> DataFrame:
    """Unescape line breaks and carets in control lines read from replayed files."""
    return with_columns(
        control,
        **{
            name: f"translate({name}, '{_PLACEHOLDERS}', {literal(_SEPARATORS)})"
            for name in CONTROL_FIELDS
        },
    )


def write_staged_files(lines: DataFrame, folder: str) -> None:
    """Write staged lines as one file per ``staged_file``. Nulls and values with line breaks become blank lines."""
    line_expr = f"if(line IS NULL OR {has_line_break('line')}, '', line)"
    write_named_files(
        lines.selectExpr("staged_file AS name", "line_no", f"{line_expr} AS text"),
        folder,
    )


def split_by_key(
    rows: DataFrame, key_columns: str, num_increments: int = DEFAULT_INCREMENTS
) -> Iterator[DataFrame]:
    """Split all rows into increments by hashing ``key_columns``, so rows with the same key share an increment."""
    for increment in range(num_increments):
        yield rows.filter(
            f"pmod(xxhash64({key_columns}), {num_increments}) = {increment}"
        )


def split_by_range(
    rows: DataFrame, number: str, num_increments: int = DEFAULT_INCREMENTS
) -> Iterator[DataFrame]:
    """Split all rows into increments by ascending, equal-width ranges of the integer expression ``number``."""
    min_value, max_value = rows.selectExpr(
        f"coalesce(min({number}), 0)", f"coalesce(max({number}), 0)"
    ).first()
    for increment in range(1, num_increments):
        upper_bound = min_value + (max_value - min_value) * increment // num_increments
        yield rows.filter(f"{number} <= {upper_bound}")
        rows = rows.filter(f"{number} > {upper_bound}")
    yield rows


def _serialize_field(name: str, ends_line: bool = False) -> str:
    """Build the SQL that escapes a field. A feed line's last field keeps its carets and is rewritten only if needed."""
    if ends_line:
        escaped_expr = (
            f"translate({name}, {literal(_SEPARATORS[:2])}, '{_PLACEHOLDERS[:2]}')"
        )
        return f"if({has_line_break(name)}, {escaped_expr}, coalesce({name}, ''))"
    return f"coalesce(translate({name}, {literal(_SEPARATORS)}, '{_PLACEHOLDERS}'), '')"
