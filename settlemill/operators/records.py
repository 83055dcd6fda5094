"""Parse fixed-width records into typed columns.

Spark stores text as UTF-8 and finds a character position by scanning from the start of the string, so extracting
fifty fields would scan a record fifty times. ``decode`` builds a binary copy (``_image``) with one byte per
character, which can be sliced in constant time. The copy replaces non-ASCII characters with ``?``: numbers and dates
containing them are invalid either way, and text fields are sliced from the original record if it is not pure ASCII.

Validating each numeric field costs as much as all other decoding. When many are read, the whole record is validated
once up front, and only records that fail fall back to per-field validation.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from settlemill.functions.sql import with_columns, literal, is_in
from settlemill.layouts import (
    FIRST_SLOT_START,
    LAYOUTS,
    RECORD_LENGTH,
    SLOT_LAYOUT,
    SLOT_COUNT,
    SLOT_LENGTH,
    Field,
)

# Scanning up to this position is cheaper than building the binary copy, which Spark prunes if no field needs it.
SHORT_SCAN_LENGTH = 48

# The binary copy, truncated or space-padded to the record length, for use in ``decode``.
PADDED_RECORD_BYTES = f"rpad(coalesce(_image, X''), {RECORD_LENGTH}, X'20')"


def field_slice(field: Field) -> str:
    """Return SQL for the raw text of a field, for use in ``decode``."""
    if field.start + field.length <= SHORT_SCAN_LENGTH:
        return slice_of("resto", field)
    if field.kind.well_formed:
        return _byte_slice(field.start, field.length)
    return _text_slice(field.start, field.length)


def field_value(field: Field) -> str:
    """Return SQL for the typed value of a field, for use in ``decode``."""
    return field.kind.decode(field_slice(field))


def all_digits(record_type: str) -> str:
    """Return the name of the ``decode`` flag for lines of this type whose numeric fields contain only digits."""
    return f"_all_digits_{record_type}"


def slice_of(record_expr: str, field: Field) -> str:
    """Return SQL that extracts the raw text of a field from any string expression."""
    return f"substring({record_expr}, {field.start}, {field.length})"


def value_of(record_expr: str, field: Field) -> str:
    """Return SQL that parses the typed value of a field from any string expression."""
    return field.kind.decode(slice_of(record_expr, field))


def case_by_record_type(exprs_by_type: Mapping[str, str]) -> str:
    """Return SQL that selects an expression by ``tp_mov``. It is only valid for lines of the given types."""
    types_by_expr = defaultdict(list)
    for record_type, sql in exprs_by_type.items():
        types_by_expr[sql].append(record_type)
    if len(types_by_expr) == 1:
        return next(iter(types_by_expr))
    when_clauses = " ".join(
        f"WHEN {is_in('tp_mov', types)} THEN {sql}"
        for sql, types in types_by_expr.items()
    )
    return f"CASE {when_clauses} END"


def field_exprs(record_types: Sequence[str], *field_names: str) -> dict[str, str]:
    """Return SQL expressions that parse the named fields (all by default) using each record type's layout."""

    def value_expr(record_type: str, name: str) -> str:
        field = LAYOUTS[record_type][name]
        if field_names or not field.kind.in_digits:
            return field_value(field)
        return field.kind.decode(field_slice(field), checked=all_digits(record_type))

    return {
        name: case_by_record_type(
            {tp_mov: value_expr(tp_mov, name) for tp_mov in record_types}
        )
        for name in field_names or LAYOUTS[record_types[0]]
    }


def null_unless_record_type(
    record_types: Sequence[str], column_exprs: Mapping[str, str]
) -> dict[str, str]:
    """Wrap ``column_exprs`` so they evaluate to null on lines whose type is not in ``record_types``."""
    return {
        name: f"if({is_in('tp_mov', record_types)}, {sql}, NULL)"
        for name, sql in column_exprs.items()
    }


def decode(lines: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add ``column_exprs``, built from ``field_exprs``, ``field_value`` or ``field_slice``, to feed lines."""
    if not column_exprs:
        return lines
    digit_checks = {
        all_digits(record_type): _digits_predicate(record_type)
        for record_type in LAYOUTS
        if any(all_digits(record_type) in sql for sql in column_exprs.values())
    }
    lines_with_bytes = with_columns(
        with_columns(
            lines, _is_ascii="length(resto) = octet_length(resto)", **digit_checks
        ),
        _image=r"cast(if(_is_ascii, resto, regexp_replace(resto, r'[^\x00-\x7F]', '?')) AS binary)",
    )
    return with_columns(lines_with_bytes, **column_exprs).drop(
        "_is_ascii", "_image", *digit_checks
    )


def slot_array_expr(*field_names: str) -> str:
    """Return SQL for an array with one struct of the named fields per non-blank slot, for use in ``decode``."""
    struct_fields = ", ".join(
        f"{value_of('text', SLOT_LAYOUT[name])} AS {name}" for name in field_names
    )
    return f"transform(filter({_slot_slices()}, text -> trim(text) != ''), text -> struct({struct_fields}))"


def explode_slots(
    incidence_lines: DataFrame, movement_type: str | None = None
) -> DataFrame:
    """Return one row per slot that has a worker ID (``nss``), with a 1-based ``slot_no`` and the slot's fields.

    Blank slots, and those that do not match ``movement_type`` if given, are dropped before any field is cleaned.
    The slot array is never empty; ``posexplode_outer`` stops Spark from building it again for an emptiness check.
    """
    predicate = (
        is_in(slice_of("_slot", SLOT_LAYOUT["movement_type"]), [movement_type])
        if movement_type
        else "trim(_slot) != ''"
    )
    slots = (
        decode(incidence_lines, {"_slots": _slot_slices()})
        .selectExpr("*", "posexplode_outer(_slots) AS (_place, _slot)")
        .filter(predicate)
    )
    slot_exprs = {name: value_of("_slot", field) for name, field in SLOT_LAYOUT.items()}
    return (
        with_columns(slots, slot_no="_place + 1", **slot_exprs)
        .filter("nss IS NOT NULL")
        .drop("_slots", "_place", "_slot")
    )


def _digits_predicate(record_type: str) -> str:
    numeric_fields = (
        field for field in LAYOUTS[record_type].values() if field.kind.in_digits
    )
    digit_positions = {
        field.start + offset
        for field in numeric_fields
        for offset in range(field.length)
    }
    runs = groupby(
        position in digit_positions for position in range(1, max(digit_positions) + 1)
    )
    pattern = r"(?s)\A" + "".join(
        f"{'[0-9]' if is_digit else '.'}{{{len(list(run))}}}" for is_digit, run in runs
    )
    return f"tp_mov = '{record_type}' AND resto RLIKE {literal(pattern)}"


def _slot_slices() -> str:
    starts = (
        FIRST_SLOT_START + slot_index * SLOT_LENGTH for slot_index in range(SLOT_COUNT)
    )
    return f"array({', '.join(_text_slice(start, SLOT_LENGTH) for start in starts)})"


def _byte_slice(start: int, length: int) -> str:
    return f"cast(substring(_image, {start}, {length}) AS string)"


def _text_slice(start: int, length: int) -> str:
    return f"if(_is_ascii, {_byte_slice(start, length)}, substring(resto, {start}, {length}))"
