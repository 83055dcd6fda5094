"""Parse the sender's control totals for each feed file and reconcile loaded figures against them."""

from pyspark.sql import DataFrame

from settlemill.functions.names import control_file_stem, expected_control_stem, stem
from settlemill.functions.numbers import printed_amount, printed_count
from settlemill.functions.sql import (
    with_columns,
    matches_fully,
    to_aliased_columns,
    is_in,
)
from settlemill.functions.text import trimmed
from settlemill.layouts import TOTAL_TYPES
from settlemill.operators.figures import COUNTED_TYPES, FIGURE_KEY, FIGURES
from settlemill.operators.joins import attach
from settlemill.sources.schemas import CONTROL_FIELDS

CONTROL_METRICS = ("cases", *FIGURES)
COMPARISON_COLUMNS = [
    f"{side}_{metric}" for metric in CONTROL_METRICS for side in ("loaded", "control")
]
JOINED_LINE = f"concat({', '.join(CONTROL_FIELDS)})"

# The metrics compared by each reconciliation check.
CHECK_METRICS = {"count": ("cases",), "amount": ("main", "pension")}


def record_type_of(type_code: str) -> str:
    """Return SQL that extracts the two digits after the four-character service prefix of a control type code."""
    digits = f"substring(trim({type_code}), 5, 2)"
    return f"if({matches_fully(digits, '[0-9]{2}')}, {digits}, NULL)"


# Expressions that parse a control line. Malformed numbers become null, never 0, so they cannot match a loaded figure.
PARSE_EXPRS = {
    "record_type": record_type_of("tipo_registro"),
    "cases": printed_count("casos"),
    "main": printed_amount("cuatro_ramos"),
    "extra": printed_amount("act_recargos"),
    "pension": printed_amount("rcv"),
    "pension_extra": printed_amount("act_recargos_rcv"),
}


def parse_control_lines(control_lines: DataFrame) -> DataFrame:
    """Return distinct control lines with their raw text and parsed values, including header and trailer lines."""
    return control_lines.select(
        *to_aliased_columns(
            control_stem=stem("control_file"),
            joined_line=JOINED_LINE,
            type_code=trimmed("tipo_registro"),
            **PARSE_EXPRS,
        ),
        "status",
    ).distinct()


def control_entries(control_lines: DataFrame) -> DataFrame:
    """Return distinct parsed entries with a ``control_stem`` and record type, prefixing metrics with ``control_``."""
    return (
        control_lines.select(
            *to_aliased_columns(
                control_stem=control_file_stem("control_file"),
                record_type=PARSE_EXPRS["record_type"],
                **{
                    f"control_{metric}": PARSE_EXPRS[metric]
                    for metric in CONTROL_METRICS
                },
            )
        )
        .filter("control_stem IS NOT NULL AND record_type IS NOT NULL")
        .distinct()
    )


def with_control_stem(files: DataFrame) -> DataFrame:
    """Add ``control_stem``, the expected control file stem for each feed ``file_name``."""
    return with_columns(files, control_stem=expected_control_stem("file_name"))


def add_loaded_prefix(figures: DataFrame) -> DataFrame:
    """Prefix the metric columns with ``loaded_`` to distinguish them from control metrics."""
    return figures.withColumnsRenamed(
        {metric: f"loaded_{metric}" for metric in CONTROL_METRICS}
    )


def join_control_entries(figures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join loaded figures to every control entry for the same file and record type."""
    return (
        with_control_stem(add_loaded_prefix(figures))
        .join(entries, ["control_stem", "record_type"])
        .select("file_name", "record_type", *COMPARISON_COLUMNS)
    )


def reconcile_figures(figures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return loaded figures with ``count_mismatch`` and ``amount_mismatch`` for files that have control entries.

    Counts are checked for ``COUNTED_TYPES``, and the main and pension amounts for ``TOTAL_TYPES``. A check
    passes if any control entry matches, even if other entries differ.
    """
    reconciled = attach(
        with_control_stem(add_loaded_prefix(figures)),
        entries.select("control_stem").distinct(),
        ["control_stem"],
    )
    for check, metrics in CHECK_METRICS.items():
        reconciled = _flag_matches(reconciled, entries, f"{check}_confirmed", *metrics)
    return reconciled.selectExpr(
        *FIGURE_KEY,
        "loaded_cases",
        "loaded_main",
        "loaded_pension",
        f"{is_in('record_type', COUNTED_TYPES)} AND count_confirmed IS NULL AS count_mismatch",
        f"{is_in('record_type', TOTAL_TYPES)} AND amount_confirmed IS NULL AS amount_mismatch",
    )


def _flag_matches(
    loaded: DataFrame, entries: DataFrame, flag_col: str, *metrics: str
) -> DataFrame:
    """Set ``flag_col`` where an entry matches on ``metrics``. Using them as join keys prevents row fan-out."""
    expected = entries.selectExpr(
        "control_stem",
        "record_type",
        *(f"control_{metric} AS loaded_{metric}" for metric in metrics),
    ).distinct()
    return loaded.join(
        with_columns(expected, **{flag_col: "true"}), expected.columns, "left"
    )
