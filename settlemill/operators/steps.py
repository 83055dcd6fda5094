"""Parse load step results and build audit rows from them."""

from pyspark.sql import DataFrame

from settlemill.functions.numbers import cast_if_matches
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.functions.text import text_between

NO_ERROR = "0"
HAS_FAILED = "detail != ''"

# The width of the audit table's message column.
MAX_MESSAGE_LENGTH = 149


def parse_error_text(steps: DataFrame) -> DataFrame:
    """Parse an ``error_text`` like ``('detail', '[3.1]')`` into ``code`` and ``detail``; free text goes to ``detail``."""
    has_error_code = "contains(error_text, '[') AND contains(error_text, '(')"
    return with_columns(
        steps,
        code=f"if({has_error_code}, {text_between('error_text', '[', ']')}, '{NO_ERROR}')",
        detail=f"if({has_error_code}, {text_between('error_text', '(', ',')}, coalesce(error_text, ''))",
    )


def with_error_message(df: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Add the ``message`` for each ``code``, or null if unknown. The lookup is a dozen static rows, so it is broadcast."""
    error_lookup = error_codes.selectExpr("error_id AS code", "message")
    return df.join(error_lookup.hint("broadcast"), "code", "left")


def build_audit_rows(steps: DataFrame) -> DataFrame:
    """Build audit table rows from steps that have ``code``, ``detail`` and ``message`` columns."""
    table_name = "get(split(db_table, '[.]'), 1)"
    return steps.select(
        "id",
        "file_name",
        *to_aliased_columns(
            layer="left(substring_index(db_table, '.', 1), 2)",
            table_name=table_name,
            process_label=f"concat(process_name, '-', {table_name})",
        ),
        "user_name",
        "run_started_at",
        "started_at",
        "ended_at",
        "row_count",
        *to_aliased_columns(
            error_class=cast_if_matches("left(code, 1)", "[0-9]", "int"),
            error_message=f"if({HAS_FAILED}, left(concat(message, '-', detail), {MAX_MESSAGE_LENGTH}), '')",
            status=f"if({HAS_FAILED}, 'ERROR', 'OK')",
        ),
    )
