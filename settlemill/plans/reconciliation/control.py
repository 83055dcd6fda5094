"""Ingestion of the senders' control files."""

from pyspark.sql import DataFrame, SparkSession

from settlemill import replay
from settlemill.functions.numbers import printed_amount, printed_count
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.functions.text import tokens
from settlemill.operators.control import (
    JOINED_LINE,
    parse_control_lines,
    record_type_of,
)
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.landing import read_control_files
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch


def write_control_lines(raw_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Parse and deduplicate control lines, then write them to the control table, replacing earlier versions."""
    parsed_lines = parse_control_lines(raw_lines)
    return warehouse.record(
        "control_figures", parsed_lines, parsed_lines, source="control_stem"
    )


def control_figures_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored control figures as files, load them into the control table, and return the rows written."""
    with Scratch(spark) as scratch:
        folder = scratch.new_path()
        replay.write_control_files(
            read_table(spark, data_dir, "control_figures"), folder
        )
        return write_control_lines(
            replay.restore_separators(read_control_files(spark, folder)),
            Warehouse(spark, output),
        )


def control_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values a check would get by tokenizing each concatenated control line on spaces.

    Unpadded fields merge into one token and parse as null, which is why the load reads the individual fields instead.
    """
    lines = (
        read_table(spark, data_dir, "control_figures")
        .selectExpr("control_file", f"{JOINED_LINE} AS joined_line")
        .filter("joined_line IS NOT NULL")
        .distinct()
    )
    return with_columns(lines, words=tokens("joined_line")).select(
        *lines.columns,
        *to_aliased_columns(
            tokens="size(words)",
            record_type=record_type_of("try_element_at(words, 1)"),
            cases=printed_count("try_element_at(words, 2)"),
            main=printed_amount("try_element_at(words, 3)"),
            pension=printed_amount("try_element_at(words, 5)"),
        ),
    )
