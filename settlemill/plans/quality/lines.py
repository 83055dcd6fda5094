"""Validate feed lines and their order. Files are processed in blocks, so the checks scale to any file size."""

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import with_columns, to_aliased_columns, is_in
from settlemill.layouts import LOT_TOTAL, RECORD_LENGTH, RECORD_TYPES
from settlemill.operators.blocks import join_file_columns, with_next, with_previous
from settlemill.operators.joins import attach
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_feed, read_table
from settlemill.storage import materialize

# The record types that may follow each type. Only a lot total may end a file.
ALLOWED_NEXT_TYPES = {
    "00": ("01", "11"),
    "01": ("02", "08", "10"),
    "02": ("03",),
    "03": ("03", "04", "05"),
    "04": ("04", "05"),
    "05": ("06",),
    "06": ("07", "08"),
    "07": ("02", "07", "08", "09"),
    "08": ("02", "07", "08", "09"),
    "09": ("09", "10"),
    "10": ("01", "11"),
    "11": ("00",),
}


def feed_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid feed lines in full to a quarantine table, and list each with the first check it failed."""
    feed = read_feed(spark, data_dir)
    feed.headers = materialize(feed.headers)
    reason_expr = f"""CASE
        WHEN tp_mov IS NULL OR NOT {is_in("tp_mov", RECORD_TYPES)} THEN 'unknown_type'
        WHEN resto IS NULL THEN 'null_record'
        WHEN record_length < {RECORD_LENGTH} THEN 'short_record'
        WHEN record_length > {RECORD_LENGTH} THEN 'long_record'
        WHEN previous.tp_mov = tp_mov AND previous.resto = resto THEN 'repeated_record' END"""
    lines = with_columns(feed.lines, record_length="length(resto)")
    invalid_lines = (
        with_columns(with_previous(lines, "tp_mov", "resto"), reason=reason_expr)
        .filter("reason IS NOT NULL")
        .drop("previous")
    )
    rejected_file_lines = join_file_columns(
        lines, with_columns(feed.rejected_files, reason="'file_rejected'")
    )
    quarantined_lines = attach(
        invalid_lines, feed.files, ["file_name"], "left_semi"
    ).unionByName(rejected_file_lines)
    return (
        Warehouse(spark, output)
        .record("line_quarantine", feed.headers, quarantined_lines)
        .drop("resto")
    )


def feed_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with an invalid record type transition, which can cause incorrect forward-filled values."""
    feed = read_feed(spark, data_dir)
    lines = feed.lines.filter(is_in("tp_mov", RECORD_TYPES)).drop("resto")
    valid_pairs = [
        record_type + next_type
        for record_type in ALLOWED_NEXT_TYPES
        for next_type in ALLOWED_NEXT_TYPES[record_type]
    ]
    violations = (
        with_next(lines, "id", "tp_mov")
        .selectExpr(*lines.columns, "next.id AS next_id", "next.tp_mov AS next_type")
        .filter(
            f"if(next_id IS NULL, tp_mov != '{LOT_TOTAL}', NOT {is_in('concat(tp_mov, next_type)', valid_pairs)})"
        )
    )
    return attach(violations, feed.files, ["file_name"], "left_semi")


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing line numbers in feed files, with the record types before and after each gap."""
    lines = with_next(read_feed(spark, data_dir).lines.drop("resto"), "id", "tp_mov")
    return lines.filter("next.id - 1 > id").selectExpr(
        "file_name",
        "id + 1 AS first_missing",
        "next.id - 1 AS last_missing",
        "next.id - 1 - id AS missing_lines",
        "tp_mov AS type_before",
        "next.tp_mov AS type_after",
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deliveries and count the lines that appear only in the copy or only in the original.

    Each copy is compared with the original, never with other copies, and only the lines of these files are
    shuffled. Each side's difference is its line count minus the number of lines the two have in common.
    """
    feed = read_feed(spark, data_dir)
    files = materialize(
        _find_duplicate_deliveries(
            materialize(feed.files), read_table(spark, data_dir, "landing_files")
        )
    )
    join_keys = ["original_name", "tp_mov", "resto"]
    lines = join_file_columns(feed.lines, files)
    line_counts = materialize(
        lines.groupBy("file_name", *join_keys).agg(
            *to_aliased_columns(times="count(*)")
        )
    )
    original_counts = line_counts.filter("file_name = original_name").selectExpr(
        *join_keys, "times AS original_times"
    )
    copy_totals = (
        attach(
            line_counts.filter("file_name != original_name"),
            original_counts,
            join_keys,
            "left",
        )
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                lines="sum(times)",
                common="sum(least(times, coalesce(original_times, 0)))",
            )
        )
    )
    original_totals = original_counts.groupBy("original_name").agg(
        *to_aliased_columns(original_lines="sum(original_times)")
    )
    return attach(
        copy_totals.join(files, "file_name"), original_totals, ["original_name"]
    ).selectExpr(
        *files.columns,
        "lines - common AS only_in_copy",
        "original_lines - common AS only_in_original",
        "lines = common AND original_lines = common AS same_content",
    )


def _find_duplicate_deliveries(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Return files that share a delivery key, each with the name of the earliest file to arrive for that key."""
    delivery_key = ["transfer_date", "day_seq"]
    originals = (
        files.join(listing, "file_name", "left")
        .groupBy(delivery_key)
        .agg(
            *to_aliased_columns(
                original_name="min(struct(isnull(arrived_at), arrived_at, file_name)).file_name",
                size="count(*)",
            )
        )
        .filter("size > 1")
    )
    return attach(files, originals, delivery_key).select(
        "file_name", "original_name", *delivery_key
    )
