"""Repairing, numbering, profiling and exporting history tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.numbers import total
from settlemill.functions.sql import with_columns, literal, to_aliased_columns
from settlemill.functions.text import trimmed
from settlemill.operators.history import RUN_KEY, deduplicate_history
from settlemill.operators.joins import union_all
from settlemill.operators.numbering import add_row_numbers
from settlemill.sinks.delimited import export_per_file, read_export
from settlemill.sinks.warehouse import BY_TRANSFER_MONTH, Warehouse
from settlemill.sources.tables import read_with_inferred_schema, read_table

NUMBERING_ORDER = (
    "transfer_date",
    "file_name",
    "processed_at",
    "employer",
    "nss",
    "period",
    "folio",
)
PROFILED_TABLES = ("employer_history", "worker_history", "payment_history", "load_log")
EXPORT_TEXT_COLUMNS = (
    "employer",
    "period",
    "folio",
    "bank",
    "tax_id",
    "employer_name",
    "street",
    "town",
    "postcode",
)
EXPORT_VALUE_COLUMNS = ("risk_premium", "worker_count", "pay_date", "transfer_date")


def history_rerun_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the worker history without superseded runs or duplicates, and report removals per file."""
    history = read_table(spark, data_dir, "worker_history")
    repaired = Warehouse(spark, output).history(
        "worker_history_repaired", partition=BY_TRANSFER_MONTH
    )
    repaired.overwrite(deduplicate_history(history))
    stats_before = (
        history.groupBy(RUN_KEY)
        .count()
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                runs="count(*)",
                rows_before="sum(count)",
                in_last_run="max_by(count, processed_at)",
            )
        )
    )
    stats_after = (
        repaired.read()
        .groupBy("file_name")
        .agg(*to_aliased_columns(rows_after="count(*)", salary_after=total("salary")))
    )
    return stats_before.join(stats_after, "file_name").selectExpr(
        "file_name",
        "runs",
        "rows_before",
        "rows_before - in_last_run AS stale_removed",
        "in_last_run - rows_after AS repeats_removed",
        "rows_after",
        "salary_after",
    )


def history_row_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the worker history, independent of the table's physical layout."""
    history = read_table(spark, data_dir, "worker_history").select(*NUMBERING_ORDER)
    return add_row_numbers(history, NUMBERING_ORDER, "row_no")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its type, null count and the table's dimensions, using a single scan."""
    profile_exprs = (
        f"struct({literal(table_name)} AS table_name, {literal(name)} AS column_name, {position} AS position, "
        f"{literal(data_type)} AS data_type, count(*) AS table_rows, {len(df.columns)} AS table_columns, "
        f"count(*) - count(`{name}`) AS null_rows)"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def history_table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Return the size, schema and null counts of the history tables and the load log."""
    return union_all(
        profile_table(read_with_inferred_schema(spark, data_dir, name), name)
        for name in tables
    )


def history_pipe_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the employer history as one pipe-delimited file per load, and read the export back as strings."""
    columns = ["file_name", *EXPORT_TEXT_COLUMNS, *EXPORT_VALUE_COLUMNS]
    formatted = with_columns(
        read_table(spark, data_dir, "employer_history"),
        **{name: trimmed(name) for name in EXPORT_TEXT_COLUMNS},
        **{name: f"cast({name} AS string)" for name in EXPORT_VALUE_COLUMNS},
    )
    export_dir = Warehouse(spark, output).export_folder("employer_history")
    export_per_file(formatted.select(columns), export_dir)
    return read_export(spark, export_dir, columns)
