"""Load pipe-delimited staged files into staging, typed and history tables."""

import posixpath
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from settlemill import replay
from settlemill.concurrency import run_concurrently
from settlemill.functions.sql import (
    with_columns,
    quote_identifier,
    literal,
    to_aliased_columns,
)
from settlemill.functions.text import trimmed
from settlemill.operators.joins import union_all
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.declared import cast_declared_columns, resolve_declared_types
from settlemill.sources.schemas import STAGED_FIELDS, create_empty_df
from settlemill.sources.staged import read_staged_files, split_staged_lines
from settlemill.sources.tables import read_table
from settlemill.storage import Scratch, qualified, scratch_scope

INCIDENCE_DECLARED_TYPES = {
    "nss": "varchar",
    "employer": "VARCHAR2",
    "days": "int",
    "salary": "dob",
}

# Maps each violation count column to the NOT NULL column of the incidence history that it checks.
NOT_NULL_CHECKS = {
    "null_nss": "nss",
    "null_employer": "employer",
    "null_type": "movement_type",
}


def stage_files(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    columns: Sequence[str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Overwrite a table in the session catalogue with the staged file, or folder of files, at ``path``.

    If ``columns`` is omitted, column names are read from the header. ``location`` sets the table's storage path;
    if omitted, the catalogue default is used.
    """
    table_name = f"{quote_identifier(database)}.{quote_identifier(table)}"
    options = {}
    location_clause = ""
    if location:
        options["path"] = qualified(spark, location)
        location_clause = f"LOCATION {literal(posixpath.dirname(options['path']))}"
    with scratch_scope():
        rows = read_staged_files(spark, path, columns)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
        )
        rows.write.saveAsTable(table_name, "parquet", "overwrite", **options)
    return spark.table(table_name)


def staged_file_to_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "lt_replay",
    table: str | None = None,
) -> DataFrame:
    """Replay stored staged lines as files, load them into a named staging table, and return that table.

    The table is overwritten. ``table`` defaults to ``staged_rows`` if ``output`` is set, and ``trial_rows`` otherwise.
    """
    table = table or ("staged_rows" if output else "trial_rows")
    staging_table = Warehouse(spark, output).staging(table)
    with Scratch(spark) as scratch:
        folder = scratch.new_path()
        replay.write_staged_files(read_table(spark, data_dir, "staged_lines"), folder)
        stage_files(spark, folder, database, table, STAGED_FIELDS, staging_table.path)
    return staging_table.read()


def staged_typed_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    declaration: Mapping[str, str] = INCIDENCE_DECLARED_TYPES,
) -> DataFrame:
    """Create a table from declared column types and populate it from staged text, flagging failed casts."""
    lineage_columns = {"staged_file": "string", "line_no": "bigint"}
    table = Warehouse(spark, output).staging("typed_incidences")
    table.overwrite(
        create_empty_df(
            spark,
            {
                **lineage_columns,
                **resolve_declared_types(declaration),
                "cast_failed": "boolean",
            },
        )
    )
    rows = split_staged_lines(read_table(spark, data_dir, "staged_lines"))
    table.append(cast_declared_columns(rows, declaration, keep=list(lineage_columns)))
    return table.read()


def staging_to_history_not_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append staged incidences to their history table, quarantining rows with a null in a required column.

    Returns the staging, history and quarantine row counts per staged file, with null counts for each required column.
    """
    warehouse = Warehouse(spark, output)
    staging_table = warehouse.staging("staged_incidences")
    rows = split_staged_lines(read_table(spark, data_dir, "staged_lines"))
    staging_table.overwrite(
        with_columns(rows, **{name: trimmed(name) for name in STAGED_FIELDS})
    )

    staged_rows = staging_table.read()
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in NOT_NULL_CHECKS.values())
    valid_rows, quarantined_rows = run_concurrently(
        spark,
        lambda: warehouse.record(
            "staged_incidences",
            staged_rows,
            staged_rows.filter(is_valid),
            "staged_file",
        ),
        lambda: warehouse.record(
            "staged_quarantine",
            staged_rows,
            staged_rows.filter(f"NOT ({is_valid})"),
            "staged_file",
        ),
    )
    tables = {
        "staged_rows": staged_rows,
        "history_rows": valid_rows,
        "quarantined_rows": quarantined_rows,
    }
    row_counts = {name: f"count_if(held_in = '{name}')" for name in tables}
    null_counts = {
        name: f"count_if(held_in = 'quarantined_rows' AND {NOT_NULL_CHECKS[name]} IS NULL)"
        for name in NOT_NULL_CHECKS
    }
    written_rows = union_all(
        with_columns(table, held_in=literal(name)) for name, table in tables.items()
    )
    return written_rows.groupBy("staged_file").agg(
        *to_aliased_columns(**row_counts, **null_counts)
    )
