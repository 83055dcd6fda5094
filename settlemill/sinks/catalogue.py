"""Register warehouse tables in the session catalog so they can be queried by name."""

import json
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from settlemill.functions.sql import quote_identifier, literal
from settlemill.sinks.tables import Table
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.schemas import to_ddl
from settlemill.storage import make_folder, qualified, visible_names

# Database shared by all trial runs. Its tables are external and point to the latest run's data.
TRIAL_DATABASE = "settlemill_trial"


def quote_table_name(database: str, table_name: str) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{quote_identifier(database)}.{quote_identifier(table_name)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or the catalog's default location."""
    location_clause = (
        f"LOCATION {literal(qualified(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
    )


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return the location of a database, creating the database if needed."""
    create_database(spark, database)
    return unquote(spark.catalog.getDatabase(quote_identifier(database)).locationUri)


def is_registered(table: Table, database: str, table_name: str) -> bool:
    """Return whether the table is registered in the catalog under this name.

    Raises ``ValueError`` if the name points to another location. A stale external table in the trial database is
    dropped instead.
    """
    spark = table.spark
    full_name = quote_table_name(database, table_name)
    if not spark.catalog.tableExists(full_name):
        return False
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").first()[0]
    )
    if qualified(spark, table.path) in (
        qualified(spark, decode(metadata["location"])) for decode in (str, unquote)
    ):
        return True
    if database != TRIAL_DATABASE or metadata["type"] != "EXTERNAL":
        raise ValueError(
            f"{database}.{table_name} is a table in {metadata['location']}, not in {table.path}"
        )
    spark.sql(f"DROP TABLE {full_name}")
    return False


def register_table(table: Table, database: str, table_name: str) -> None:
    """Register a partitioned table with known ``columns``, even if it is still empty."""
    make_folder(table.spark, table.path)
    table.spark.sql(
        f"CREATE TABLE {quote_table_name(database, table_name)} ({to_ddl(table.columns)}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.partition)}) LOCATION {literal(qualified(table.spark, table.path))}"
    )


def register_partitions(
    table: Table,
    database: str,
    table_name: str,
    partitions: Iterable[Mapping[str, str]],
) -> None:
    """Add any missing ``partitions`` to a registered table and refresh it, without listing directories."""
    spark = table.spark
    full_name = quote_table_name(database, table_name)
    existing_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {full_name}").collect()
    }
    new_partition_specs = {
        f"PARTITION ({', '.join(f'{column} = {literal(values[column])}' for column in table.partition)})"
        for values in partitions
        if "/".join(f"{column}={values[column]}" for column in table.partition)
        not in existing_partitions
    }
    if new_partition_specs:
        spark.sql(
            f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(new_partition_specs)}"
        )
    spark.sql(f"REFRESH TABLE {full_name}")


def publish(warehouse: Warehouse, name: str) -> list[str]:
    """Register the tables that have files in the ``lt_<name>`` and ``te_<name>`` databases and return their names.

    The tables are external. Republishing rescans every table directory to discover new partitions; a load configured
    with the ``te_<name>`` database keeps its target tables up to date without that scan.
    """
    spark, published = warehouse.spark, []
    for layer, layer_path in warehouse.layers.items():
        database = f"{layer}_{name}"
        create_database(spark, database)
        for table_name in visible_names(spark, layer_path):
            full_name = quote_table_name(database, table_name)
            path = qualified(spark, f"{layer_path}/{table_name}")
            if first_child := next(visible_names(spark, path), None):
                is_partitioned = "=" in first_child
                spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {full_name} USING parquet LOCATION {literal(path)}"
                )
                spark.sql(
                    f"{'REPAIR' if is_partitioned else 'REFRESH'} TABLE {full_name}"
                )
                published.append(f"{database}.{table_name}")
    return sorted(published)
