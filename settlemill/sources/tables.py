"""Readers for the ``<name>.parquet`` tables in a data folder, or their warehouse equivalents."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from settlemill.operators.feed import Feed
from settlemill.sources.files import MAX_FILE_AGE
from settlemill.sources.schemas import (
    WAREHOUSE_TABLE_NAMES,
    TABLE_SCHEMAS,
    to_ddl,
    create_empty_df,
)
from settlemill.storage import FileSystem, visible_names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``schemas.TABLE_SCHEMAS``. ``data_dir`` may also be the root of a loaded warehouse."""
    reader = spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
    parquet_path = f"{data_dir}/{name}.parquet"
    fs = FileSystem(spark, data_dir)
    if (
        name not in WAREHOUSE_TABLE_NAMES
        or fs.exists(parquet_path)
        or not fs.exists(f"{data_dir}/history")
    ):
        return reader.parquet(parquet_path)
    history_path = f"{data_dir}/history/{WAREHOUSE_TABLE_NAMES[name]}"
    return (
        reader.parquet(history_path).select(*TABLE_SCHEMAS[name])
        if fs.exists(history_path)
        else create_empty_df(spark, TABLE_SCHEMAS[name])
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table in ``data_dir``, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_with_full_parallelism(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Like ``read_with_inferred_schema``, for workloads whose per-row cost far exceeds that of a shuffle.

    Spark cannot split a Parquet row group, and some writers put a whole table in one. If that would leave most cores
    idle, repartition by ``partition_key``. The check reads no columns and skips the scan if there are many files.
    """
    df = read_with_inferred_schema(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    min_partitions = num_cores // 2
    if (
        len(
            list(
                islice(
                    visible_names(spark, f"{data_dir}/{name}.parquet"), min_partitions
                )
            )
        )
        == min_partitions
    ):
        return df
    non_empty_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    return (
        df
        if non_empty_partitions >= min_partitions
        else df.repartition(num_cores, partition_key)
    )


def read_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read the ``feed_lines`` table as a ``Feed``."""
    return Feed(read_table(spark, data_dir, "feed_lines"))


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the schema of table ``name``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.parquet(folder, recursiveFileLookup=True)
