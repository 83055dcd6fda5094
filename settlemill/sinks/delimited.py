"""Pipe-delimited exports partitioned by source file, with one data file per partition regardless of size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from settlemill.functions.sql import with_columns
from settlemill.settings import get_listing_settings, overridden
from settlemill.sinks.named_files import write_new_partitions
from settlemill.sources.files import escape_file_name
from settlemill.sources.schemas import to_ddl, columns_of_type
from settlemill.storage import get_mounted_path, scratch_scope

# Fields containing a pipe, quote or line break are quoted, and embedded quotes are doubled.
_CSV_OPTIONS = {"sep": "|", "quote": '"', "escape": '"', "lineSep": "\n"}


def export_per_file(df: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with one CSV per ``file_name``, including all columns and a header."""
    writer = _build_partitioned_writer(
        _repartition_by_folder(df, "load"), "load", partitions="static"
    )
    writer.csv(
        folder,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_export(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read the output of ``export_per_file``, with all ``columns`` as strings."""
    with overridden(spark, get_listing_settings(spark)):
        df = spark.read.csv(
            folder,
            to_ddl(columns_of_type("string", *columns)),
            header=True,
            multiLine=True,
            **_CSV_OPTIONS,
        )
    return df.select(*columns)


def write_reports(lines_df: DataFrame, folder: str, withdrawn_df: DataFrame) -> None:
    """Write a sorted, headerless report of codes and numbers per ``file_name``, overwriting any existing one.

    Reports for files in ``withdrawn_df`` are overwritten even if no lines remain: each gets a null row, which makes
    the writer create an empty file. On a mounted file system, Spark's writer is only used to overwrite reports,
    because its per-file overhead far exceeds the time needed to write a report's content.
    """
    value_columns = [name for name in lines_df.columns if name != "file_name"]
    fields_sql = ", ".join(f"coalesce(string({name}), '')" for name in value_columns)
    spark, lines_df = lines_df.sparkSession, with_columns(
        lines_df, text=f"concat_ws('|', {fields_sql})"
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return (
            _repartition_by_folder(df, "file_name")
            .sortWithinPartitions("file_name", *value_columns)
            .select("file_name", "text")
        )

    pending_df = lines_df.unionByName(
        withdrawn_df.select("file_name"), allowMissingColumns=True
    )
    with scratch_scope():
        if mounted_path := get_mounted_path(spark, folder):
            written_df = write_new_partitions(
                repartition_and_sort(lines_df),
                mounted_path,
                "file_name",
                "part-00000.csv",
            ).toDF("_stored")
            pending_df = with_columns(
                pending_df, _stored=escape_file_name(spark, "file_name")
            ).join(written_df, "_stored", "left_anti")
        _build_partitioned_writer(
            repartition_and_sort(pending_df), "file_name", partitions="dynamic"
        ).csv(folder, lineSep="\n")


def _repartition_by_folder(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by ``file_name`` and set ``partition_column`` to the escaped file name.

    The partition count is explicit; otherwise Spark would write thousands of small files in a single task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_columns(
        df.repartition(num_partitions, "file_name"),
        **{partition_column: escape_file_name(df.sparkSession, "file_name")},
    )


def _build_partitioned_writer(
    df: DataFrame, partition_column: str, partitions: str
) -> DataFrameWriter:
    writer = df.write.partitionBy(partition_column).mode("overwrite")
    return writer.options(partitionOverwriteMode=partitions, maxRecordsPerFile=0)
