"""Reader for text files with a single delimiter and no quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from settlemill.sources.files import (
    SOURCE_NAME,
    check_file_name_encoding,
    build_suffix_pattern,
)
from settlemill.sources.schemas import to_ddl, columns_of_type

# Spark's CSV reader requires a quote character, so use a Unicode non-character to disable quoting.
NO_QUOTING = {"quote": "\ufdef", "escape": "\ufdef"}


def read_delimited(
    spark: SparkSession,
    path: str,
    file_column: str,
    columns: Sequence[str] | None = None,
    delimiter: str = ",",
    header: bool = False,
    encoding: str = "UTF-8",
    endings: Sequence[str] = (),
) -> DataFrame:
    """Read a delimited file or directory into string ``columns``, with the source file name in ``file_column``.

    Fields are mapped by position; header names are only used if ``columns`` is omitted. Quotes are read literally,
    whitespace is preserved, missing and empty fields are null, and extra fields and blank lines are dropped.
    """
    check_file_name_encoding(spark, path)
    reader = (
        spark.read.schema(to_ddl(columns_of_type("string", *columns)))
        if columns
        else spark.read
    )
    options = {
        "sep": delimiter,
        "header": header,
        "encoding": encoding,
        "pathGlobFilter": build_suffix_pattern(endings),
    }
    df = reader.csv(path, **options, **NO_QUOTING)
    return df.selectExpr(f"{SOURCE_NAME} AS {file_column}", "*")
