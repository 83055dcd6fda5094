"""Helpers for file discovery and source file names.

* Files whose names start with a dot or underscore are treated as still being written and are ignored.
* Names that Spark would ignore or fail to open are stored URL-encoded with the prefix ``escaped~``.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from settlemill import storage
from settlemill.functions.sql import literal, matches_fully, is_in

ESCAPED_PREFIX = "escaped~"

# A file stream ignores files much older than the newest it has seen, but files can arrive months late.
MAX_FILE_AGE = "36500d"


def escape_file_name(spark: SparkSession, name_expr: str) -> str:
    """Return SQL that escapes a file name where needed so Spark can list and open the file."""
    safe_pattern = (
        "[^._/:][^/:]*"
        if storage.has_unicode_names(spark)
        else r"(?![._])[\p{ASCII}&&[^/:]]+"
    )
    return f"if({matches_fully(name_expr, safe_pattern)}, {name_expr}, concat('{ESCAPED_PREFIX}', url_encode({name_expr})))"


def original_name(name_expr: str) -> str:
    """Return SQL that reverses ``escape_file_name``."""
    unescaped_expr = f"if(startswith({name_expr}, '{ESCAPED_PREFIX}'), try_url_decode(substring({name_expr}, {len(ESCAPED_PREFIX) + 1})), NULL)"
    return f"coalesce({unescaped_expr}, {name_expr})"


def source_file(field: str) -> str:
    """Return SQL for the ``name`` or ``path`` of a row's source file."""
    return from_uri(f"_metadata.file_{field}")


def from_uri(encoded_expr: str) -> str:
    """Return SQL that decodes a URI-encoded name from Spark, preserving literal plus signs."""
    return f"if(contains({encoded_expr}, '%'), url_decode(replace({encoded_expr}, '+', '%2B')), {encoded_expr})"


SOURCE_NAME = original_name(source_file("name"))


def build_suffix_pattern(suffixes: Sequence[str]) -> str:
    """Return a glob matching file names with any of ``suffixes``, or all names if none are given."""
    return "*{" + ",".join(suffixes) + "}"


def filter_by_file_names(
    df: DataFrame, column: str, file_names: Sequence[str] | None
) -> DataFrame:
    """Filter ``column``, derived from ``SOURCE_NAME``, to ``file_names`` if given. Spark then skips all other files."""
    return df if file_names is None else df.filter(is_in(column, file_names))


def create_stream_reader(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. Filter with ``is_direct_child`` to exclude subdirectories.

    Without recursive lookup, Spark reads a micro-batch's files twice if any file name contains a bracket.
    """
    check_file_name_encoding(spark, folder)
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def is_direct_child(folder: str) -> str:
    """Return a SQL predicate that checks whether a row's source file is directly inside ``folder``."""
    parent_segment = f"/{posixpath.basename(folder.rstrip('/'))}/"
    return f"endswith({source_file('path')}, concat({literal(parent_segment)}, {source_file('name')}))"


def check_file_name_encoding(spark: SparkSession, folder: str) -> None:
    """Raise ``OSError`` if the JVM lacks a UTF-8 locale and would skip non-ASCII file names in a local directory."""
    mounted_path = storage.get_mounted_path(spark, folder)
    if mounted_path and not storage.has_unicode_names(spark):
        for file in mounted_path.glob("*"):
            if not file.name.isascii():
                raise OSError(
                    f"Spark cannot see {file}; start it with a UTF-8 locale, such as LC_ALL=C.UTF-8"
                )
