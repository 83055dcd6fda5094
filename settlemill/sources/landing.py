"""Readers for the caret-delimited feed and control files in a landing folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settlemill import storage
from settlemill.functions.names import CONTROL_EXTENSIONS, FEED_EXTENSIONS
from settlemill.functions.numbers import cast_if_matches
from settlemill.functions.sql import with_columns, literal
from settlemill.operators.joins import union_all
from settlemill.sources.delimited import NO_QUOTING, read_delimited
from settlemill.sources.files import (
    SOURCE_NAME,
    check_file_name_encoding,
    is_direct_child,
    build_suffix_pattern,
    from_uri,
    filter_by_file_names,
    original_name,
    create_stream_reader,
)
from settlemill.sources.schemas import (
    CONTROL_FIELDS,
    TABLE_SCHEMAS,
    to_ddl,
    create_empty_df,
    columns_of_type,
)

FEED_FOLDER = "feed"
CONTROL_FOLDER = "control"

LISTING_COLUMNS = {**TABLE_SCHEMAS["landing_files"], "size": "bigint", "path": "string"}


class NoFeedFilesError(FileNotFoundError):
    """Raised when a landing folder has no feed files, which usually means the transfer failed."""

    def __init__(self, folder: str):
        super().__init__(f"no file in {folder} ends in {' or '.join(FEED_EXTENSIONS)}")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``size`` and ``arrived_at`` (modification time in UTC) for every file in a folder.

    No file is opened. Spark lists empty files but returns no rows for them, so their time defaults to the Unix epoch.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
    )
    names_df = paths_df.selectExpr(
        original_name(from_uri("substring_index(path, '/', -1)")) + " AS file_name"
    )
    non_empty_df = files_df.selectExpr(
        f"{SOURCE_NAME} AS file_name",
        "length",
        "unix_micros(modificationTime) AS micros",
    )
    return names_df.join(non_empty_df, "file_name", "left").selectExpr(
        "file_name",
        "coalesce(length, 0) AS size",
        "TIMESTAMP_NTZ '1970-01-01' + coalesce(micros, 0) * INTERVAL '0.000001' SECOND AS arrived_at",
    )


def list_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return ``LISTING_COLUMNS`` for the files in the feed folder (required) and the control folder (optional)."""
    folders = [
        folder
        for folder in (FEED_FOLDER, CONTROL_FOLDER)
        if storage.exists(spark, f"{landing_dir}/{folder}")
    ]
    if FEED_FOLDER not in folders:
        raise NoFeedFilesError(f"{landing_dir}/{FEED_FOLDER}")
    files_df = union_all(
        with_columns(
            list_files(spark, f"{landing_dir}/{folder}"), folder=literal(folder)
        )
        for folder in folders
    )
    return with_columns(files_df, path="concat(folder, '/', file_name)").select(
        *LISTING_COLUMNS
    )


def read_feed_files(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read feed files as ``file_name``, ``id``, ``tp_mov`` and ``resto``, optionally filtered to ``names``.

    Files are read as text rather than CSV because the record (everything after the second caret) can contain
    literal carets, quotes and backslashes. Empty fields and invalid ids become null, and blank lines are skipped.
    Large files are split across tasks. ``encoding`` is UTF-8 or ISO-8859-1. Lines that are not valid UTF-8 always
    fall back to ISO-8859-1, since a miscounted character would shift every subsequent field.
    """
    if not storage.exists(spark, folder):
        raise NoFeedFilesError(folder)
    check_file_name_encoding(spark, folder)
    raw_df = spark.read.text(
        folder, pathGlobFilter=build_suffix_pattern(FEED_EXTENSIONS)
    )
    return filter_by_file_names(_split_feed_lines(raw_df, encoding), "file_name", names)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming version of ``read_feed_files``. Files must land atomically so no micro-batch reads a partial file."""
    if not storage.exists(spark, folder):
        raise NoFeedFilesError(folder)
    raw_df = create_stream_reader(spark, folder, max_files_per_trigger).text(
        folder, pathGlobFilter=build_suffix_pattern(FEED_EXTENSIONS)
    )
    return _split_feed_lines(raw_df.filter(is_direct_child(folder)), encoding)


def read_control_files(
    spark: SparkSession,
    folder: str,
    encoding: str = "UTF-8",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``control_file`` and the seven raw fields from all files or just ``names``; empty if the folder is missing."""
    if not storage.exists(spark, folder):
        return create_empty_df(spark, TABLE_SCHEMAS["control_figures"])
    lines_df = read_delimited(
        spark,
        folder,
        "control_file",
        CONTROL_FIELDS,
        delimiter="^",
        encoding=encoding,
        endings=CONTROL_EXTENSIONS,
    )
    return filter_by_file_names(lines_df, "control_file", names)


def read_control_stream(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Streaming version of ``read_control_files``. Creates the folder if no control file has arrived yet."""
    storage.make_folder(spark, folder)
    reader = create_stream_reader(spark, folder).schema(
        to_ddl(columns_of_type("string", *CONTROL_FIELDS))
    )
    lines_df = reader.csv(
        folder,
        sep="^",
        encoding=encoding,
        pathGlobFilter=build_suffix_pattern(CONTROL_EXTENSIONS),
        **NO_QUOTING,
    )
    return lines_df.filter(is_direct_child(folder)).selectExpr(
        f"{SOURCE_NAME} AS control_file", "*"
    )


def _split_feed_lines(raw_df: DataFrame, encoding: str) -> DataFrame:
    """Decode each line and split it by position into the three declared feed columns."""
    latin1_expr = "decode(cast(value AS binary), 'ISO-8859-1')"
    line_expr = {
        "UTF-8": f"if(is_valid_utf8(value), value, {latin1_expr})",
        "ISO-8859-1": latin1_expr,
    }[encoding.upper()]
    lines_df = raw_df.filter("trim(value) != ''").selectExpr(
        f"{SOURCE_NAME} AS file_name", f"{line_expr} AS line"
    )
    lines_df = with_columns(
        lines_df,
        number="substring_index(line, '^', 1)",
        head="substring_index(line, '^', 2)",
    )
    return lines_df.selectExpr(
        "file_name",
        cast_if_matches("number", " *-?[0-9]+ *", "bigint"),
        "nullif(substring(head, length(number) + 2), '')",
        "nullif(cast(substring(cast(line AS binary), octet_length(head) + 2) AS string), '')",
    ).toDF(*TABLE_SCHEMAS["feed_lines"])
