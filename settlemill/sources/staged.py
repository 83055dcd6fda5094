"""Readers for pipe-delimited staged files, each with a header line.

Fields are mapped by position, regardless of the header. A field that is missing, empty or exactly two double
quotes becomes null. Quotes are otherwise literal, whitespace is preserved, and extra fields are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.functions.text import has_line_break
from settlemill.sources.files import SOURCE_NAME, check_file_name_encoding
from settlemill.sources.schemas import STAGED_FIELDS, TABLE_SCHEMAS
from settlemill.storage import materialize


def read_staged_files(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a staged file or folder as ``staged_file`` plus string ``columns`` (default: the first file's header).

    The first line of each file is always its header, even if blank, whereas Spark's CSV reader would use the first
    non-blank line. Lines are therefore numbered on read, then materialized because a second scan could number them
    differently. Only lines in a file's first split need a number.
    """
    check_file_name_encoding(spark, path)
    line_no_expr = f"if(_metadata.file_block_start = 0, monotonically_increasing_id(), {2**63 - 1})"
    raw_df = spark.read.text(path).selectExpr(
        SOURCE_NAME, line_no_expr, "make_valid_utf8(value)"
    )
    lines_df = materialize(raw_df.toDF(*TABLE_SCHEMAS["staged_lines"]))
    return _parse_data_lines(
        lines_df, columns or _parse_header_names(lines_df), "staged_file"
    )


def split_staged_lines(
    lines_df: DataFrame, columns: Sequence[str] = STAGED_FIELDS
) -> DataFrame:
    """Parse rows of ``staged_file``, ``line_no`` and ``line`` like ``read_staged_files``, also keeping ``line_no``."""
    return _parse_data_lines(lines_df, columns, "staged_file", "line_no")


def _find_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("staged_file").agg(
        *to_aliased_columns(line_no="min(line_no)")
    )


def _parse_header_names(lines_df: DataFrame) -> list[str]:
    first_header_df = _find_header_lines(lines_df).orderBy("staged_file").limit(1)
    header = lines_df.join(first_header_df, first_header_df.columns).first()
    names = header.line.split("|") if header else [""]
    if not all(name.strip() for name in names) or len(set(map(str.lower, names))) < len(
        names
    ):
        raise ValueError(
            f"the columns must be given, since the header does not name them: {names}"
        )
    return names


def _parse_data_lines(
    lines_df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Split lines into ``columns``, skipping headers, blank lines and lines that contain a line break."""
    headers_df = materialize(_find_header_lines(lines_df))
    valid_df = lines_df.filter(f"trim(line) != '' AND NOT {has_line_break('line')}")
    data_df = with_columns(
        valid_df.join(headers_df, headers_df.columns, "left_anti"),
        parts="split(line, '[|]')",
    )
    return data_df.select(
        *passthrough_cols,
        *to_aliased_columns(
            **{
                name: _empty_to_null(f"get(parts, {index})")
                for index, name in enumerate(columns)
            }
        ),
    )


def _empty_to_null(expr: str) -> str:
    return f"""if({expr} IN ('', '""'), NULL, {expr})"""
