"""Order-dependent operations on files of any size.

A window partitioned by file would process each file in a single task. Instead, files are split into *blocks* of
consecutive line ids. Windows run within a block, and state is passed across block boundaries through a table
with one small row per block. Ids are unique within a file, which bounds the block size. A line's block depends
only on its id, so block assignment is deterministic across task retries. Gaps in the ids do not affect results;
they only produce smaller blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.operators.joins import attach
from settlemill.storage import materialize

BLOCK_LINES_SETTING = "spark.settlemill.blockLines"
DEFAULT_BLOCK_LINES = 16384

BUNDLE_LINES_SETTING = "spark.settlemill.bundleLines"
DEFAULT_BUNDLE_LINES = 131072
_SMALL_BUNDLE_LINES = 24576
_BUNDLES_PER_GROUP = 8

BLOCK_KEY = ["file_name", "block"]
PRECEDING_BLOCKS_WINDOW = "(PARTITION BY file_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_BLOCK_WINDOW = "(PARTITION BY file_name, block ORDER BY id)"


def assign_blocks(lines: DataFrame) -> DataFrame:
    """Add a ``block`` column, if missing, to rows that have ``file_name`` and ``id``."""
    if "block" in lines.columns:
        return lines
    block_lines = int(
        lines.sparkSession.conf.get(BLOCK_LINES_SETTING, str(DEFAULT_BLOCK_LINES))
    )
    if block_lines < 1:
        raise ValueError(f"{BLOCK_LINES_SETTING} must be at least 1")
    return with_columns(lines, block=f"id div {block_lines}")


def assign_bundles(
    blocks: DataFrame, line_count_expr: str, group_keys: Sequence[str]
) -> DataFrame:
    """Assign each block to a ``bundle``: a task-sized set of blocks with the same ``group_keys`` values.

    ``blocks`` has one row per block, whose line count is given by ``line_count_expr``. Small files share a bundle,
    and large files span several. A bundle exceeds the configured size by at most one block. Smaller loads use
    smaller bundles, so that the work is not concentrated in a few tasks.
    """
    bundle_lines = int(
        blocks.sparkSession.conf.get(BUNDLE_LINES_SETTING, str(DEFAULT_BUNDLE_LINES))
    )
    if bundle_lines < 1:
        raise ValueError(f"{BUNDLE_LINES_SETTING} must be at least 1")
    keys_sql = ", ".join(group_keys)
    running_total = f"sum({line_count_expr}) OVER (PARTITION BY {keys_sql} ORDER BY file_name, block ROWS UNBOUNDED PRECEDING)"
    target_lines = f"greatest(sum({line_count_expr}) OVER (PARTITION BY {keys_sql}) div {_BUNDLES_PER_GROUP}, {_SMALL_BUNDLE_LINES})"
    return with_columns(
        blocks,
        bundle=f"xxhash64({keys_sql}, ({running_total} - ({line_count_expr})) div least({target_lines}, {bundle_lines}))",
    )


def join_file_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Inner-join ``lines`` with ``files``. The join is keyed by block to avoid skew from large files."""
    blocks = assign_blocks(lines)
    per_block = materialize(
        blocks.select(BLOCK_KEY).distinct().join(files, "file_name")
    )
    return attach(blocks, per_block, BLOCK_KEY).drop("block")


def take_first_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` lines of each file, with ``row_no``. Later blocks are pruned before lines are sorted."""
    blocks = assign_blocks(lines)
    leading_blocks = materialize(
        blocks.groupBy(BLOCK_KEY)
        .count()
        .selectExpr(
            *BLOCK_KEY,
            f"coalesce(sum(count) OVER {PRECEDING_BLOCKS_WINDOW}, 0) AS lines_before",
        )
        .filter(f"lines_before < {limit}")
    )
    return (
        with_columns(
            blocks.join(leading_blocks, BLOCK_KEY),
            place=f"row_number() OVER {_BLOCK_WINDOW}",
        )
        .filter(f"place <= {limit} AND lines_before + place <= {limit}")
        .selectExpr(*lines.columns, "lines_before + place AS row_no")
    )


def with_previous(lines: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding line; null on a file's first line."""
    return _with_neighbour(lines, columns, "previous", shift="lag", nearest="max")


def with_next(lines: DataFrame, *columns: str) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the following line; null on a file's last line."""
    return _with_neighbour(lines, columns, "next", shift="lead", nearest="min")


def _with_neighbour(
    lines: DataFrame,
    columns: Sequence[str],
    output_column: str,
    shift: str,
    nearest: str,
) -> DataFrame:
    """Apply ``lag`` or ``lead`` across block boundaries.

    Each block's boundary line is identified by id alone, and only that line is fetched for the adjacent block.
    The id is deliberately kept out of the join key, so that lines are only ever shuffled by block.
    """
    blocks = assign_blocks(lines)
    struct_expr = f"struct({', '.join(columns)})"
    neighbour_expr = (
        f"{shift}({{}}) OVER (PARTITION BY file_name ORDER BY block)".format
    )
    boundaries = materialize(
        blocks.groupBy(BLOCK_KEY)
        .agg(*to_aliased_columns(edge=f"{nearest}(id)"))
        .selectExpr(
            "file_name", neighbour_expr("block"), neighbour_expr("edge"), "block"
        )
        .toDF(*BLOCK_KEY, "_edge", "_wanted_by")
        .filter("_edge IS NOT NULL")
    )
    boundary_lines = (
        blocks.join(boundaries, BLOCK_KEY)
        .filter("id >= _edge AND id <= _edge")
        .selectExpr("file_name", "_wanted_by AS block", f"{struct_expr} AS _across")
    )
    windowed = with_columns(
        blocks, _inside=f"{shift}({struct_expr}) OVER {_BLOCK_WINDOW}"
    )
    return windowed.join(boundary_lines, BLOCK_KEY, "left").selectExpr(
        *lines.columns, f"coalesce(_inside, _across) AS {output_column}"
    )
