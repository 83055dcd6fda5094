"""Forward-fill header values onto subsequent lines.

A worker record does not identify its collecting bank or its settlement; only the preceding header lines do.
The following columns are computed per file in id order, up to and including the current line:

* ``lot_no`` is the running count of lot headers;
* ``bank`` comes from the latest bank header and ``carried_folio`` from the latest employer header;
* ``group_no`` is the running count of employer headers, which numbers the settlements;
* a lot header resets ``bank`` and ``carried_folio`` to null and ``group_no`` to 0;
* ``transfer_date`` and ``day_seq`` come from the file's first line.

A file is *accepted* if every line has an id and the first line is a lot header with a valid date.

The fill takes two passes over blocks of lines: ``compute_block_start_state`` computes the state at the start of
each block, and ``forward_fill`` continues from that state within the block.
"""

from pyspark.sql import DataFrame

from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import BANK_HEADER, EMPLOYER_HEADER, LAYOUTS, LOT_HEADER
from settlemill.operators.blocks import (
    BLOCK_KEY,
    PRECEDING_BLOCKS_WINDOW,
    assign_blocks,
)
from settlemill.operators.records import slice_of, value_of

IS_ACCEPTED = "(transfer_date IS NOT NULL)"
SETTLEMENT_KEY = ["file_name", "lot_no", "group_no"]

_CUMULATIVE_BLOCKS_WINDOW = (
    "(PARTITION BY file_name ORDER BY block ROWS UNBOUNDED PRECEDING)"
)
_CUMULATIVE_LINES_WINDOW = (
    "(PARTITION BY file_name, block ORDER BY id ROWS UNBOUNDED PRECEDING)"
)
_LOT_HEADER_TEXT = f"if(tp_mov = '{LOT_HEADER}', resto, NULL)"


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its count of ``lines``, ``transfer_date`` (null unless accepted) and ``day_seq``.

    The first aggregation groups by the header text, because aggregating it would make Spark sort every line.
    """
    by_header = lines.groupBy(
        "file_name", *to_aliased_columns(header=_LOT_HEADER_TEXT)
    ).agg(
        *to_aliased_columns(lines="count(*)", numbered="count(id)", first_id="min(id)")
    )
    files = by_header.groupBy("file_name").agg(
        *to_aliased_columns(
            lines="sum(lines)",
            opening="if(sum(numbered) = sum(lines), min_by(header, first_id), NULL)",
        )
    )
    return with_columns(files, **_file_header_exprs("opening")).drop("opening")


def compute_block_start_state(lines: DataFrame) -> DataFrame:
    """Return one row per block with its file's header values and the forward-fill state at the block's start."""
    blocks = with_columns(
        _aggregate_block_changes(lines),
        header=f"first(first_line) OVER {_CUMULATIVE_BLOCKS_WINDOW}",
        lines_before=f"coalesce(sum(lines) OVER {PRECEDING_BLOCKS_WINDOW}, 0)",
        lots_before=f"coalesce(sum(lots) OVER {PRECEDING_BLOCKS_WINDOW}, 0)",
        employers_before=f"coalesce(sum(employers) OVER {PRECEDING_BLOCKS_WINDOW}, 0)",
        open_bank=f"last(last_bank, true) OVER {PRECEDING_BLOCKS_WINDOW}",
        open_folio=f"last(last_folio, true) OVER {PRECEDING_BLOCKS_WINDOW}",
    )
    employers_before_last_lot = (
        "employers_before + try_element_at(employers_at_lot, -1)"
    )
    employers_in_earlier_lots = (
        f"coalesce(max({employers_before_last_lot}) OVER {PRECEDING_BLOCKS_WINDOW}, 0)"
    )
    return blocks.select(
        *BLOCK_KEY,
        "lines_before",
        *to_aliased_columns(lines_so_far="lines_before + lines"),
        "lots_before",
        "open_bank",
        "open_folio",
        "employers_at_lot",
        *to_aliased_columns(
            open_group=f"employers_before - {employers_in_earlier_lots}",
            **_file_header_exprs("header"),
        ),
    )


def forward_fill(
    lines: DataFrame, start_state: DataFrame, rejected_too: bool = False
) -> DataFrame:
    """Return lines with forward-filled header values, partitioned by file and ``block``.

    Rejected files are dropped unless ``rejected_too`` is set. ``start_state`` must be computed from the unfiltered
    lines. Non-header records may be filtered out of ``lines`` beforehand to reduce the shuffle; only ``row_no``,
    the line's position in its file, requires all lines. A ``bundle`` column in ``start_state`` is passed through.
    """
    blocks = assign_blocks(lines)
    running_state = with_columns(
        _with_state_changes(blocks),
        _lines=f"row_number() OVER {_CUMULATIVE_LINES_WINDOW}",
        _lots=f"sum(if(tp_mov = '{LOT_HEADER}', 1, 0)) OVER {_CUMULATIVE_LINES_WINDOW}",
        _employers=f"sum(if(tp_mov = '{EMPLOYER_HEADER}', 1, 0)) OVER {_CUMULATIVE_LINES_WINDOW}",
        _last_bank=f"last(_bank, true) OVER {_CUMULATIVE_LINES_WINDOW}",
        _last_folio=f"last(_folio, true) OVER {_CUMULATIVE_LINES_WINDOW}",
    )
    return running_state.join(
        start_state if rejected_too else start_state.filter(IS_ACCEPTED), BLOCK_KEY
    ).selectExpr(
        *blocks.columns,
        *(["bundle"] if "bundle" in start_state.columns else []),
        "transfer_date",
        "day_seq",
        "lines_before + _lines AS row_no",
        "lots_before + _lots AS lot_no",
        "_employers + if(_lots = 0, open_group, -get(employers_at_lot, int(_lots) - 1)) AS group_no",
        "nullif(coalesce(_last_bank, open_bank), '') AS bank",
        "nullif(coalesce(_last_folio, open_folio), '') AS carried_folio",
    )


def _aggregate_block_changes(lines: DataFrame) -> DataFrame:
    """Aggregate each block's changes to the forward-fill state. Lines with a null id form a block that sorts first.

    ``employers_at_lot`` holds the number of employer headers preceding each lot header in the block. The first
    aggregation collapses a block's non-header lines into one group, so that only header lines are sorted.
    """
    header_id_expr = f"if(tp_mov IN ('{LOT_HEADER}', '{EMPLOYER_HEADER}'), id, NULL)"
    by_header = (
        with_columns(
            _with_state_changes(assign_blocks(lines)),
            header_id=header_id_expr,
            opens_lot=f"tp_mov = '{LOT_HEADER}'",
        )
        .groupBy(
            *BLOCK_KEY,
            "header_id",
            "opens_lot",
            "_bank",
            "_folio",
            *to_aliased_columns(lot_header=_LOT_HEADER_TEXT),
        )
        .agg(
            *to_aliased_columns(lines="count(*)", first_id="min(id)", last_id="max(id)")
        )
    )
    blocks = by_header.groupBy(BLOCK_KEY).agg(
        *to_aliased_columns(
            lines="sum(lines)",
            first_line="min_by(lot_header, first_id)",
            last_bank="max_by(_bank, if(_bank IS NULL, NULL, last_id))",
            last_folio="max_by(_folio, if(_folio IS NULL, NULL, last_id))",
            headers="sort_array(collect_list(if(header_id IS NULL, NULL, struct(header_id, opens_lot))))",
        )
    )
    return with_columns(
        with_columns(
            blocks,
            lot_places="array_compact(transform(headers, (line, n) -> if(line.opens_lot, n, NULL)))",
        ),
        lots="size(lot_places)",
        employers="size(headers) - size(lot_places)",
        employers_at_lot="transform(lot_places, (place, earlier_lots) -> place - earlier_lots)",
    )


def _with_state_changes(lines: DataFrame) -> DataFrame:
    """Add each line's update to the bank and folio state: null keeps the value, and an empty string clears it."""

    def build_change_expr(record_type: str, field_name: str) -> str:
        value = (
            f"coalesce(trim({slice_of('resto', LAYOUTS[record_type][field_name])}), '')"
        )
        return f"CASE tp_mov WHEN '{LOT_HEADER}' THEN '' WHEN '{record_type}' THEN {value} END"

    return with_columns(
        lines,
        _bank=build_change_expr(BANK_HEADER, "origin_entity"),
        _folio=build_change_expr(EMPLOYER_HEADER, "folio"),
    )


def _file_header_exprs(header_column: str) -> dict[str, str]:
    layout = LAYOUTS[LOT_HEADER]
    return {
        "transfer_date": value_of(header_column, layout["record_date"]),
        "day_seq": value_of(header_column, layout["record_seq"]),
    }
