"""Lazy and materialized access to the records of accepted feed files."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame

from settlemill.functions.names import is_feed_name
from settlemill.functions.sql import with_columns, is_in
from settlemill.layouts import HEADER_TYPES, RECORD_TYPES
from settlemill.operators.blocks import BLOCK_KEY, assign_blocks, assign_bundles
from settlemill.operators.carry import (
    IS_ACCEPTED,
    compute_block_start_state,
    forward_fill,
    extract_file_headers,
)
from settlemill.operators.joins import attach
from settlemill.operators.records import decode
from settlemill.storage import Scratch


class Feed:
    """Lazy views of feed lines (``file_name``, ``id``, ``tp_mov``, ``resto``).

    Each view rescans the lines but shuffles only the requested record types and columns, which suits jobs that
    need one or two record types. ``place`` lists the columns that identify a forward-filled line's block and bundle.
    """

    def __init__(self, lines: DataFrame, scratch: Scratch | None = None):
        self.lines = lines.filter(is_feed_name("file_name"))
        self.scratch = scratch or Scratch(lines.sparkSession)
        self.place = ["block"]
        self._openings: DataFrame | None = None

    @property
    def is_bundled(self) -> bool:
        """Whether ``openings`` and forward-filled lines have a ``bundle`` column."""
        return "bundle" in self.place

    @cached_property
    def headers(self) -> DataFrame:
        """``file_name``, ``transfer_date`` and ``day_seq`` of every feed file, accepted or not."""
        files = (
            extract_file_headers(self.lines)
            if self._openings is None
            else self._openings.filter("lines_before = 0")
        )
        return files.select("file_name", "transfer_date", "day_seq")

    @cached_property
    def files(self) -> DataFrame:
        """The ``headers`` of the files whose records this feed returns."""
        return self.headers.filter(IS_ACCEPTED)

    @property
    def rejected_files(self) -> DataFrame:
        """The ``file_name`` of feed files that have lines but are not accepted."""
        return self.headers.filter(f"NOT {IS_ACCEPTED}").select("file_name")

    @property
    def openings(self) -> DataFrame:
        """The materialized first pass of the forward fill: one row per block, with its start state."""
        return self.shared()._openings

    def reusable(self, view: DataFrame) -> DataFrame:
        """Materialize a narrow view so it can be reused without rescanning the lines."""
        return self.scratch.keep(view)

    def shared(self) -> Self:
        """Eagerly materialize the small first-pass result of the forward fill so multiple views can share it."""
        if self._openings is None:
            self._openings = self.scratch.keep(compute_block_start_state(self.lines))
        return self

    def records(self, record_types: Sequence[str]) -> DataFrame:
        """Return lines of the given types with their file's header values, for order-independent processing."""
        return attach(
            self.lines.filter(is_in("tp_mov", record_types)), self.files, ["file_name"]
        )

    def carried(
        self,
        record_types: Sequence[str],
        column_exprs: Mapping[str, str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Return lines of the given types with forward-filled header values.

        ``column_exprs`` are decoded and ``where`` is applied before the shuffle, so the raw record is only
        shuffled if the caller reads ``resto`` downstream.
        """
        predicate = f"{is_in('tp_mov', record_types)} AND ({where})"
        lines = with_columns(decode(self.lines, column_exprs), _wanted=predicate)
        required_lines = lines.filter(f"_wanted OR {is_in('tp_mov', HEADER_TYPES)}")
        block_start_state = (
            compute_block_start_state(self.lines)
            if self._openings is None
            else self._openings
        )
        return (
            forward_fill(required_lines, block_start_state)
            .filter("_wanted")
            .drop("_wanted", "row_no")
        )


class MaterializedFeed(Feed):
    """A feed that is forward-filled once and stored partitioned by record type, for jobs that need many types.

    The lines are scanned twice regardless of the number of views. ``choose`` selects which accepted files to
    load; lines from other files are dropped before sorting. Only ``record_types`` are stored; the default is all
    lines, including those of unknown type. ``bundled_by`` holds SQL expressions over ``file_name`` and
    ``transfer_date``; if given, records are joined to payments within bundles of blocks that share those values.
    """

    def __init__(
        self,
        lines: DataFrame,
        scratch: Scratch | None = None,
        choose: Callable[[DataFrame], DataFrame] | None = None,
        record_types: Sequence[str] | None = None,
        bundled_by: Sequence[str] = (),
    ):
        super().__init__(lines, scratch)
        if bundled_by:
            block_start_state = assign_bundles(
                compute_block_start_state(self.lines),
                "lines_so_far - lines_before",
                bundled_by,
            )
            self._openings = self.scratch.keep(block_start_state)
            self.place = ["block", "bundle"]
        self.shared()
        predicate = "true" if record_types is None else is_in("tp_mov", record_types)
        blocks = assign_blocks(
            self.lines.filter(f"{predicate} OR {is_in('tp_mov', HEADER_TYPES)}")
        )
        if choose:
            self.files = self.scratch.keep(choose(self.files))
            blocks = blocks.join(
                self._openings.join(self.files, "file_name", "left_semi"),
                BLOCK_KEY,
                "left_semi",
            )
        filled_lines = (
            forward_fill(blocks, self._openings).filter(predicate).drop("row_no")
        )
        partition_expr = f"if({is_in('tp_mov', RECORD_TYPES)}, tp_mov, 'other')"
        self._stored = self.scratch.keep(
            with_columns(filled_lines, kind=partition_expr), "kind", compact=True
        )

    def stored_lines(self) -> DataFrame:
        """Return all stored lines with their original columns and their file's ``transfer_date``."""
        return self._stored.select(*self.lines.columns, "transfer_date")

    def reusable(self, view: DataFrame) -> DataFrame:
        return view

    def records(self, record_types: Sequence[str]) -> DataFrame:
        return self._stored.filter(is_in("kind", record_types)).drop("kind")

    def carried(
        self,
        record_types: Sequence[str],
        column_exprs: Mapping[str, str] | None = None,
        where: str = "true",
    ) -> DataFrame:
        return decode(self.records(record_types), column_exprs).filter(where)
