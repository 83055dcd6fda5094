"""Compare order-dependent operators with pure-Python reference implementations across block sizes."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from settlemill.operators.blocks import (
    BLOCK_LINES_SETTING,
    take_first_lines,
    with_next,
    with_previous,
)
from settlemill.operators.carry import compute_block_start_state, forward_fill
from settlemill.operators.feed import Feed
from settlemill.operators.numbering import add_row_numbers
from tests.support import (
    make_arrow_table,
    to_multiset,
    line,
    make_lot,
    number_lines,
    create_session,
)


def generate_random_lines():
    rng = random.Random(5)
    choices = [line("00"), ("01", None), ("2", "x"), (None, None), *[line("03")] * 6]
    choices += [line("01", origin_entity=bank) for bank in (1, "2", "")] + [
        line("02", folio=n) for n in (1, 2, 3, "")
    ]
    rows = []
    for name in ("a.csv", "b.csv", "c.csv"):
        lines = [line("00", record_date=20240116), *rng.choices(choices, k=149)]
        rows += [
            (name, id_, *fields)
            for id_, fields in zip(
                sorted(rng.sample(range(-50, 250), 150)), lines, strict=True
            )
        ]
    return rows


def group_by_file(rows):
    return [list(lines) for _, lines in groupby(rows, key=lambda row: row[0])]


def compute_expected_forward_fill(lines):
    lot_no = 0
    for row_no, (file_name, id_, record_type, record) in enumerate(lines, start=1):
        if record_type == "00":
            lot_no = lot_no + 1
            group_no = 0
            bank = None
            folio = None
        elif record_type == "01":
            bank = (record or "")[6:9].strip() or None
        elif record_type == "02":
            group_no = group_no + 1
            folio = record[30:36].strip() or None
        yield file_name, id_, row_no, lot_no, group_no, bank, folio


@pytest.fixture(params=[1, 4, 30, 10_000])
def lines(request, spark):
    shuffled = random.Random(1).sample(generate_random_lines(), 450)
    session = create_session(spark, {BLOCK_LINES_SETTING: request.param})
    return session.createDataFrame(make_arrow_table("feed_lines", shuffled))


def test_forward_fill(lines):
    filled_df = forward_fill(lines, compute_block_start_state(lines))
    expected = Counter(
        row
        for file_rows in group_by_file(generate_random_lines())
        for row in compute_expected_forward_fill(file_rows)
    )
    assert (
        to_multiset(
            filled_df.select(
                "file_name",
                "id",
                "row_no",
                "lot_no",
                "group_no",
                "bank",
                "carried_folio",
            )
        )
        == expected
    )


def test_lead_and_lag(lines):
    expected_pairs = Counter(
        (a[0], a[1], b[1])
        for file_rows in group_by_file(generate_random_lines())
        for a, b in pairwise(file_rows)
    )
    assert (
        to_multiset(
            with_next(lines, "id")
            .selectExpr("file_name", "id", "next.id AS after")
            .dropna()
        )
        == expected_pairs
    )
    assert (
        to_multiset(
            with_previous(lines, "id")
            .selectExpr("file_name", "previous.id AS before", "id")
            .dropna()
        )
        == expected_pairs
    )


def test_take_first_lines(lines):
    expected = Counter(
        (*row, n)
        for file_rows in group_by_file(generate_random_lines())
        for n, row in enumerate(file_rows[:41], start=1)
    )
    assert to_multiset(take_first_lines(lines, 41)) == expected


@pytest.mark.parametrize("shared", [False, True])
def test_accepts_only_files_starting_with_dated_lot_header(spark, shared):
    rows = (
        number_lines("sound.csv", make_lot())
        + number_lines("other.txt", make_lot())
        + number_lines("headless.csv", make_lot()[1:] + make_lot())
    )
    rows += number_lines("undated.csv", make_lot(day=20240230) + make_lot())
    rows += [
        *number_lines("unnumbered.csv", make_lot()),
        ("unnumbered.csv", None, "03", "x"),
    ]
    feed = Feed(spark.createDataFrame(make_arrow_table("feed_lines", rows)))
    feed = feed.shared() if shared else feed
    assert [row.file_name for row in feed.files.collect()] == ["sound.csv"]
    assert {row.file_name for row in feed.rejected_files.collect()} == {
        "headless.csv",
        "undated.csv",
        "unnumbered.csv",
    }


def test_row_numbers_are_consecutive_across_range_partitions_with_ties(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(0, 3000, 1, 6).selectExpr("if(id % 3 = 0, id, 1500) AS value")
    values = sorted(id_ if id_ % 3 == 0 else 1500 for id_ in range(3000))
    assert sorted(add_row_numbers(df, ["value"], "n").collect()) == list(
        enumerate(values, start=1)
    )


def test_row_numbers_restart_per_group_when_groups_span_range_partitions(spark):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(0, 1000, 1, 6).selectExpr("least(id div 10, 30) AS group", "id")
    numbered_rows = add_row_numbers(df, ["id"], "n", per=["group"]).collect()
    assert len(numbered_rows) == 1000 and all(
        n == id_ - 10 * group + 1 for n, group, id_ in numbered_rows
    )
