import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from settlemill.llm.packing import (
    SEQUENCE_COSTS,
    best_fit,
    fill_sequences,
    pack_best_fit,
)
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import to_multiset

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def run_packing(spark, rows, costs=COSTS, partitions=3, **options):
    docs = add_conflicting_columns(
        table(spark, "doc_id long, words long", rows, partitions),
        "size",
        "id",
        "length",
        "count",
    )
    return pack_best_fit(docs, F.col("words"), costs, **options)


def assert_valid_packing(pieces, rows, costs):
    """Assert each token is packed exactly once, with no gaps or oversized sequences, and return the total capacity."""
    by_copy = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_copy[piece.doc_id, piece.size, piece.copy].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert Counter(key[:2] for key in by_copy) == Counter(
        (doc_id, max(size or 0, 0)) for doc_id, size in rows
    )
    for (_, size, _), group in by_copy.items():
        starts = range(0, max(size, 1), max(costs))
        assert sorted((piece.start, piece.length) for piece in group) == [
            (start, min(max(costs), size - start)) for start in starts
        ]
    assert all(piece.length == 0 for piece in by_sequence.pop(None, []))
    for group in by_sequence.values():
        used = 0
        for piece in sorted(group, key=lambda piece: piece.offset):
            assert piece.offset == used
            used += piece.length
        assert {piece.capacity for piece in group} == {
            min(length for length in costs if length >= used)
        }
    return sum(group[0].capacity for group in by_sequence.values())


def test_best_fit_prefers_tightest_bin_over_first():
    assert best_fit([10, 13, 3, 6], {16: 1.0}) == (
        [0, 1, 1, 0],
        [0, 0, 13, 10],
        [16] * 4,
    )


def test_best_fit_opens_bins_with_lowest_cost_per_token_and_downsizes_last_bin():
    bins, _, capacities = best_fit([4] * 9, COSTS)
    assert list(zip(bins, capacities)) == [(0, 16)] * 4 + [(1, 16)] * 4 + [(2, 8)]
    assert best_fit([4] * 8, COSTS | {32: 20.0})[2] == [32] * 8


def test_best_fit_downsizes_partially_filled_bins():
    assert best_fit([9, 9, 9], {10: 14.0, 16: 16.0}) == (
        [0, 1, 2],
        [0, 0, 0],
        [10, 10, 10],
    )


def test_sharded_packing_has_high_utilization_and_is_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, int(rng.lognormvariate(5.7, 1.1)) if doc_id % 3 else 700)
        for doc_id in range(6000)
    ]
    pieces = run_packing(spark, rows, SEQUENCE_COSTS, shard_pieces=1000).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 7
    assert (
        sum(size for _, size in rows)
        / assert_valid_packing(pieces, rows, SEQUENCE_COSTS)
        > 0.98
    )
    assert to_multiset(
        run_packing(spark, rows[::-1], SEQUENCE_COSTS, 5, shard_pieces=1000)
    ) == Counter(map(tuple, pieces))


def test_handles_edge_case_rows(spark):
    rows = [(1, 5), (1, 5), (1, 6), (None, 7), (None, 7), (2, None), (3, 0), (4, -2)]
    rows += [(5, 32), (6, 33), (2**62 + 1, 9999)]
    assert_valid_packing(run_packing(spark, rows).collect(), rows, COSTS)
    assert run_packing(spark, []).collect() == []
    with pytest.raises(ValueError):
        run_packing(spark, rows, {0: 1.0})


def test_documents_can_be_reconstructed_from_filled_sequences(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choices(range(999), k=rng.randrange(1, 90)))
        for doc_id in range(60)
    ]
    rows += [
        rows[0],
        (70, [1, 2]),
        (70, [2, 1]),
        (None, [3]),
        (None, [4]),
        (71, None),
        (72, []),
        (73, [*range(5000)]),
    ]
    docs = add_conflicting_columns(
        table(spark, "doc_id long, ids array<int>", rows),
        "key",
        "tokens",
        "id",
        "copy",
        "start",
    )
    plan = pack_best_fit(docs, F.size("ids"), COSTS, shard_pieces=50)
    by_copy = defaultdict(dict)
    for sequence in fill_sequences(plan, docs, F.col("ids")).collect():
        assert (
            sum(piece.length for piece in sequence.pieces)
            == len(sequence.tokens)
            <= sequence.capacity
        )
        for piece in sequence.pieces:
            by_copy[piece.id, piece.copy][piece.start] = sequence.tokens[
                piece.offset : piece.offset + piece.length
            ]
    actual = Counter(
        (key[0], *(token for start in sorted(pieces) for token in pieces[start]))
        for key, pieces in by_copy.items()
    )
    assert actual == Counter((doc_id, *ids) for doc_id, ids in rows if ids)
    assert fill_sequences(plan.limit(0), docs.limit(0), F.col("ids")).collect() == []
