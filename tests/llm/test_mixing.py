import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from settlemill.llm.mixing import (
    allocate_length_quotas,
    mix_to_weights,
    nearest_subset_sum,
    repeat_copies,
)
from settlemill.llm.queries import cyclic_weights
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import to_multiset, create_session

SCHEMA = "doc_id long, source string, words long"


def totals(rows):
    tokens_by_source = Counter()
    for row in rows:
        tokens_by_source[row.source] += row.taken
    return dict(tokens_by_source)


@pytest.mark.parametrize("seed", range(40))
def test_nearest_subset_sum_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 60, 4)
    counts = rng.integers(0, 6, 4)
    budget = int(rng.integers(0, sizes @ counts + 5))
    subset_sums = [
        sizes @ choice
        for choice in itertools.product(*(range(count + 1) for count in counts))
    ]
    selected_counts = nearest_subset_sum(sizes, counts, budget)
    assert (selected_counts <= counts).all()
    assert sizes @ selected_counts == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_length_quotas_meet_large_budget_exactly_and_preserve_length_distribution():
    rng = np.random.default_rng(1)
    sizes = np.arange(5000, 2, -1)
    counts = rng.integers(10**5, 10**6, 4998)
    budget = int(0.37 * (sizes @ counts))
    quotas = allocate_length_quotas(
        sizes, counts, rng.random(len(sizes)), budget, fitted=1 << 16
    )
    assert sizes @ quotas == budget and quotas / counts == pytest.approx(0.37, abs=0.01)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"tiny": 10, "small": 100, None: 890, "unweighted": 0}
    rows = [
        (len(str(source)) * 1000 + n, source, 10)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs = table(spark, SCHEMA, [*rows, (1, "unweighted", 500)])
    mixed_rows = mix_to_weights(
        docs, {"tiny": 2, "small": 1, None: 1}, F.col("words"), budget=1000
    ).collect()
    expected = {"tiny": 30, "small": 300, None: 670, "unweighted": 0}
    assert (
        {row.source: row.target for row in mixed_rows} == expected == totals(mixed_rows)
    )
    assert {row.copies for row in mixed_rows if row.source is None} == {0, 1}


def test_mix_meets_targets_and_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (n, "hot", 50) if n % 3 == 0 else (n, rng.choice("abc"), rng.randrange(1, 400))
        for n in range(3000)
    ]

    def run_mix(partitions, seed=0):
        docs = table(
            create_session(spark, {"spark.sql.shuffle.partitions": partitions}),
            SCHEMA,
            rows,
            partitions,
        )
        weights = {"hot": 1, "a": 1, "b": 3, "c": 7}
        return sorted(
            mix_to_weights(
                docs, weights, F.col("words"), 360_000, seed=seed, fitted_tokens=2000
            ).collect()
        )

    baseline = run_mix(1)
    assert totals(baseline) == {"hot": 30_000, "a": 30_000, "b": 90_000, "c": 210_000}
    assert all(row.taken == row.copies * row.words for row in baseline)
    assert {row.copies for row in baseline if row.source == "c"} == {1, 2}
    assert run_mix(16) == baseline != run_mix(1, seed=1)


def test_mix_handles_edge_case_rows_and_conflicting_column_names(spark):
    rows = [(1, "a", 5)] * 4 + [
        (None, None, 7),
        (2, "b", None),
        (3, "b", -1),
        (4, "c", 3_000_000),
        (5, "c", 1),
    ]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, rows), "size", "target", "rank", "lane", "draw", "rows"
    )
    mixed_df = mix_to_weights(
        docs, {"a": 10, None: 14, "b": 1, "c": 6}, F.col("words"), budget=30
    )
    assert totals(mixed_df.collect()) == {"a": 10, None: 14, "b": 0, "c": 1}
    assert to_multiset(repeat_copies(mixed_df).select("doc_id", "rank")) == {
        (1, "mine"): 2,
        (None, "mine"): 2,
        (5, "mine"): 1,
    }
    assert mix_to_weights(docs.limit(0), {}, F.col("words")).collect() == []


def test_copies_are_capped_when_budget_exceeds_capacity(spark):
    docs = table(spark, SCHEMA, [(1, "a", 5), (2, "b", 9)])
    assert [
        row.copies
        for row in mix_to_weights(
            docs, {"a": 1, "b": 1}, F.col("words"), 1000
        ).collect()
    ] == [3, 3]


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark,
        "source string",
        [(name,) for name in ["s2", None, "s10", "😀", "\uffff", "S", "s2"]],
    )
    assert dict(cyclic_weights(docs).collect()) == {
        "S": 1,
        "s10": 2,
        "s2": 3,
        "\uffff": 1,
        "😀": 2,
        None: 3,
    }
