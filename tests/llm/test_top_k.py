from itertools import zip_longest

import numpy as np
import pytest

from settlemill.llm.kd_tree import METRICS, TopKSearch, build_tree
from settlemill.llm.top_k import exact_top_k
from tests.llm.corpus import table, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(rows, queries, k, metric="inner_product"):
    def score(a, b):
        return sum(
            x * y if metric == "inner_product" else -((x - y) ** 2)
            for x, y in zip_longest(a, b, fillvalue=0)
        )

    results = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_nodes_split_at_median_and_have_tight_bounding_boxes():
    points = np.random.default_rng(18).integers(-50, 50, (101, 3)) * [1, 9, 1]
    tree = build_tree(np.arange(101), points, leaf_size=7)
    tree_points = tree["points"].reshape(-1, 3)
    ranges = tree["ranges"].reshape(-1, 2)
    assert (tree_points == points[tree["ids"]]).all() and ranges[1:3].tolist() == [
        [0, 50],
        [50, 101],
    ]
    assert (
        tree_points[:50, 1].max() <= tree_points[50:, 1].min()
        and np.diff(ranges[len(ranges) // 2 :]).max() == 7
    )
    for (start, stop), low, high in zip(
        ranges, tree["low"].reshape(-1, 3), tree["high"].reshape(-1, 3), strict=True
    ):
        assert (tree_points[start:stop].min(axis=0) == low).all() and (
            tree_points[start:stop].max(axis=0) == high
        ).all()


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_box_pruning_improves_with_kth_score_from_earlier_trees(metric):
    rng = np.random.default_rng(19)
    trees = [
        build_tree(np.arange(4000) + 4000 * n, rng.normal(size=(4000, 3)), 16)
        for n in range(5)
    ]
    search = TopKSearch(
        np.full(50, -1),
        rng.normal(size=(50, 3)),
        (np.full(50, -np.inf), np.zeros(50, int)),
        5,
        metric,
    )
    scored_per_tree = []
    for tree in trees:
        search.visit(tree)
        scored_per_tree.append(search.points_scored - sum(scored_per_tree))
    assert scored_per_tree[-1] < 0.8 * scored_per_tree[0] < 0.05 * 50 * 4000


@pytest.mark.parametrize("metric", METRICS)
def test_three_round_search_with_ties_and_duplicates_matches_brute_force(spark, metric):
    rng = np.random.default_rng(20)
    rows = [
        (n - 100, [2] * 5 if n % 3 == 0 else rng.integers(-3, 4, 5).tolist())
        for n in range(900)
    ]
    vectors_df = table(spark, SCHEMA, rows)
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        metric,
        shard_size=40,
        block_size=32,
        leaf_size=4,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        rows, [row for row in rows if row[0] % 10 == 0], 5, metric
    )


def test_handles_scores_beyond_double_precision_and_empty_shards(spark):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (2**63 - 1, [-(2**30)]),
        (5, []),
    ]
    vectors_df = table(spark, SCHEMA, rows)
    assert sorted(
        exact_top_k(vectors_df, vectors_df, 9, shard_size=1).collect()
    ) == brute_force_top_k(rows, rows, 9)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [2.0]), (3, [0.0] * 5000), (4, [0.5, -1.0])]
    edge_case_rows = [
        valid_rows[0],
        (None, [9.0]),
        (5, None),
        (6, [None, 9.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    vectors_df = table(
        spark, "vec_id int, embedding array<float>", valid_rows + edge_case_rows
    )
    vectors_df = add_conflicting_columns(vectors_df, "id", "score", "rank", "shard")
    assert sorted(
        exact_top_k(vectors_df, vectors_df, 2).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 2)
    assert exact_top_k(vectors_df.limit(0), vectors_df, 2).collect() == []
    assert exact_top_k(vectors_df, vectors_df.limit(0), 2).collect() == []
