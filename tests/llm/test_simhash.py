import random

import numpy as np
import pytest
import xxhash

from settlemill.llm.simhash import (
    BUCKET_SIZE,
    assign_buckets,
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_components,
)
from settlemill.settings import overridden
from settlemill.storage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def fingerprint(text, shingle_words=4):
    words = words_of(text, lower=True)
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def find_pairs_within_distance(values, distance):
    return [
        (a, b)
        for a in range(len(values))
        for b in range(a)
        if (values[a] ^ values[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize(("shingle_words", "distance"), [(4, 4), (2, 0), (1, 7)])
def test_fingerprints_and_components_match_brute_force(spark, shingle_words, distance):
    rng = random.Random(9)
    texts = [generate_prose(rng, rng.randrange(1, 400)) for _ in range(80)]
    for _ in range(120):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "other"
        texts.append(rng.choice([" ", "\t "]).join(words).upper())
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        generate_prose(rng, 20_000) + "x" * 2_000_000,
    ]
    values = [fingerprint(text, shingle_words) for text in texts]
    rows = sorted(
        simhash_components(documents(spark, texts), shingle_words, distance).collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == values
    assert [row.component_id for row in rows] == find_connected_components(
        len(texts), find_pairs_within_distance(values, distance)
    )
    assert len({row.component_id for row in rows}) < len(set(values)) or distance == 0


@pytest.mark.parametrize("bucket_size", [40, 10_000])
def test_skewed_buckets_preserve_connected_components(spark, bucket_size):
    rng = random.Random(10)

    def flip_random_bits(value, bits, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(bits, num_flips))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(chain[-1], range(64), 5 if step % 20 == 0 else 4))
    values = {
        flip_random_bits(centre, range(40, 64), rng.randrange(12)) for _ in range(500)
    } | {*chain}
    values = rng.sample(sorted(values), len(values))
    nodes_df = table(
        spark,
        "node long, fingerprint long",
        [(node, value - 2**63) for node, value in enumerate(values)],
    )
    with Scratch(spark) as scratch:
        edges = find_near_duplicate_edges(nodes_df, 4, bucket_size, scratch).collect()
    assert find_connected_components(len(values), edges) == find_connected_components(
        len(values), find_pairs_within_distance(values, 4)
    )
    assert bucket_size == 40 or len(edges) < 5 * len(values) < len(
        find_pairs_within_distance(values, 4)
    )


def test_many_near_duplicates_are_clustered_exactly_across_arrow_batches(spark):
    rng = np.random.default_rng(11)
    bit_weights = rng.normal(0, 17, 64) + rng.normal(0, 6, (8000, 64))
    values = rng.permutation(
        np.unique(np.packbits(bit_weights > 0, axis=1).view(np.uint64))
    )
    nodes_df = table(
        spark, "node long, fingerprint long", enumerate(values.view(np.int64).tolist())
    )
    expected = np.arange(len(values))
    for value in values:
        neighbour_labels = expected[np.bitwise_count(values ^ value) <= 4]
        expected[np.isin(expected, neighbour_labels)] = neighbour_labels.min()
    with Scratch(spark) as scratch, overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}
    ):
        edges = find_near_duplicate_edges(nodes_df, 4, BUCKET_SIZE, scratch).collect()
    assert find_connected_components(len(values), edges) == expected.tolist()
    assert 10 < len(set(expected)) < len(values) / 2 and len(edges) < 5 * len(values)


def test_single_split_halves_bucket_despite_low_variance_bits(spark):
    dense_values = [
        sum((number >> i & 1) << 10 * i for i in range(7)) for number in range(128)
    ]
    values = dense_values + [1 << bit for bit in range(63) if 1 <= bit % 10 <= 5]
    nodes_df = table(spark, "node long, fingerprint long", enumerate(values))
    with Scratch(spark) as scratch:
        bucket_sizes_df = (
            assign_buckets(nodes_df, 4, 100, scratch).groupBy("bucket").count()
        )
        max_size, total_rows = bucket_sizes_df.selectExpr(
            "max(count)", "sum(count)"
        ).first()
    assert max_size <= 100 and 5 * len(values) < total_rows <= 5 * 5 * len(values)


def test_deduplication_keeps_one_row_per_component_with_edge_case_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (2, " "),
        (9, "other"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows),
        "id",
        "fingerprint",
        "component_id",
        "place",
    )
    actual = to_multiset(simhash_components(docs_df).drop("fingerprint"))
    assert actual == {
        (5, 5): 2,
        (7, 5): 1,
        (None, 5): 1,
        (None, None): 1,
        (3, 2): 1,
        (2, 2): 1,
        (9, 9): 1,
    }
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [2, 5, 9]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
