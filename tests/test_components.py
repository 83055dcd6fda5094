"""Test connected components against a pure-Python label propagation reference."""

import random

import pyarrow as pa
import pytest

from settlemill.operators.components import find_cluster_roots


def chain():
    members = random.Random(2).sample(range(300), 300)
    return [(members[i + offset], i) for i in range(299) for offset in (0, 1)]


def hub_and_scatter():
    rng = random.Random(3)
    random_edges = [(rng.randrange(520), rng.randrange(400)) for _ in range(450)]
    return [(member, -1) for member in range(500, 900)] + random_edges


def compute_expected_components(edges):
    labels = {member: member for member, _ in edges}
    while True:
        min_labels = {}
        for member, value in edges:
            min_labels[value] = min(min_labels.get(value, member), labels[member])
        updates = {
            member: min_labels[value]
            for member, value in edges
            if min_labels[value] < labels[member]
        }
        if not updates:
            return {member: root for member, root in labels.items() if root != member}
        labels |= updates


@pytest.mark.parametrize("shape", [chain, hub_and_scatter])
def test_cluster_roots_match_reference(spark, shape):
    edges = shape()
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["member", "value"])
    )
    assert sorted(
        find_cluster_roots(edges_df, "member", ["value"]).collect()
    ) == sorted(compute_expected_components(edges).items())
