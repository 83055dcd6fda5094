"""Cluster members that are linked, directly or transitively, by shared values.

Connected components are computed with the alternating large-star and small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and in practice the number
of iterations is logarithmic in the length of the longest path. Neighbourhoods are aggregated with ``min`` and
joined back instead of being collected into lists, so high-degree values and members are handled safely.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from settlemill.functions.sql import to_aliased_columns
from settlemill.operators.joins import attach
from settlemill.storage import Scratch, materialize


def find_cluster_roots(
    links: DataFrame, member_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Return ``member_col`` and ``root``, the smallest member of the cluster, for every non-root member.

    Members are linked if they have rows in ``links`` that match on ``link_cols``. Each is connected to the
    smallest member with the same value, so a value shared by n members yields n - 1 edges rather than all pairs.
    """
    members = links.selectExpr(f"{member_col} AS node", *link_cols).distinct()
    min_members = (
        members.groupBy(*link_cols)
        .agg(*to_aliased_columns(lesser="min(node)", holders="count(*)"))
        .filter("holders > 1")
    )
    edges = (
        attach(members, min_members, link_cols)
        .filter("node != lesser")
        .select("node", "lesser")
    )
    return find_component_roots(edges).toDF(member_col, "root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must point from a ``node`` to a smaller one, ``lesser``. Root nodes are omitted from the result.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Local minima have no outgoing edge, so they are omitted."""
    return edges.groupBy("node").agg(*to_aliased_columns(least="min(lesser)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "lesser")
    return attach(edges, min_neighbours, ["lesser"], "left").selectExpr(
        "node", "coalesce(least, lesser) AS lesser"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        attach(edges, _find_min_neighbours(edges), ["node"])
        .selectExpr("if(lesser = least, node, lesser) AS node", "least AS lesser")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, lesser, 0) AS (node, outgoing)")
    return (
        endpoints.groupBy("node")
        .agg(*to_aliased_columns(degree="count(*)", outgoing="sum(outgoing)"))
        .filter("outgoing > 0 AND degree > 1")
        .isEmpty()
    )
