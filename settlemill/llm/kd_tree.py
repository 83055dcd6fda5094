"""A KD-tree over one shard of vectors, with batched best-first search.

Each internal node splits its points at the median of the dimension with the largest spread, and every node stores
a tight bounding box (Friedman, Bentley and Finkel, 1977). The tree is complete: the children of node i are 2 i + 1
and 2 i + 2. A bounding box gives an upper bound on the scores of its points, so each query expands the node with the
highest bound and stops when that bound falls below its current kth best score (Hjaltason and Samet, 1999). Higher
scores are better, so distances are negated.
"""

import math
from collections.abc import Mapping

import numpy as np

METRICS = ("inner_product", "euclidean")


def build_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int
) -> dict[str, np.ndarray]:
    """Build a KD-tree as flat arrays. ``leaf_size`` is the maximum points per leaf and must be at least 2."""
    num_leaves = 2 ** math.ceil(math.log2(max(len(ids) / leaf_size, 1)))
    num_nodes = 2 * num_leaves - 1 if len(ids) else 0
    order = np.arange(len(ids))
    ranges = np.tile([0, len(ids)], (num_nodes, 1))
    low, high = np.empty((2, num_nodes, points.shape[1]), points.dtype)
    for node in range(num_nodes):
        start, stop = ranges[node]
        node_points = points[order[start:stop]]
        low[node], high[node] = node_points.min(axis=0), node_points.max(axis=0)
        if node < num_leaves - 1:
            middle = len(node_points) // 2
            split_dim = (high[node].astype(float) - low[node]).argmax()
            order[start:stop] = order[start:stop][
                np.argpartition(node_points[:, split_dim], middle)
            ]
            ranges[2 * node + 1 : 2 * node + 3] = [start, start + middle], [
                start + middle,
                stop,
            ]
    arrays = {
        "ids": ids[order],
        "points": points[order],
        "ranges": ranges,
        "low": low,
        "high": high,
    }
    return {name: values.ravel() for name, values in arrays.items()}


class TopKSearch:
    """Track the running top-k ``scores`` and ``ids`` for a batch of queries, ordered best first.

    Each query starts with k placeholders set to its (score, ID) pair in ``thresholds``, which a match must outrank.
    Matches are ranked by descending score, with ties broken by ascending ID. A query never matches its own ID.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: tuple[np.ndarray, np.ndarray],
        k: int,
        metric: str,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._metric = metric
        self.scores = np.repeat(thresholds[0].astype(queries.dtype)[:, None], k, axis=1)
        self.ids = np.repeat(thresholds[1][:, None], k, axis=1)
        self.points_scored = 0

    def visit(self, tree: Mapping[str, np.ndarray]) -> None:
        """Search one tree and update the top-k matches. Each active query expands its best node per iteration."""
        ranges = tree["ranges"].reshape(-1, 2)
        if not len(ranges):
            return
        points, low, high = (
            tree[name].reshape(-1, self._queries.shape[1]).astype(self._queries.dtype)
            for name in ("points", "low", "high")
        )
        active = np.arange(len(self._queries))
        frontier = np.full((len(active), len(ranges)), -np.inf, self._queries.dtype)
        frontier[:, 0] = self._bound(self._queries, low[0], high[0])
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            may_improve = (bounds > -np.inf) & (bounds >= self.scores[active, -1])
            active = active[may_improve]
            nodes = nodes[may_improve]
            frontier[active, nodes] = -np.inf

            is_internal = nodes < len(ranges) // 2
            expand_rows = active[is_internal]
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[expand_rows, children] = self._bound(
                    self._queries[expand_rows], low[children], high[children]
                )
            if not is_internal.all():
                self._scan(
                    active[~is_internal],
                    ranges[nodes[~is_internal]],
                    tree["ids"],
                    points,
                )

    def _bound(
        self, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each query's maximum possible score within the corresponding bounding box."""
        if self._metric == "inner_product":
            return np.maximum(queries * low, queries * high).sum(axis=-1)
        return -np.square(queries - np.clip(queries, low, high)).sum(axis=-1)

    def _score(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self._metric == "inner_product":
            return queries @ points.T
        return -np.stack([np.square(query - points).sum(axis=-1) for query in queries])

    def _scan(
        self,
        rows: np.ndarray,
        leaf_ranges: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
    ) -> None:
        """Score each query indexed by ``rows`` against the points in its leaf and update its top-k matches."""
        leaf_sizes = leaf_ranges[:, 1] - leaf_ranges[:, 0]
        scores = np.full((len(rows), leaf_sizes.max()), -np.inf, points.dtype)
        for start, stop in set(map(tuple, leaf_ranges.tolist())):
            leaf_rows = np.flatnonzero(leaf_ranges[:, 0] == start)
            scores[leaf_rows, : stop - start] = self._score(
                self._queries[rows[leaf_rows]], points[start:stop]
            )
        self.points_scored += int(leaf_sizes.sum())

        may_improve = scores.max(axis=1) >= self.scores[rows, -1]
        rows = rows[may_improve]
        scores = scores[may_improve]
        candidate_ids = ids.take(
            leaf_ranges[may_improve, :1] + np.arange(scores.shape[1]), mode="clip"
        )
        scores[candidate_ids == self._query_ids[rows, None]] = -np.inf
        scores = np.hstack([self.scores[rows], scores])
        candidate_ids = np.hstack([self.ids[rows], candidate_ids])
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(candidate_ids, top_k, 1)
