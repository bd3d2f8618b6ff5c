"""A KD-tree for exact maximum inner product search over integer vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_MIN_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Node:
    """A tree node: matrix row indices, their bounding box, and two children unless it is a leaf."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...]

    @classmethod
    def over(
        cls, points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
    ) -> Node:
        """Build a tree by median splits on the widest axis, with at most `leaf_size` rows per leaf."""
        rows = np.arange(len(points)) if rows is None else rows
        node_points = points[rows]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        if len(rows) <= leaf_size:
            return cls(rows, low, high, ())
        mid = len(rows) // 2
        partitioned = rows[np.argpartition(node_points[:, np.argmax(high - low)], mid)]
        children = (
            cls.over(points, leaf_size, child_rows)
            for child_rows in np.split(partitioned, [mid])
        )
        return cls(rows, low, high, tuple(children))

    def leaves(self) -> Iterator[Node]:
        """Yield the leaf nodes of this subtree."""
        if not self.halves:
            yield self
        for child in self.halves:
            yield from child.leaves()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the bounding box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


class TopK:
    """The running top `k` rows for each query, ordered by score descending, then row ascending.

    Unfilled slots hold the query's minimum score and the sentinel row index `vacant`.
    """

    def __init__(self, min_scores: np.ndarray, k: int, vacant: int) -> None:
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.rows = np.full((len(min_scores), k), vacant)
        self.compared = 0

    def offer(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge a `queries` by `rows` score matrix into the top k, where `mask` is true."""
        self.compared += scores.size
        kth_scores = self.scores[queries, -1:]
        kth_rows = self.rows[queries, -1:]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (rows < kth_rows))
        query_idx, row_idx = np.nonzero(is_better & mask)
        updated = queries[np.flatnonzero(np.bincount(query_idx))]
        k = self.rows.shape[1]
        all_queries = np.concatenate([np.repeat(updated, k), queries[query_idx]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query_idx, row_idx]]
        )
        all_rows = np.concatenate([self.rows[updated].ravel(), rows[row_idx]])
        order = np.lexsort((all_rows, ~all_scores, all_queries))
        best = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.rows[updated] = all_scores[best], all_rows[best]


def best_first_search(
    tree: Node,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopK,
) -> None:
    """Update `top_k` with each query's best-scoring points, excluding those with its own id.

    The queries traverse the tree as a batch, highest upper bound first. A branch is pruned for a
    query as soon as its bound falls below that query's current kth best score.
    """
    tie_breaker = count()
    heap = [(0, next(tie_breaker), tree, np.arange(len(queries)), tree.bounds(queries))]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= top_k.scores[active, -1]]
        if not len(active):
            continue
        active_queries = queries[active]
        for child in node.halves:
            bounds = child.bounds(active_queries)
            heapq.heappush(
                heap, (-bounds.max(), next(tie_breaker), child, active, bounds)
            )
        if not node.halves:
            scores = (active_queries @ points[node.rows].T).astype(np.int64)
            top_k.offer(
                active, node.rows, scores, query_ids[active, None] != ids[node.rows]
            )
