"""Union-find within a task, and distributed connected components for larger edge tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize, materialize_with_metrics

LINK_SCHEMA = "node long, root long"

_MAX_BUFFERED_LINKS = 1_000_000


class DisjointSets:
    """Vectorized union-find over the integer array `nodes`, addressed by index into that array."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self._nodes))

    def labels(self) -> np.ndarray:
        """Return a label per index; labels are equal exactly when the nodes are in the same set."""
        return self._parents[self._places]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of indices, keeping the smaller node as the root."""
        left = self._places[left]
        right = self._places[right]
        while (disjoint := self._parents[left] != self._parents[right]).any():
            left = self._parents[left[disjoint]]
            right = self._parents[right[disjoint]]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents

    def links(self) -> pa.Table:
        """Return each non-root node with its root, the smallest node in its set."""
        roots = self._nodes[self._parents]
        return pa.table({"node": self._nodes, "root": roots}).filter(
            roots != self._nodes
        )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    In each iteration, tasks reduce their links to a spanning forest with union-find, then pointer
    jumping moves every node to its root's root. Paths shrink geometrically, and each iteration is
    materialized. A task emits each node once, so a high-degree node reaches the next iteration at
    most once per task.
    """
    while True:
        partitioned = (
            links.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest = materialize(
            partitioned.mapInArrow(_build_spanning_forests, LINK_SCHEMA), "trees"
        )
        roots = forest.groupBy("node").agg(
            F.min("root"), F.max("root") != F.min("root")
        )
        roots, root_metrics = materialize_with_metrics(
            roots.toDF("node", "root", "torn"), "roots", torn=count_if("torn")
        )
        next_roots = roots.select(col("node").alias("root"), col("root").alias("next"))
        joined, jump_metrics = materialize_with_metrics(
            lookup_join(forest, next_roots, "root"), "links", n=count("next")
        )
        if not root_metrics["torn"] and not jump_metrics["n"]:
            return roots.drop("torn")
        links = joined.select("node", coalesce("next", "root").alias("root"))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_LINKS:
            yield from _union_link_batches(buffer)
            buffer = []
    if buffer:
        yield from _union_link_batches(buffer)


def _union_link_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    links = pa.Table.from_batches(batches)
    sets = DisjointSets(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    )
    sets.unite(np.arange(len(links)), np.arange(len(links)) + len(links))
    return sets.links().to_batches()
