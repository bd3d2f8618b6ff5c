"""Connected components and community detection on undirected graphs by iterative contraction.

A graph is an edge DataFrame with endpoints `a` and `b`. Each iteration works on a smaller graph
than the previous one and is materialized, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from vigia.operators.joins import fits_in_broadcast, lookup_join
from vigia.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)


def symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each edge in both directions as `node` and `neighbour`, keeping `extra_columns`."""
    both_directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    return edges.select(inline(both_directions), *extra_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by one of its members.

    Each iteration merges a node into the lowest-hash node among itself and its neighbours.
    Reseeding the hash shrinks any graph by a constant factor on average, so even a long chain needs
    only a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    merges = []
    edges, edge_count = _build_simple_graph(edges)
    while edge_count or not merges:
        merges.append(
            materialize(_find_min_neighbours(edges, seed=len(merges)), "merges")
        )
        edges, edge_count = _build_simple_graph(_contract_edges(edges, merges[-1]))
    return _resolve_final_groups(merges).toDF("node", "component")


def communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Label each `node` with its `community`, given edges with a `weight` column.

    Each iteration merges every group with the neighbour that gives the largest modularity gain,
    and iteration continues while overall modularity improves by at least `min_gain`. Weights are
    integers and ties are broken by hash, so the result is deterministic.
    """
    edges = _build_weighted_graph(edges)
    degrees, total_degree, modularity = _compute_degrees(edges)
    merges = [degrees.select("node", col("node").alias("group"))]
    while total_degree:
        merge = materialize(_select_best_merges(edges, degrees, total_degree), "merges")
        edges = _build_weighted_graph(_contract_edges(edges, merge))
        degrees, _, merged_modularity = _compute_degrees(edges)
        if merged_modularity < modularity + min_gain:
            break
        merges.append(merge)
        modularity = merged_modularity
    log.info(
        "communities: modularity %.3f after %d passes", modularity, len(merges) - 1
    )
    return _resolve_final_groups(merges).toDF("node", "community")


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join `node_values`, a (node, value) DataFrame, to both endpoints as `at_a` and `at_b`."""
    edges_with_a = lookup_join(edges, node_values.toDF("a", "at_a"), "a", "inner")
    return lookup_join(
        edges_with_a, node_values.toDF("b", "at_b"), "b", "inner", keys_like=edges
    )


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    return (
        _join_endpoint_values(edges, merge)
        .drop("a", "b")
        .withColumnsRenamed({"at_a": "a", "at_b": "b"})
    )


def _canonical_endpoints() -> list[Column]:
    return [least("a", "b").alias("a"), greatest("a", "b").alias("b")]


def _build_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(col("a") != col("b")).select(*_canonical_endpoints())
    return materialize_with_count(canonical_edges.distinct(), "edges")


def _build_weighted_graph(edges: DataFrame) -> DataFrame:
    weighted_edges = edges.groupBy(*_canonical_endpoints()).agg(
        F.sum("weight").alias("weight")
    )
    return materialize(weighted_edges, "edges")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    neighbour_has_lower_hash = hash_node("neighbour") < hash_node("node")
    min_endpoint = when(neighbour_has_lower_hash, col("neighbour")).otherwise(
        col("node")
    )
    return (
        symmetrize_edges(edges)
        .withColumn("group", min_endpoint)
        .groupBy("node")
        .agg(min_by("group", hash_node("group")).alias("group"))
    )


def _compute_degrees(edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the weighted node degrees, their sum, and the modularity with one community per node."""
    self_loop_weight = when(col("node") == col("neighbour"), col("weight")).otherwise(0)
    degrees, metrics = materialize_with_metrics(
        symmetrize_edges(edges, "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"), F.sum(self_loop_weight).alias("inside")),
        "degrees",
        ends=F.sum("degree"),
        inside=F.sum("inside"),
        squares=F.sum(F.pow("degree", 2)),
    )
    total_degree = metrics["ends"] or 0
    modularity = (
        metrics["inside"] / total_degree - metrics["squares"] / total_degree**2
        if total_degree
        else 0.0
    )
    return degrees.drop("inside"), total_degree, modularity


def _select_best_merges(
    edges: DataFrame, degrees: DataFrame, total_degree: int
) -> DataFrame:
    """Point each node at its highest-gain neighbour, or itself, and follow the pointers two hops."""
    expected_weight = col("at_a").cast("double") * col("at_b") / total_degree
    gains = _join_endpoint_values(
        edges.filter(col("a") != col("b")), degrees
    ).withColumn("gain", col("weight") - expected_weight)
    self_candidates = degrees.select(
        "node", col("node").alias("neighbour"), lit(0.0).alias("gain")
    )
    best_neighbours = materialize(
        symmetrize_edges(gains.filter(col("gain") > 0), "gain")
        .union(self_candidates)
        .groupBy("node")
        .agg(max_by("neighbour", struct("gain", xxhash64("neighbour"))).alias("group")),
        "partners",
    )
    pointers = lookup_join(
        best_neighbours, best_neighbours.toDF("group", "next"), "group"
    )
    pointers = lookup_join(pointers, best_neighbours.toDF("next", "back"), "next")
    # Two nodes that point at each other would never merge, so assign both to the lower node ID.
    is_mutual_pair_min = (col("back") == col("group")) & (col("group") < col("next"))
    target_group = when(is_mutual_pair_min, col("group")).otherwise(col("next"))
    return pointers.select("node", target_group.alias("group"))


def _compose_merges(merge: DataFrame, later: DataFrame) -> DataFrame:
    return lookup_join(merge, later.toDF("group", "onward"), "group").select(
        "node", coalesce("onward", "group").alias("group")
    )


def _resolve_final_groups(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final group after applying all `merges`.

    Composing in reverse order joins each large mapping only once. The small mappings from late
    iterations can be broadcast without a shuffle, so they are applied together.
    """
    later_merges: list[DataFrame] = []
    for merge in reversed(merges[1:]):
        if fits_in_broadcast(merge) or not later_merges:
            later_merges.insert(0, merge)
        else:
            later_merges = [
                materialize(reduce(_compose_merges, later_merges, merge), "groups")
            ]
    return materialize(reduce(_compose_merges, later_merges, merges[0]), "groups")
