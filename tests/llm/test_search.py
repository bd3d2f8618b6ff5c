"""Tests comparing top-k search with a brute-force reference implementation."""

from __future__ import annotations

import math
import random

import numpy as np

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame
from vigia.llm.kd_tree import NO_MIN_SCORE, TopK, Node, best_first_search
from vigia.llm.queries import nearest_embeddings
from vigia.llm.search import quantize_embeddings, top_k_inner_products

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_stride, k):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    matches = []
    for query_id, query in vectors:
        if query_id % query_stride == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            )
            matches += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            ]
    return matches


def test_search_matches_brute_force_on_sample_data(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows("embeddings", "sf0.1")
    ]
    assert_same_rows(
        nearest_embeddings(spark, corpus_dir), brute_force_top_k(rows, 100, 10)
    )


def test_breaks_ties_by_smallest_id_across_shards_blocks_and_rounds(cluster_like):
    rng = random.Random(0)
    rows = [
        (
            vec_id,
            (
                [1.0, 1.0, 0.0]
                if vec_id % 3 == 0
                else [float(rng.randint(-2, 1)) for _ in range(3)]
            ),
        )
        for vec_id in rng.sample(range(-300, 600), 900)
    ]
    vectors = quantize_embeddings(frame(cluster_like, EMBEDDINGS_SCHEMA, rows))
    actual = top_k_inner_products(
        vectors,
        vectors.filter("vec_id % 10 = 0"),
        7,
        shard_rows=60,
        block_queries=40,
        leaf_rows=8,
    )
    assert_same_rows(actual, brute_force_top_k(rows, 10, 7))


def test_excludes_invalid_vectors_and_scores_edge_cases_exactly(spark):
    valid_rows = [
        (0, [1e6 + 0.001, -0.0001]),
        (1, [1e6 + 0.003, 3.0]),
        (2, []),
        (3, [-1.0, 2.0, 3.0]),
    ]
    valid_rows += [(4, [0.5, 0.5])] * 2
    invalid_rows = [
        (6, None),
        (8, [1.0, None]),
        (10, [math.nan]),
        (12, [-math.inf]),
        (14, [1e300]),
    ]
    df = with_conflicting_columns(
        frame(spark, EMBEDDINGS_SCHEMA, [*valid_rows, *invalid_rows, (None, [1.0])])
    )
    actual = top_k_inner_products(
        quantize_embeddings(df), quantize_embeddings(df).filter("vec_id % 2 = 0")
    )
    assert_same_rows(actual, brute_force_top_k(valid_rows, 2, 10))


def test_prunes_bounding_boxes_and_min_score_increases_pruning():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 3)).astype(float)
    tree = Node.over(points, 16)
    ids = np.arange(len(points))

    def search(min_scores):
        top_k = TopK(min_scores, 5, vacant=len(points))
        best_first_search(tree, points, ids, points[:1], ids[:1], top_k)
        return top_k

    baseline = search(np.array([NO_MIN_SCORE]))
    assert baseline.scores[0].tolist() == sorted(points[1:] @ points[0])[:-6:-1]
    assert (
        search(baseline.scores[:, 0] + 1).compared
        < baseline.compared
        < len(points) / 50
    )
