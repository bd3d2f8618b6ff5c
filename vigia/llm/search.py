"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Each task searches one tile (one vector shard and one query block), so neither side is broadcast or
loaded in full. Shards are searched in rounds of increasing size. Each query's current kth score is
its threshold for the next round, which prunes tree nodes early and leaves most shards with no
matches to return.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from vigia.llm.kd_tree import NO_MIN_SCORE, TopK, Node, best_first_search
from vigia.schemas import BIGINT, columns
from vigia.session import get_shuffle_partitions
from vigia.sources.scratch import materialize, materialize_with_count

_MATCHES_SCHEMA = columns(query=BIGINT, query_id=BIGINT, vec_id=BIGINT, score=BIGINT)
_TILE_KEYS = ("shard", "block")
_ROUND_GROWTH_FACTOR = 8
_MAX_SQUARED_NORM = 2.0**62


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each component x of `embedding` to floor(scale * x).

    Rows are dropped if the id, the vector or a component is null, if a component is not finite,
    or if the norm is large enough for scores to overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_valid = col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 16_384,
    block_queries: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` top matches per query.

    Both inputs use the output schema of `quantize_embeddings`. Ties are broken by the smaller
    `vec_id`, and a query never matches its own id. Duplicate vectors and queries are processed once
    per occurrence. Shorter vectors are zero-padded, and an empty input yields no rows. The three
    size parameters bound task memory and never affect the result.
    """
    if min(k, shard_rows, block_queries, leaf_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")
    vectors, num_shards = _assign_partitions(vectors, "shard", shard_rows)
    queries, num_blocks = _assign_partitions(queries, "block", block_queries)
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    top_k_df, first_shard = None, 0
    while first_shard < num_shards:
        last_shard = min(max(first_shard * _ROUND_GROWTH_FACTOR, 1), num_shards) - 1
        round_vectors = vectors.filter(col("shard").between(first_shard, last_shard))
        tiled_dfs = (
            round_vectors.withColumn("block", _explode_range(0, num_blocks - 1)),
            _with_score_thresholds(queries, top_k_df, k).withColumn(
                "shard", _explode_range(first_shard, last_shard)
            ),
        )
        # Set the partition count explicitly: a tile needs far more compute than its size suggests.
        num_tasks = min(
            get_shuffle_partitions(vectors.sparkSession),
            2 * num_blocks * (last_shard - first_shard + 1),
        )
        left, right = (
            df.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for df in tiled_dfs
        )
        matches_df = left.cogroup(right).applyInArrow(
            lambda shard, block: _search_tile(shard, block, k, leaf_rows),
            _MATCHES_SCHEMA,
        )
        merged_df = (
            matches_df
            if top_k_df is None
            else matches_df.unionByName(top_k_df.drop("rank"))
        )
        ranked_df = merged_df.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        top_k_df = materialize(ranked_df, "best-matches")
        first_shard = last_shard + 1
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Materialize `df` with a unique `row` id and assign hash partitions of about `target_rows`.

    Return the DataFrame with `partition_col` added, and the number of partitions.
    """
    indexed_df = df.select(
        "vec_id", "vector", monotonically_increasing_id().alias("row")
    )
    materialized_df, row_count = materialize_with_count(indexed_df, "vectors")
    num_parts = max(math.ceil(row_count / target_rows), 1)
    return (
        materialized_df.withColumn(
            partition_col, pmod(xxhash64("row"), lit(num_parts)).cast("int")
        ),
        num_parts,
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _with_score_thresholds(
    queries: DataFrame, top_k_df: DataFrame | None, k: int
) -> DataFrame:
    if top_k_df is None:
        return queries.withColumn("floor", lit(None).cast("long"))
    thresholds_df = (
        top_k_df.filter(col("rank") == k).select("query", "score").toDF("row", "floor")
    )
    return queries.join(thresholds_df, "row", "left")


def _search_tile(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    results = [np.empty((len(_MATCHES_SCHEMA), 0), np.int64)]
    if len(shard) and len(block):
        # Sort so that breaking ties by row index is the same as breaking them by id.
        shard = shard.sort_by("vec_id")
        points, queries = _to_matrices(shard["vector"], block["vector"])
        vec_ids = shard["vec_id"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        row_ids = block["row"].to_numpy()
        thresholds = block["floor"].fill_null(NO_MIN_SCORE).to_numpy()
        tree = Node.over(points, leaf_rows)
        # Batch nearby queries, since they visit the same tree nodes first.
        for leaf in Node.over(queries, leaf_rows).leaves():
            top_k = TopK(thresholds[leaf.rows], k, vacant=len(points))
            best_first_search(
                tree, points, vec_ids, queries[leaf.rows], query_ids[leaf.rows], top_k
            )
            is_filled = top_k.rows < len(points)
            query_indices = leaf.rows[np.nonzero(is_filled)[0]]
            matches = vec_ids[top_k.rows[is_filled]], top_k.scores[is_filled]
            results.append(
                np.stack([row_ids[query_indices], query_ids[query_indices], *matches])
            )
    return pa.table(list(np.concatenate(results, axis=1)), names=_MATCHES_SCHEMA.names)


def _to_matrices(*arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer lists to equal-width matrices, using a dtype that keeps products exact."""
    lengths = [pc.list_value_length(array).to_numpy() for array in arrays]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, sizes, array in zip(matrices, lengths, arrays, strict=True):
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(array).to_numpy()
    score_bound = width * math.prod(int(np.abs(matrix).max()) for matrix in matrices)
    return [
        matrix.astype(np.float64 if score_bound < 2**53 else object)
        for matrix in matrices
    ]
