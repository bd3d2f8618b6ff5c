"""Near-duplicate document clustering: signatures, LSH banding, verification and union-find.

1. Exact duplicates collapse into one node, so any number of copies costs no more than one text.
2. Nodes that match in a band share a bucket, whose leader is its lowest node. All buckets with the
   same leader form a cell, so a text is shuffled once per leader rather than once per band.
3. Tasks verify each cell on the full shingle sets and return spanning trees instead of all pairs.
   A cell too large for one task is split into blocks, each of which includes the leader.
4. If a split cell still has several components, the texts that could connect two of them are
   compared in tiles of two blocks. Bucket size is not capped, and no task holds more than a tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vigia.llm.batches import make_text_udf
from vigia.llm.resemblance import SimilarityConfig
from vigia.llm.tables import (
    bit_mask,
    split_by_bloom_filter,
    text_digest,
    sanitized_text,
)
from vigia.llm.union_find import LINK_SCHEMA, find_component_roots
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.operators.ordered import OrderedGroups
from vigia.session import get_shuffle_partitions
from vigia.sources.scratch import materialize, materialize_with_count

DEFAULT_SIMILARITY = SimilarityConfig()

# Fixed cost per text on top of its shingle count. Bounds the number of short texts in a block.
_TEXT_OVERHEAD = 100


def find_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `component_size` for each row.

    `component_id` is the lowest id in the row's connected component, and `kept` is true if that is
    the row's own id. Null text and text without words have no shingles and match nothing.
    Rows are matched on text alone, regardless of length: a repeated row counts as a duplicate,
    null ids sort last, and other columns are ignored.
    """
    sketches, representatives = _cluster_texts(docs, rule)
    component_id = coalesce("keeper.doc_id", "doc_id")
    return lookup_join(sketches.drop("buckets"), representatives, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def without_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the lowest id per group and preserving all columns."""
    sketches, representatives = _cluster_texts(docs, rule)
    keyed_docs = docs.select(
        "doc_id", text_digest().alias("digest"), struct("*").alias("row")
    )
    candidates, unique_docs = split_by_bloom_filter(
        keyed_docs, representatives, "digest"
    )
    is_singleton = col("keeper").isNull()
    representative = col("keeper")
    is_representative = (
        representative.digest == col("digest")
    ) & representative.doc_id.eqNullSafe(col("doc_id"))
    retained = materialize(
        lookup_join(candidates, representatives, "digest", keys_like=sketches).filter(
            is_singleton | is_representative
        ),
        "staying",
    )
    representative_docs = retained.filter(~is_singleton).dropDuplicates(["digest"])
    return (
        unique_docs.select("row.*")
        .union(retained.filter(is_singleton).select("row.*"))
        .union(representative_docs.select("row.*"))
    )


def _cluster_texts(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the representative (`keeper`) of each text with duplicates."""
    sketch = make_text_udf(rule.sketches, "size long, buckets array<long>")(
        sanitized_text()
    )
    sketches = docs.select(
        "doc_id", text_digest().alias("digest"), sketch.alias("sketch")
    )
    node_id = monotonically_increasing_id().alias("node")
    sketches = materialize(
        sketches.select(node_id, "doc_id", "digest", "sketch.*"), "sketches"
    )
    nodes = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("node", "doc_id", "size")),
            first("buckets").alias("buckets"),
            count("*").alias("copies"),
        ),
        "distinct-texts",
    )
    cells = materialize(_assign_cells(nodes), "cells")
    texts = materialize(_get_candidate_texts(cells, docs, sketches), "candidate-texts")
    block_counts = cells.groupBy("leader").agg(
        _block_count(lit(True), rule).alias("blocks")
    )
    split_cells, num_split_cells = materialize_with_count(
        block_counts.filter(col("blocks") > 1), "cut-cells"
    )
    roots = find_component_roots(
        _verified(
            _build_intra_block_tiles(lookup_join(cells, split_cells, "leader")),
            texts,
            rule,
        )
    )
    if num_split_cells:
        roots = _link_across_blocks(
            lookup_join(cells, split_cells, "leader", "left_semi"), texts, roots, rule
        )
    return sketches, materialize(
        _select_representatives(nodes.drop("buckets"), roots), "keepers"
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return one row per (leader, node) pair, with a bit mask of the bands in which they match."""
    bands = nodes.select("node", explode("buckets").alias("bucket"))
    return (
        OrderedGroups.of(bands, "bucket")
        .with_overall("leader", F.min("node"))
        .with_overall("last", F.max("node"))
        .rows()
        .filter(col("leader") != col("last"))
        .groupBy("leader", "node")
        .agg(bit_or(bit_mask(col("bucket"))).alias("bands"))
        .join(nodes.select("node", "doc_id", "digest", "size"), "node")
    )


def _block_count(condition: Column, rule: SimilarityConfig) -> Column:
    """Aggregate the block count for texts matching `condition`. Any two texts fit in one block."""
    cost = least(col("size") + _TEXT_OVERHEAD, lit(max(rule.block_shingles // 2, 1)))
    return ceil(F.sum(when(condition, cost)) / rule.block_shingles)


def _get_candidate_texts(
    cells: DataFrame, docs: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the text of each node that shares a bucket, without shuffling the rest of the corpus."""
    join_keys = ["doc_id", "digest"]
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), cells, "doc_id"
    )
    texts = candidates.select(
        "doc_id", text_digest().alias("digest"), sanitized_text().alias("text")
    )
    candidate_nodes = cells.select("node", *join_keys).dropDuplicates(join_keys)
    matched = lookup_join(
        texts, candidate_nodes, join_keys, "inner", match_nulls=True, keys_like=rows
    )
    return matched.select("node", "text").dropDuplicates(["node"])


def _build_intra_block_tiles(cells: DataFrame) -> DataFrame:
    """Build one self-comparison tile per block, replicating the cell's leader into each."""
    num_blocks = coalesce("blocks", lit(1))
    assigned_block = array(pmod(xxhash64("leader", "node"), num_blocks))
    all_blocks = sequence(lit(0), num_blocks - 1)
    tile = explode(
        when(col("node") == col("leader"), all_blocks).otherwise(assigned_block)
    )
    return cells.select("leader", tile.alias("tile"), "node", "bands").withColumns(
        {"group": col("node"), "left": lit(True), "right": lit(True)}
    )


def _verified(tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    # Fix the partition count: near-duplicates compress so well that adaptive query execution
    # would underestimate the tile sizes and coalesce them all into one task.
    return (
        tiles.join(texts.hint("merge"), "node")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(lambda tile: rule.links_in(tile), LINK_SCHEMA)
    )


def _select_representatives(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `digest`, `keeper` and `component_size` for each text in a multi-row component."""
    node_roots = roots.union(roots.select("root", "root").distinct())
    members = materialize(
        nodes.join(node_roots, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .withColumn("root", coalesce("root", "node")),
        "group-members",
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    components = members.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), F.sum("copies").alias("component_size")
    )
    joined = lookup_join(members, with_size_statistics(components, "groups"), "root")
    return joined.select("digest", "keeper", "component_size")


def _with_component_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def _link_across_blocks(
    cells: DataFrame, texts: DataFrame, roots: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return `roots` updated with the links between different blocks of the split `cells`."""
    members = materialize(_with_component_ids(cells, roots), "cut-cell-members")
    unresolved_cells = (
        members.groupBy("leader", "group")
        .count()
        .groupBy("leader")
        .agg(
            F.max(struct("count", "group")).group.alias("largest"),
            count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
    )
    members, num_members = materialize_with_count(
        lookup_join(members, unresolved_cells, "leader", "inner"), "open"
    )
    if not num_members:
        return roots
    members = members.join(_count_shared_shingles(members, texts, rule), "node")
    links, num_links = materialize_with_count(
        _verified(_build_cross_block_tiles(members, rule), texts, rule), "links"
    )
    return find_component_roots(roots.unionByName(links)) if num_links else roots


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Count each node's shingles that occur in another component, an upper bound on new overlaps."""
    hashes = make_text_udf(rule.shingle_hashes, "array<long>")(col("text"))
    member_texts = texts.hint("merge").join(members.dropDuplicates(["node"]), "node")
    shingles = materialize(
        member_texts.select("node", "group", explode(hashes).alias("hash")), "sets"
    )
    shingle_flags = shingles.groupBy("hash").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    shared = lookup_join(
        shingles,
        with_size_statistics(shingle_flags.filter("is_shared"), "shared"),
        "hash",
        "left_semi",
    )
    return shared.groupBy("node").agg(count("*").alias("shared"))


def _build_cross_block_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build tiles covering every pair in a cell that could still connect two components.

    The smaller text of such a pair must share enough shingles to match a text of its own size, and
    goes on the left. At least one of the two is outside the cell's largest component, so members of
    that component are never compared with each other. Texts that only have a passage in common
    produce no tiles.
    """
    size = col("size")
    shared = col("shared")
    is_left = col("left")
    can_be_smaller = rule.is_enough(shared, size, size)
    can_be_larger = rule.is_enough(shared, size, shared)
    outside_largest = col("group") != col("largest")
    side_conditions = {
        (0, True): can_be_smaller & outside_largest,
        (0, False): can_be_larger,
        (1, True): can_be_smaller & ~outside_largest,
        (1, False): can_be_larger & outside_largest,
    }
    assignments = (
        when(condition, struct(lit(grid_id).alias("meeting"), lit(side).alias("left")))
        for (grid_id, side), condition in side_conditions.items()
    )
    sides = materialize(
        members.select("*", inline(array_compact(array(*assignments)))), "sides"
    )
    block_counts = sides.groupBy("leader", "meeting").agg(
        _block_count(is_left, rule).alias("rows"),
        _block_count(~is_left, rule).alias("columns"),
    )
    num_rows = col("rows")
    num_columns = col("columns")
    other_block = col("other")
    row = when(is_left, pmod(xxhash64("node"), num_rows)).otherwise(other_block)
    column = when(is_left, other_block).otherwise(pmod(xxhash64("node"), num_columns))
    other_blocks = sequence(lit(0), when(is_left, num_columns).otherwise(num_rows) - 1)
    return (
        lookup_join(sides, block_counts.dropna(), ["leader", "meeting"], "inner")
        .withColumn("other", explode(other_blocks))
        .withColumns(
            {
                "tile": (row * num_columns + column) * 2 + col("meeting"),
                "right": ~is_left,
            }
        )
        .select("leader", "tile", "node", "bands", "group", "left", "right")
    )
