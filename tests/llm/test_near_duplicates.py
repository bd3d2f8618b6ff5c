"""Tests for near-duplicate grouping against a brute-force reference, and for its components."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, frame
from vigia.llm import near_duplicates
from vigia.llm.near_duplicates import find_duplicate_groups, without_near_duplicates
from vigia.llm.queries import near_duplicate_groups
from vigia.llm.resemblance import SimilarityConfig
from vigia.llm.superminhash import compute_signatures
from vigia.llm.union_find import find_component_roots
from vigia.llm.words import hash_to_range, splitmix64


def brute_force_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
            and id_b not in groups[id_a]
        ):
            if 9 * len(a & b) >= 4 * (len(a) + len(b)):
                groups |= dict.fromkeys(merged := groups[id_a] | groups[id_b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group), len(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_word_sequence(start, num_words):
    return " ".join(f"w{i}" for i in range(start, start + num_words))


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of texts per tile for each verification pass in a test."""
    original_verify = near_duplicates._verified
    sizes = []

    def verify_spy(tiles, texts, config):
        sizes.append(
            [row["count"] for row in tiles.groupBy("leader", "tile").count().collect()]
        )
        return original_verify(tiles, texts, config)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return sizes


def test_corpus_groups_match_brute_force(spark, corpus_dir, texts):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir), brute_force_groups(texts, 2)
    )


def test_matches_require_at_least_80_percent_similarity_and_group_transitively(spark):
    texts = [
        *(make_word_sequence(0, 84), make_word_sequence(0, 104)),
        *(make_word_sequence(200, 83), make_word_sequence(200, 104)),
        *(make_word_sequence(1_000 + 10 * step, 104) for step in range(30)),
        *(
            "Two Words",
            "two\twords\n",
            "two words more",
            "ÉCOLE",
            "école",
            "",
            "",
            None,
        ),
    ]
    expected = brute_force_groups(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        *[4] * 30,
        34,
        34,
        *range(36, 42),
    ]
    assert_same_rows(find_duplicate_groups(documents(spark, texts)), expected)


def test_skewed_buckets_split_into_bounded_tiles_without_losing_matches(
    cluster_like, tile_sizes
):
    template = make_word_sequence(0, 100)
    passage = make_word_sequence(500, 100)
    texts = [template] * 300 + [
        apply_random_edits(template, 1 + n % 3, n) for n in range(150)
    ]
    # Each of these texts has one near-duplicate, and few LSH buckets put both in the same block.
    texts += [
        f"{passage} {make_word_sequence(9_000 + 50 * (n // 2), 14)} {n}a {n}b {n}c"
        for n in range(120)
    ]
    config = SimilarityConfig(bands=8, band_rows=1, block_shingles=2_000)
    result = find_duplicate_groups(documents(cluster_like, texts), config)
    assert_same_rows(result, brute_force_groups(dict(enumerate(texts)), 5))
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) < 50


def test_skips_cross_block_comparison_for_texts_sharing_only_a_passage(
    spark, tile_sizes
):
    texts = [
        f"{make_word_sequence(0, 100)} {make_word_sequence(1_000 + 50 * n, 20)}"
        for n in range(600)
    ]
    result = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(block_shingles=5_000)
    )
    assert all(row.kept for row in result.collect())
    assert tile_sizes[1] == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (5, apply_random_edits(text, 2, 0)),
        (3, text),
        (3, text),
        (None, text),
        (5, other_text),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", [*rows, (None, "alone")])
    )
    deduplicated_df = without_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, text), (5, other_text), (8, None), (9, ""), (None, "alone")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_union_find_handles_long_paths_and_high_degree_nodes_across_partitions(
    cluster_like,
):
    path = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((5_000, n) for n in range(1_000, 4_000)),
        (7, 7),
    ]
    assert_same_rows(
        find_component_roots(frame(cluster_like, "node long, root long", edges)),
        [
            *((n, 100) for n in range(101, 400)),
            *((n, 1_000) for n in [*range(1_001, 4_000), 5_000]),
        ],
    )


def test_early_stopping_signatures_match_full_permutations():
    num_slots = 32
    set_sizes = np.array([1, 0, 2, 9, 40, 400])
    elements = np.random.default_rng(0).integers(0, 2**64, set_sizes.sum(), np.uint64)
    expected = np.full((len(set_sizes), num_slots), 2**64 - 1, np.uint64)
    for set_index, element in zip(
        np.repeat(range(len(set_sizes)), set_sizes), elements[:, None], strict=True
    ):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            random_bits = splitmix64(element, rank)
            swap_index = rank + hash_to_range(random_bits, num_slots - rank)[0]
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            value = rank * 2**32 + int(random_bits[0]) % 2**32
            expected[set_index, permutation[rank]] = min(
                value, expected[set_index, permutation[rank]]
            )
    assert (compute_signatures(elements, set_sizes, num_slots) == expected).all()


def test_signatures_estimate_similarity_with_lower_variance_than_standard_minhash():
    num_slots, num_pairs = 128, 2_000
    unions = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 50), np.uint64)
    left_signatures, right_signatures = (
        compute_signatures(subsets.ravel(), np.full(num_pairs, 45), num_slots)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / num_slots
