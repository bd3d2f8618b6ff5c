"""Similarity settings and per-task computations for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from vigia.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)
from vigia.llm.superminhash import MAX_BANDS, compute_band_keys, compute_signatures
from vigia.llm.union_find import DisjointSets
from vigia.llm.words import ShingleSets, TokenizedTexts

Sizes = TypeVar("Sizes", Column, np.ndarray)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if their shingles have at least `percent`% Jaccard similarity.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased. Texts are only
    compared if they match in one of `bands` LSH bands of `band_rows` signature values. With the
    defaults, the false negative rate is about 1 in 130,000 at exactly 80% similarity, and 1 in 700
    million at 85%.

    `block_shingles` is roughly how many shingles a task compares at once. It never affects results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_rows: int = 8
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not (1 <= self.bands <= MAX_BANDS and 1 <= self.percent <= 100):
            raise ValueError(
                f"bands must lie from 1 to {MAX_BANDS} and percent from 1 to 100"
            )
        if min(self.shingle_words, self.band_rows, self.block_shingles) < 1:
            raise ValueError("shingles, bands and blocks cannot be empty")

    def is_enough(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return the full shingle set of each text."""
        return ShingleSets.of(TokenizedTexts.lowered(texts), self.shingle_words)

    def shingle_hashes(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of hashes."""
        sets = self.sets(texts)
        return to_list_array(sets.hashes[sets.members].view(np.int64), sets.sizes)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count and its LSH bucket for each band."""
        sets = self.sets(texts)
        signatures = compute_signatures(
            sets.hashes[sets.members], sets.sizes, self.bands * self.band_rows
        )
        band_keys = compute_band_keys(signatures, self.bands).ravel()
        return to_struct_array(
            size=sets.sizes,
            buckets=to_list_array(band_keys, np.full(len(texts), self.bands)),
        )

    def links_in(self, tile: pa.Table) -> pa.Table:
        """Return edges with the same connected components as all similar left-right pairs in `tile`.

        Pairs are verified on their full shingle sets. A pair is skipped if it shares no band, is
        already connected, or has too few shingles that occur in any other text in the tile.
        """
        sets = self.sets(tile["text"].combine_chunks())
        is_shared = np.bincount(sets.members)[sets.members] > 1
        shared_shingles = sets.members[is_shared]
        offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sets.sizes)]
        shared_counts = np.diff(offsets)
        band_masks = tile["bands"].to_numpy()
        components = DisjointSets(tile["group"].to_numpy())
        is_pending = np.array(tile["right"])
        in_left_set = np.zeros(len(sets.hashes), bool)
        for left_idx in np.flatnonzero(tile["left"].to_numpy()):
            is_pending[left_idx], labels = False, components.labels()
            can_meet_threshold = self.is_enough(
                np.minimum(shared_counts, shared_counts[left_idx]),
                sets.sizes,
                sets.sizes[left_idx],
            )
            candidates = np.flatnonzero(
                is_pending
                & (labels != labels[left_idx])
                & (band_masks & band_masks[left_idx] != 0)
                & can_meet_threshold
            )
            if not len(candidates):
                continue
            left_shingles = shared_shingles[offsets[left_idx] : offsets[left_idx + 1]]
            in_left_set[left_shingles] = True
            hits = in_left_set[
                shared_shingles[
                    concat_ranges(offsets[candidates], shared_counts[candidates])
                ]
            ]
            in_left_set[left_shingles] = False
            overlaps = np.add.reduceat(
                hits, sizes_to_offsets(shared_counts[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                self.is_enough(overlaps, sets.sizes[candidates], sets.sizes[left_idx])
            ]
            components.unite(matches, np.full(len(matches), left_idx))
        return components.links()
