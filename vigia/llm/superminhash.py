"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH band keys for batches of sets.

Each element permutes the signature slots and generates a value between j and j + 1 for the slot at
rank j. A single element therefore supplies the minimum for few slots, which distributes slots over
elements more evenly than independent hash functions and lowers the similarity estimate's variance.
"""

from __future__ import annotations

import numpy as np

from vigia.llm.batches import sizes_to_offsets, concat_ranges, chunk_by_size
from vigia.llm.words import hash_to_range, splitmix64

MAX_BANDS = 64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_MAX_PERMUTATION_CELLS = 1 << 22


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature of `num_slots` values per set, given the sets' concatenated hashes.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    """
    signatures = np.full((len(sizes), num_slots), _EMPTY_SLOT, np.uint64)
    # Rank 0 needs no permutation state and is enough to fill the signature of a large set.
    hashes = splitmix64(elements)
    row_offsets = np.repeat(np.arange(len(sizes)) * num_slots, sizes)
    np.minimum.at(
        signatures.reshape(-1),
        row_offsets + hash_to_range(hashes, num_slots),
        hashes & 0xFFFFFFFF,
    )
    unfilled_ids = np.flatnonzero((sizes > 0) & (signatures.max(axis=1) == _EMPTY_SLOT))
    # Batch sets of similar size together, since they finish at about the same rank.
    unfilled_ids = unfilled_ids[np.argsort(sizes[unfilled_ids])]
    set_offsets = sizes_to_offsets(sizes)
    for chunk in chunk_by_size(
        sizes[unfilled_ids], _MAX_PERMUTATION_CELLS // num_slots
    ):
        set_ids = unfilled_ids[chunk]
        chunk_elements = elements[concat_ranges(set_offsets[set_ids], sizes[set_ids])]
        signatures[set_ids] = _fill_empty_slots(
            signatures[set_ids], chunk_elements, sizes[set_ids]
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH key for each band of each signature, with the band index in the low six bits."""
    keys = np.zeros((len(signatures), num_bands), np.uint64)
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64(keys + values)
    return keys.view(np.int64) & -MAX_BANDS | np.arange(num_bands)


def _fill_empty_slots(
    signatures: np.ndarray, elements: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Fill the remaining slots by continuing the Fisher-Yates shuffle from rank 1.

    A set stops early once all its slots are filled, since later ranks only produce larger values.
    """
    num_slots = signatures.shape[1]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.arange(len(elements)) * num_slots
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    permutations[offsets + hash_to_range(splitmix64(elements), num_slots)] = 0
    is_active = np.ones(len(sizes), bool)
    for rank in range(1, num_slots):
        hashes = splitmix64(elements, rank)
        swap_indices = offsets + rank + hash_to_range(hashes, num_slots - rank)
        target_slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + target_slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )
        # Throttle the empty-slot check, which costs more than a shuffle step for a small set.
        if rank % (rank // 8 + 1) == 0:
            is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
            if not is_active.any():
                break
            keep_mask = is_active[set_ids]
            elements = elements[keep_mask]
            set_ids = set_ids[keep_mask]
            offsets = offsets[keep_mask]
    return signatures
