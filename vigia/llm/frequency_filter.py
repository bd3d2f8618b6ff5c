"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A key with count c has level 1 + floor(log2 c) and is inserted once for each level up to that one.
A lookup probes levels 1, 2, 3 and so on until the first miss, so it never underestimates the level
and rarely overestimates it. Keys are not stored, so a typical n-gram, seen once, costs ten bits.
"""

from __future__ import annotations

import numpy as np

from vigia.llm.words import hash_to_range, splitmix64

# These settings give a false positive rate of about 1.7% per probe.
BITS_PER_ENTRY = 10
_NUM_HASH_BITS = 5
_MAX_LEVELS = 63

# Midpoint of the range of counts that each level represents.
LEVEL_COUNT_ESTIMATES = np.concatenate([[0], 1.5 * 2.0 ** np.arange(_MAX_LEVELS) - 0.5])


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, as an array of 64-bit words."""
    _, levels = np.frexp(counts)
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY // 64 + 1, np.uint64
    )
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        hashes = splitmix64(keys, level)
        np.bitwise_or.at(words, hash_to_range(hashes, len(words)), _bit_mask(hashes))
    return words


def probe_levels(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. `starts` and `sizes` locate its filter in `words`."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(sizes)
    for level in range(_MAX_LEVELS):
        hashes = splitmix64(keys[active], level)
        mask = _bit_mask(hashes)
        active = active[
            words[starts[active] + hash_to_range(hashes, sizes[active])] & mask == mask
        ]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's bit mask. All bits fall in one word, so a probe needs one memory read."""
    mask = np.zeros_like(hashes)
    for i in range(_NUM_HASH_BITS):
        mask |= np.uint64(1) << (hashes >> 6 * i & 63)
    return mask
