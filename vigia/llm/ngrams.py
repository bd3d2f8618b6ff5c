"""Hashed n-gram extraction and smoothed probability estimation for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vigia.llm.batches import factorize, sizes_to_offsets, concat_ranges
from vigia.llm.frequency_filter import LEVEL_COUNT_ESTIMATES
from vigia.llm.word_counts import PSEUDO_COUNT
from vigia.llm.words import TokenizedTexts, hash_to_range, splitmix64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of each order with the next lower one.

    With p from the lower order, P(w | h) is (c(hw) + `prior_count` * p) / (c(h) + `prior_count`),
    interpolated with p at weight `lower_share`. Rare histories therefore get little weight, and
    the lower order always contributes.
    """

    prior_count: float = 500.0
    lower_share: float = 0.3


@dataclass(frozen=True)
class Ngrams:
    """Keys of the n-grams ending at each token of a batch, with one row per order.

    Tokens are ASCII-lowercased words plus an end token, which also acts as the start token.
    A key has the shard id in its high 32 bits and a hash in its low 32, with the lowest bit
    flagging a unigram. `whole` is false where an n-gram would cross a text boundary.
    """

    keys: np.ndarray
    whole: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int, shards: int) -> Ngrams:
        """Extract the n-grams of length 1 to `order`."""
        tokenized = TokenizedTexts.lowered(texts)
        hashes = [
            np.insert(tokenized.hashes(), sizes_to_offsets(tokenized.counts)[1:], 0)
        ]
        for _ in range(1, order):
            hashes.append(splitmix64(splitmix64(np.roll(hashes[-1], 1)) + hashes[0]))
        stacked = np.stack(hashes)
        keys = (
            hash_to_range(stacked, shards).view(np.uint64) << 32 | stacked & 0xFFFFFFFE
        )
        keys[0] |= 1
        positions = concat_ranges(np.zeros(len(texts), np.int64), tokenized.counts + 1)
        is_valid = positions + 1 >= np.arange(order)[:, None]
        return cls(
            keys, is_valid, np.repeat(np.arange(len(texts)), tokenized.counts + 1)
        )

    def log_probabilities(
        self,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
        tokens: int,
        types: int,
        smoothing: Smoothing,
    ) -> np.ndarray:
        """Return each text's log10 probability. `lookup_levels` maps distinct keys to filter levels."""
        unique_keys, inverse = factorize(self.keys[self.whole])
        counts = np.zeros(self.keys.shape)
        counts[self.whole] = LEVEL_COUNT_ESTIMATES[lookup_levels(unique_keys)][inverse]
        clipped_counts = np.minimum(counts[0], tokens)
        probs = (clipped_counts + PSEUDO_COUNT) / (tokens + PSEUDO_COUNT * (types + 1))
        for raw_counts, is_valid in zip(counts[1:], self.whole[1:], strict=True):
            history_counts = np.roll(clipped_counts, 1)
            # An n-gram is no more frequent than its prefix or suffix, so clipping to their
            # counts removes many false positives.
            clipped_counts = np.minimum(
                raw_counts, np.minimum(history_counts, clipped_counts)
            )
            smoothed = (clipped_counts + smoothing.prior_count * probs) / (
                history_counts + smoothing.prior_count
            )
            interpolated = (
                smoothing.lower_share * probs + (1 - smoothing.lower_share) * smoothed
            )
            probs = np.where(is_valid, interpolated, probs)
        return np.bincount(self.owners, np.log10(probs))
