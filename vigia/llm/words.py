"""Word tokenization, hashing and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vigia.llm.batches import factorize, to_python_list, sizes_to_offsets, concat_ranges

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at index `seed` for each initial state in `values`."""
    mixed = values + np.uint64(int(GOLDEN_GAMMA) * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, limit: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly to integers in [0, `limit`), using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(limit) >> 32).view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.binary()))),
        np.uint64,
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers; sorting is far faster here than `numpy.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, flattened and dictionary-encoded.

    `codes` are indices into the batch-local `vocabulary`, `owners` holds each word's text index,
    and `counts` holds the number of words per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts`, preserving case."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        text_indices = pc.list_parent_indices(parts).to_numpy()[is_word]
        encoded = parts.flatten().filter(is_word).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts` after lowercasing ASCII letters."""
        return cls.of(pc.ascii_lower(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which holds one number per vocabulary entry, over each text's words."""
        return np.bincount(self.owners, values[self.codes], len(self.counts)).astype(
            values.dtype
        )


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles of `width` words; a shorter, non-empty text is one shingle.

    `members` concatenates the shingle ids of all sets. Two ids are equal exactly when their words
    are, so hash collisions cannot affect set sizes or intersections within a batch.
    `hashes[member]` is stable across batches.
    """

    members: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, width: int) -> ShingleSets:
        """Build the shingle set of every text in a batch."""
        window_counts = np.maximum(
            words.counts - width + 1, np.minimum(words.counts, 1)
        )
        starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], window_counts)
        text_indices = words.owners[starts]
        text_lengths = np.repeat(words.counts, window_counts)
        word_hashes = words.hashes()
        shingle_ids = words.codes[starts]
        hashes = word_hashes[starts]
        for offset in range(1, width):
            in_bounds = offset < text_lengths
            next_codes = (
                words.codes.take(starts + offset, mode="clip") + 1
            ) * in_bounds
            _, shingle_ids = factorize(shingle_ids << 32 | next_codes)
            hashes = (
                splitmix64(hashes)
                + word_hashes.take(starts + offset, mode="clip") * in_bounds
            )
        hashes_by_id = np.zeros(shingle_ids.max(initial=-1) + 1, np.uint64)
        hashes_by_id[shingle_ids] = hashes
        pairs = sorted_distinct(text_indices << 32 | shingle_ids)
        return cls(
            pairs & 0xFFFFFFFF,
            np.bincount(pairs >> 32, minlength=len(window_counts)),
            hashes_by_id,
        )
