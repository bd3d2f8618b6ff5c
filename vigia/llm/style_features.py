"""Fixed-length feature vectors that capture writing style independently of topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigia.llm.batches import factorize, get_bytes_and_offsets
from vigia.llm.words import TokenizedTexts, sorted_distinct

# Byte classes whose frequencies are features. Control and non-ASCII bytes form two more classes.
_BYTE_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits, " \t", "\r\n"),
    *(".", ",;:", "!?", "\"'`", "()[]{}", "-_/\\", "#*$%&", "|<>", "@+=^~"),
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 2)
                if chr(byte) in chars
            ),
            byte // 128,
        )
        for byte in range(256)
    ],
    np.int32,
)
_WORD_LENGTH_EDGES = np.array([2, 3, 4, 6, 9, 13, 20, 40])
_MAX_NGRAM_SIZE = 3

NUM_FEATURES = (
    len(_BYTE_CLASSES) + 2 + len(_WORD_LENGTH_EDGES) + 1 + _MAX_NGRAM_SIZE + 2
)


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` values, mostly in [0, 1], for each full text; zeros if it is empty.

    The features are the relative frequencies of byte classes, word length bins, repeated word
    n-grams (n = 1 to 3) and consecutive duplicate words, plus the log-scaled word count.
    """
    data, offsets = get_bytes_and_offsets(texts)
    words = TokenizedTexts.lowered(texts)
    byte_text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    length_bins = np.searchsorted(
        _WORD_LENGTH_EDGES, pc.utf8_length(words.vocabulary), side="right"
    )
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    repeat_counts = [
        *_repeated_ngram_features(words),
        np.bincount(words.owners[1:][is_repeat], minlength=len(texts)),
    ]
    frequencies = [
        _normalized_histograms(
            byte_text_ids, _BYTE_CLASS_LOOKUP[data], len(texts), len(_BYTE_CLASSES) + 2
        ),
        _normalized_histograms(
            words.owners,
            length_bins[words.codes],
            len(texts),
            len(_WORD_LENGTH_EDGES) + 1,
        ),
        np.column_stack(repeat_counts) / np.maximum(words.counts, 1)[:, None],
    ]
    # The square root transform gives rare and common features roughly the same variance.
    return np.column_stack([*map(np.sqrt, frequencies), np.log1p(words.counts) / 10])


def _normalized_histograms(
    text_ids: np.ndarray, bin_ids: np.ndarray, num_texts: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        text_ids * num_bins + bin_ids, minlength=num_texts * num_bins
    ).reshape(num_texts, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repeated_ngram_features(words: TokenizedTexts) -> list[np.ndarray]:
    repeat_counts, ngram_codes = [], words.codes
    for offset in range(_MAX_NGRAM_SIZE):
        if offset:
            _, ngram_codes = factorize(ngram_codes[:-1] << 32 | words.codes[offset:])
        text_ids = words.owners[: len(ngram_codes)]
        distinct_ngram_text_ids = (
            sorted_distinct(
                (text_ids << 32 | ngram_codes)[text_ids == words.owners[offset:]]
            )
            >> 32
        )
        ngram_counts = np.maximum(words.counts - offset, 0)
        repeat_counts.append(
            ngram_counts
            - np.bincount(distinct_ngram_text_ids, minlength=len(ngram_counts))
        )
    return repeat_counts
