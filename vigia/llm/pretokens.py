"""Shared pre-tokenization for byte-level BPE tokenizers: the split pattern and the byte alphabet.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that
training jobs memory-map. Read a value with `numpy.frombuffer(value, TOKEN_ID_DTYPE)`.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from vigia.llm.batches import (
    BatchFunction,
    to_binary_array,
    to_python_list,
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    remembering,
)
from vigia.llm.words import sorted_distinct

# The GPT-2 pre-tokenization pattern. BPE merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Fast path: most words are a single all-letter pre-token and need no further splitting.
_PLAIN_WORD_PATTERN = r"^ ?\p{L}+$"

TOKEN_ID_DTYPE = np.dtype("<u4")

# Standard byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def to_byte_alphabet(data: bytes) -> str:
    """Map each byte of `data` to its character in the byte alphabet."""
    return codecs.charmap_decode(data, "strict", BYTE_ALPHABET)[0]


def pack_token_ids(id_lists: Iterable[Iterable[int]]) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, value_offsets = get_bytes_and_offsets(values)
    return to_binary_array(data, value_offsets[offsets])


def make_text_encoder(
    encode_pretokens: Callable[[list[str]], Iterable[Iterable[int]]],
) -> BatchFunction:
    """Build a text encoder from a function that maps byte-alphabet pre-tokens to token ids.

    Most words repeat, so results are cached and splitting and merging run once per distinct word.
    """
    split = _make_splitter()

    @remembering
    def encode_words(words: pa.Array) -> pa.Array:
        data, word_offsets = get_bytes_and_offsets(words)
        chars = to_byte_alphabet(data.tobytes())
        offsets = _pretoken_offsets(words, split)
        ids = pack_token_ids(
            encode_pretokens(
                [chars[start:end] for start, end in pairwise(offsets.tolist())]
            )
        )
        return concat_by_offsets(ids, np.searchsorted(offsets, word_offsets))

    def encode(texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_safe_boundaries(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = encode_words(words.dictionary.cast(pa.string()))
        return concat_by_offsets(
            ids.take(words.indices), np.searchsorted(word_offsets, text_offsets)
        )

    return encode


def _pretoken_offsets(words: pa.Array, split: Callable[[str], list[str]]) -> np.ndarray:
    """Return each pre-token's byte offset in the concatenated `words`, plus the final end offset."""
    _, offsets = get_bytes_and_offsets(words)
    mixed_indices = np.flatnonzero(
        pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
    )
    pretokens = [
        pretoken
        for word in to_python_list(words.take(mixed_indices))
        for pretoken in split(word)
    ]
    _, pretoken_offsets = get_bytes_and_offsets(pa.array(pretokens, pa.string()))
    starts = concat_ranges(offsets[mixed_indices], np.diff(offsets)[mixed_indices])[
        pretoken_offsets[:-1]
    ]
    return sorted_distinct(np.concatenate([offsets, starts]))


def _make_splitter() -> Callable[[str], list[str]]:
    """Build a function that splits a word into pre-tokens.

    `regex` is faster but recognizes newer Unicode letters than the tokenizer libraries do, so
    words that may contain them fall back to `tokenizers`.
    """
    find_all = regex.compile(SPLIT_PATTERN).findall
    fallback_splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(SPLIT_PATTERN), "isolated"
    )

    def split(word: str) -> list[str]:
        if word.isascii() or word.strip().isprintable():
            return find_all(word)
        return [pretoken for pretoken, _ in fallback_splitter.pre_tokenize_str(word)]

    return split


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 texts that are pre-token boundaries regardless of context.

    These are text boundaries, before a space or newline that follows non-whitespace, after such a
    newline if visible ASCII follows, and before a period or comma that follows a letter from a to z.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    next_byte = padded[3:]
    # Non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte ones).
    maybe_unicode_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = (
        ((next_byte == ord(" ")) | (next_byte == ord("\n")))
        & (prev1 > ord(" "))
        & ~maybe_unicode_space
    )
    next_is_visible = (next_byte > ord(" ")) & (next_byte <= ord("~"))
    is_boundary[1:] |= is_boundary[:-1] & ((prev1 == ord("\n")) & next_is_visible)[1:]
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary |= ((next_byte == ord(".")) | (next_byte == ord(","))) & after_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
