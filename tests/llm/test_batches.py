"""Tests for the slicing and caching helpers that bound worker memory usage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from vigia.llm import batches


def test_slices_stay_near_target_size_without_splitting_texts():
    texts = ["aaaa", None, "bb", "c" * 50, "dd", "eee", "f"]
    actual = [chunk.to_pylist() for chunk in batches.slices(pa.array(texts), 5)]
    assert actual == [["aaaa", "", "bb"], ["c" * 50], ["dd", "eee"], ["f"]]


def record_cache_misses(calls, **cache_options):
    misses = []
    cached_upper = batches.remembering(
        lambda words: misses.append("".join(words.to_pylist())) or pc.utf8_upper(words),
        **cache_options,
    )
    results = [
        cached_upper(pa.array(list(words), pa.string())).to_pylist() for words in calls
    ]
    assert results == [list(words.upper()) for words in calls]
    return misses


def test_computes_only_uncached_words():
    assert record_cache_misses(["", "ab", "cb", "", "ba", "dcea"]) == [
        "",
        "ab",
        "c",
        "de",
    ]


def test_full_cache_retains_only_most_recent_words():
    assert record_cache_misses(["ab", "bc", "ac"], most_bytes=25) == ["ab", "c", "a"]
