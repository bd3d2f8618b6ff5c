"""Per-row text statistics, computed with built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    get,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

REPEAT_NGRAM_SIZE = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The regex character class counted by each output field.
_CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the
    non-blank lines that duplicate an earlier line, `n_doubled_words` the words that equal the next
    word, and `n_repeat_words` the words covered by any 8-gram that occurs more than once in the
    text.
    """
    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    # Strip lowercase letters and whitespace (most of prose) so each class count scans a short string.
    stripped = regexp_replace(text, f"[a-z{_WHITESPACE_CHARS}]+", "")

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(words)),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
        } | {
            name: length(regexp_replace(parts["marks"], f"[^{char_class}]+", ""))
            for name, char_class in _CHAR_CLASSES.items()
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines"), stripped.alias("marks")),
        build_counts,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if used inside a higher-order function."""
    return transform(array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts; the rest have their n-grams sorted and compared word by word.
    """

    def count_from_hashes(hashes: Column) -> Column:
        def build_window(ngram_hash: Column, start: Column) -> Column:
            ngram = F.slice(words, start + 1, REPEAT_NGRAM_SIZE)
            return struct(
                ngram_hash.alias("hash"), ngram.alias("run"), start.alias("start")
            )

        starts = _evaluate_once(
            sort_array(transform(hashes, build_window)), _repeated_ngram_starts
        )
        return when(
            _count_duplicates(hashes) > 0, _evaluate_once(starts, _count_covered_words)
        ).otherwise(0)

    hashes = _ngram_hashes(words, REPEAT_NGRAM_SIZE)
    return when(
        size(words) > REPEAT_NGRAM_SIZE, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _ngram_hashes(words: Column, n: int) -> Column:
    """Hash each word n-gram by combining the hashes of its halves. `n` must be a power of two."""
    if n == 1:
        return transform(words, lambda word: xxhash64(word))
    half = n // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, half + 1, size(half_hashes))
        return transform(
            right_hashes,
            lambda right, i: half_hashes[i].bitwiseXOR(shiftleft(right, half)),
        )

    return _evaluate_once(_ngram_hashes(words, half), combine_halves)


def _repeated_ngram_starts(windows: Column) -> Column:
    def is_same_ngram(left: Column, right: Column) -> Column:
        return (left["hash"] == right["hash"]) & (left["run"] == right["run"])

    def is_repeated(window: Column, i: Column) -> Column:
        return is_same_ngram(window, get(windows, i - 1)) | is_same_ngram(
            window, get(windows, i + 1)
        )

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
