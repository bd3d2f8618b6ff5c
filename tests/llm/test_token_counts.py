"""Tests comparing the longest-match WordPiece automaton with a naive greedy tokenizer."""

from __future__ import annotations

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows
from vigia.llm.queries import word_piece_counts
from vigia.llm.tables import resolve_vocabulary_path
from vigia.llm.token_counts import (
    WORD_PATTERN,
    WordPieceAutomaton,
    read_word_pieces,
    with_token_counts,
)

SHORT_STRINGS = st.text("abc", min_size=1, max_size=4)


def greedy_tokenize(word, vocabulary, max_piece_length=20):
    pieces, start = [], 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(start + max_piece_length, len(word)), start, -1)
        end = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if end is None:
            return []
        pieces.append(prefix + word[start:end])
        start = end
    return pieces


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.sets(SHORT_STRINGS, min_size=3),
    st.sets(SHORT_STRINGS, min_size=6),
    st.lists(SHORT_STRINGS, max_size=4),
)
def test_automaton_count_matches_greedy_tokenizer(
    initial_pieces, continuation_pieces, word_parts
):
    vocabulary, word = initial_pieces | {
        f"##{piece}" for piece in continuation_pieces
    }, "".join(word_parts)
    assert WordPieceAutomaton.of(vocabulary).pieces_in(word) == len(
        greedy_tokenize(word, vocabulary)
    )


def test_failure_link_can_emit_multiple_tokens():
    vocabulary = ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    reference_model = WordPiece(
        {piece: n for n, piece in enumerate(["?", *vocabulary])}, unk_token="?"
    )
    assert (
        WordPieceAutomaton.of(vocabulary).pieces_in("abcdz")
        == len(reference_model.tokenize("abcdz"))
        == 4
    )
    assert WordPieceAutomaton.of(vocabulary).pieces_in("abcd") == 0


def test_counts_tokens_without_truncating_documents(spark, corpus_dir, texts):
    vocabulary = set(read_word_pieces(resolve_vocabulary_path("piece_bpe_32k.model")))
    words_by_doc = {
        doc_id: regex.findall(WORD_PATTERN, text or "")
        for doc_id, text in texts.items()
    }
    piece_counts = {
        word: len(greedy_tokenize(word, vocabulary))
        for word in set().union(*words_by_doc.values())
    }
    assert_same_rows(
        word_piece_counts(spark, corpus_dir),
        [
            (
                doc_id,
                len(words),
                sum(piece_counts[w] or 1 for w in words),
                sum(not piece_counts[w] for w in words),
            )
            for doc_id, words in words_by_doc.items()
        ],
    )


def test_token_counts_overwrite_conflicting_columns_and_preserve_others(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n,\n", encoding="utf-8")
    docs = with_conflicting_columns(documents(spark, ["unaffable, unable? able"]))
    (row,) = with_token_counts(
        docs, read_word_pieces(str(tmp_path / "vocab.txt"))
    ).collect()
    assert (row.n_words, row.n_tokens, row.n_unknown, row.score) == (5, 8, 2, "extra")
