"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy longest-match tokenization backtracks after every piece. Here the vocabulary trie has failure
links instead, and each node stores the number of tokens emitted when its link is followed
(Song et al., "Fast WordPiece Tokenization", 2021), so every character is read once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vigia.llm.batches import (
    BatchFunction,
    to_python_list,
    remembering,
    make_stateful_text_udf,
    to_struct_array,
)
from vigia.llm.tables import sanitized_text
from vigia.llm.words import TokenizedTexts

CONTINUATION_PREFIX = "##"

# Each punctuation mark, symbol and Chinese character counts as a separate word.
WORD_PATTERN = r"[^\s\p{P}\p{S}\p{Han}]+|\S"

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START, _WORD_INSIDE, _NOWHERE = 0, 1, -1


class WordPieceAutomaton(NamedTuple):
    """A trie with one root for word-initial pieces and another for continuation pieces."""

    children: list[dict[str, int]]
    failures: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> WordPieceAutomaton:
        """Build the automaton from a vocabulary whose continuation pieces start with `##`."""
        children, terminal_nodes = _build_trie(vocabulary)
        failures = [_NOWHERE] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for char, node in children[parent].items():
                if node in terminal_nodes:
                    failures[node], pop_counts[node] = _WORD_INSIDE, 1
                    continue
                fallback = failures[parent]
                num_tokens = pop_counts[parent]
                while fallback != _NOWHERE and char not in children[fallback]:
                    fallback, num_tokens = (
                        failures[fallback],
                        num_tokens + pop_counts[fallback],
                    )
                if fallback != _NOWHERE:
                    failures[node], pop_counts[node] = (
                        children[fallback][char],
                        num_tokens,
                    )
        return cls(children, failures, pop_counts)

    def pieces_in(self, word: str) -> int:
        """Return the number of greedy longest-match pieces in `word`, or 0 if tokenization fails."""
        children, failures, pop_counts = self
        node, num_tokens = _WORD_START, 0
        for char in word:
            while (child := children[node].get(char)) is None:
                node, num_tokens = failures[node], num_tokens + pop_counts[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _WORD_INSIDE:
            node, num_tokens = failures[node], num_tokens + pop_counts[node]
        return num_tokens if node == _WORD_INSIDE else 0


def with_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add or overwrite the `n_words`, `n_tokens` and `n_unknown` columns of `docs`.

    A word that cannot be tokenized counts as one unknown token. Words and texts have no length
    limit, and null or blank texts get zero counts. Rows are counted independently, with no shuffle.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        tuple(WordPieceAutomaton.of(vocabulary))
    )
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = make_stateful_text_udf(partial(_make_token_counter, tables), schema)(
        sanitized_text()
    )
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file with one piece per line, or a SentencePiece `.model`.

    SentencePiece marks word-initial pieces rather than continuation pieces. As in any WordPiece
    vocabulary, its single characters are allowed in both positions.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            return file.read().split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuations = [piece for piece in pieces if not piece.startswith("▁")]
    initial_pieces = [
        piece[1:] for piece in pieces if piece.startswith("▁") and piece.strip("▁")
    ]
    single_chars = [piece for piece in continuations if len(piece) == 1]
    # Drop initial pieces starting with `##`: they would be read as continuations and match no word.
    initial_pieces = [
        piece for piece in initial_pieces if not piece.startswith(CONTINUATION_PREFIX)
    ]
    return [
        *dict.fromkeys(initial_pieces + single_chars),
        *(CONTINUATION_PREFIX + piece for piece in continuations),
    ]


def _build_trie(vocabulary: Iterable[str]) -> tuple[list[dict[str, int]], set[int]]:
    children: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for piece in vocabulary:
        node = _WORD_INSIDE if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for char in piece.removeprefix(CONTINUATION_PREFIX):
            node = children[node].setdefault(char, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)
    return children, terminal_nodes


def _make_token_counter(tables: Broadcast) -> BatchFunction:
    count_pieces = WordPieceAutomaton(*tables.value).pieces_in
    split_words = regex.compile(WORD_PATTERN).findall

    def count_chunk(chunk: str) -> tuple[int, int, int]:
        piece_counts = list(map(count_pieces, split_words(chunk)))
        num_unknown = piece_counts.count(0)
        return len(piece_counts), sum(piece_counts) + num_unknown, num_unknown

    @remembering
    def count_chunks_cached(chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(map(count_chunk, to_python_list(chunks))),
            pa.list_(pa.int32(), len(_COUNT_COLUMNS)),
        )

    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = TokenizedTexts.of(texts)
        counts = (
            count_chunks_cached(chunks.vocabulary).flatten().to_numpy().astype(np.int64)
        )
        count_matrix = counts.reshape(-1, len(_COUNT_COLUMNS))
        return to_struct_array(
            **dict(zip(_COUNT_COLUMNS, map(chunks.totals, count_matrix.T), strict=True))
        )

    return count_batch
