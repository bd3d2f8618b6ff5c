"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, frame
from vigia.llm.byte_bpe import ByteBpeTokenizer, read_ranks, serialize_model
from vigia.llm.pretokens import TOKEN_ID_DTYPE, SPLIT_PATTERN
from vigia.llm.queries import token_round_trip
from vigia.llm.tables import resolve_vocabulary_path

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, texts, ranks):
    expected_ids = dict(
        zip(texts, map(make_reference_encoder(ranks), texts.values()), strict=True)
    )
    assert_same_rows(
        token_round_trip(spark, corpus_dir),
        [
            (
                doc_id,
                len(expected_ids[doc_id]),
                *(
                    sha256(x).hexdigest()
                    for x in (expected_ids[doc_id], (text or "").encode())
                ),
            )
            for doc_id, text in texts.items()
        ],
    )


def test_mixed_whitespace_punctuation_and_scripts_match_tiktoken(spark, ranks):
    rng = random.Random(1)
    fragments = [*"   \n\n\t\r\x0b\x1c\x85\xa0    　.,'!–s…aé7Ⅷ字💡", "'ll", "the"]
    # Letters defined only in the latest Unicode versions.
    fragments += ["\u0558", "\ua7ce"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    encode = make_reference_encoder(ranks)
    assert_same_rows(
        docs.select("doc_id", ByteBpeTokenizer(spark, ranks).encode(col("text"))),
        [(doc_id, encode(text).tobytes()) for doc_id, text in enumerate(texts)],
    )


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark):
    tokenizer = ByteBpeTokenizer(
        spark, SINGLE_BYTE_RANKS | {b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 900}
    )
    docs = documents(spark, ["abc", "aaa", "xyz", "xyzx"]).orderBy("doc_id")
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE)
        for (ids,) in docs.select(tokenizer.encode("text")).collect()
    ]
    assert list(map(list, actual)) == [
        [97, 300],
        [302, 97],
        [900],
        [120, 121, 122, 120],
    ]
    ids_df = frame(
        spark,
        "ids binary",
        [(np.array([900, 299, 5_000], TOKEN_ID_DTYPE).tobytes(),), (None,)],
    )
    assert_same_rows(
        ids_df.select(tokenizer.decode("ids")), [("xyz��".encode(),), (b"",)]
    )


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 7}, SINGLE_BYTE_RANKS | {b"ab": 2**24}],
)
def test_rejects_vocabulary_that_cannot_be_represented_exactly(ranks):
    with pytest.raises(ValueError):
        serialize_model(ranks)
