"""Tests comparing sequence packing with concatenated output from the tokenizers library."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, get_physical_plan
from vigia.llm.packing import _make_encoder, pack_documents, assemble_sequences
from vigia.llm.pretokens import TOKEN_ID_DTYPE
from vigia.llm.queries import sequence_boundaries
from vigia.llm.tables import resolve_vocabulary_path

PROC_STATUS_PATH = Path("/proc/self/status")


def make_reference_encoder(vocab_name, end_id=0):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocab_name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def test_packs_every_token_once_into_full_contiguous_sequences(
    cluster_like, corpus_dir, texts
):
    expected_ids = dict(
        zip(
            texts,
            map(make_reference_encoder("byte_bpe_50k.json"), texts.values()),
            strict=True,
        )
    )
    result = sequence_boundaries(cluster_like, corpus_dir)
    packed_counts, position = Counter(), 0
    for segment in sorted(
        result.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        segment_ids = np.array(
            expected_ids[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            TOKEN_ID_DTYPE,
        )
        assert (segment.sequence_id, segment.offset) == divmod(position, 1024)
        assert 0 < segment.length <= 1024 - segment.offset
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(expected_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(segment_ids)
        packed_counts[segment.doc_id] += segment.length
        position += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected_ids.items()
    }
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_can_be_reconstructed_from_sequences_across_partitions(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:8]),
        *((n, generate_text(n, 40)) for n in range(8, 40)),
        (9, generate_text(9, 40)),
    ]
    rows.append((None, "no id"))
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).repartition(7)
    )
    segments_df = pack_documents(
        docs, resolve_vocabulary_path(name), length=50, end_id=99_999
    )
    sequences = (
        assemble_sequences(segments_df, length=50, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    reconstructed = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert sequence.doc_ids == [segment.doc_id for segment in sequence.boundaries]
        for segment in sequence.boundaries:
            reconstructed += [] if segment.start else [(segment.doc_id, [])]
            reconstructed[-1][1].extend(
                ids[segment.offset : segment.offset + segment.length]
            )
    encode = make_reference_encoder(name, 99_999)
    assert sorted(map(repr, reconstructed)) == sorted(
        repr((doc_id, encode(text))) for doc_id, text in rows
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {50}


@pytest.mark.parametrize(
    ("texts", "ids"), [(3, [0, 0, 0, 7, 7, 7, 7, 7]), (4, [0, 0, 0, 0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, texts, ids):
    vocab_path = resolve_vocabulary_path("byte_bpe_50k.json")
    segments_df = pack_documents(documents(spark, [None] * texts), vocab_path, length=8)
    (last_sequence,) = assemble_sequences(segments_df, length=8, pad_id=7).collect()
    assert (
        last_sequence.n_tokens,
        np.frombuffer(last_sequence.ids, TOKEN_ID_DTYPE).tolist(),
    ) == (texts, ids)


def kilobytes_after_each_task(tasks):
    tokenizer_json = Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    texts = pa.array([generate_text(0, 20_000, 10**9)])
    rss_kb = []
    for _ in range(tasks):
        _make_encoder(tokenizer_json)(texts)
        rss_kb.append(
            int(PROC_STATUS_PATH.read_text().partition("VmRSS:")[2].split()[0])
        )
    return rss_kb


@pytest.mark.skipif(
    not PROC_STATUS_PATH.exists(), reason="memory is read the Linux way"
)
def test_reused_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rss_kb = pool.submit(kilobytes_after_each_task, 20).result()
    assert min(rss_kb[-3:]) - max(rss_kb[:6]) < 20_000
