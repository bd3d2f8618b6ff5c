"""Shared data fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, write_corpus


@pytest.fixture(scope="package")
def texts():
    """Return the sample and edge-case texts, keyed by document ID."""
    sample_texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    return sample_texts | dict(enumerate(EDGE_CASE_TEXTS, 10**12))


@pytest.fixture(scope="package")
def corpus_dir(tmp_path_factory, texts):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
            for doc_id, text in texts.items()
        ],
        labels=read_sample_rows("labels"),
        embeddings=read_sample_rows("embeddings", "sf0.1"),
    )


@pytest.fixture(scope="package")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
