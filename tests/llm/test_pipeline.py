"""Tests for the corpus pipeline and queries on empty input tables."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from vigia.llm import queries
from vigia.session import run_concurrently


def test_empty_tables_produce_empty_results(spark, empty_corpus_dir):
    jobs = [
        corpus_pipeline.run,
        *(
            queries.token_round_trip,
            queries.near_duplicate_groups,
            queries.quality_verdicts,
        ),
        *(
            queries.sequence_boundaries,
            queries.quality_scores,
            queries.word_piece_counts,
        ),
        *(
            queries.nearest_embeddings,
            queries.personal_data_spans,
            queries.language_model_scores,
        ),
    ]
    results = run_concurrently(
        spark, lambda job: job(spark, empty_corpus_dir).collect(), jobs, 5
    )
    assert results == [[]] * len(jobs)
