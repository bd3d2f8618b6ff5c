"""Tests comparing the Bloom filter language model and the unigram baseline with exact counts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan
from vigia.llm.frequency_filter import build_filter, probe_levels
from vigia.llm.language_model import BloomLanguageModel
from vigia.llm.ngrams import Smoothing
from vigia.llm.queries import language_model_scores
from vigia.llm.word_counts import WordCounts

END_TOKEN = None


def tokenize(text):
    return [*split_words(text, lower=True), END_TOKEN]


def fit_reference_baseline(train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), counts.total(), log_prob

    return score


def fit_reference_model(train_texts, order, smoothing):
    def iter_ngrams(text):
        tokens = [END_TOKEN, *tokenize(text)]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    exact_counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    quantized_counts = Counter(
        {
            ngram: 1.5 * 2 ** (n.bit_length() - 1) - 0.5
            for ngram, n in exact_counts.items()
        }
    )
    unigram_counts = [n for ngram, n in exact_counts.items() if len(ngram) == 1]

    def score(text):
        log_prob = 0.0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            prob = (quantized_counts[unigram] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
            for ngram in higher_order_ngrams:
                prior = smoothing.prior_count
                lower_order_weight = smoothing.lower_share
                ngram_prob = (quantized_counts[ngram] + prior * prob) / (
                    quantized_counts[ngram[:-1]] + prior
                )
                prob = lower_order_weight * prob + (1 - lower_order_weight) * ngram_prob
            log_prob += math.log10(prob)
        return log_prob

    return score


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, corpus_dir, texts
):
    rows = language_model_scores(spark, corpus_dir).collect()
    baseline = fit_reference_baseline(
        text for doc_id, text in texts.items() if get_fold(doc_id) != 1
    )
    assert_same_rows(
        [row[:6] for row in rows],
        [
            (doc_id, get_fold(doc_id) == 1, *baseline(text))
            for doc_id, text in texts.items()
        ],
    )
    assert all(row.score < 0 for row in rows)
    assert (
        np.median(
            [
                (row.score - row.base_score) / row.n_tokens
                for row in rows
                if row.held_out
            ]
        )
        > 0
    )


@pytest.mark.parametrize("common_words", [0, 20])
def test_non_broadcast_word_counts_fall_back_to_join(cluster_like, common_words):
    train_texts = [generate_text(n, 200) for n in range(10)] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(
        documents(cluster_like, [*train_texts, generate_text(99, 200)])
    )
    counts = WordCounts.of(documents(cluster_like, train_texts))
    baseline = fit_reference_baseline(train_texts)
    scored_df = counts.scored(docs.union(docs), common_words=common_words)
    assert_same_rows(
        [
            (r.doc_id, r.n_tokens, r.n_known, counts.tokens, r.base_score, r.row)
            for r in scored_df.collect()
        ],
        [(row.doc_id, *baseline(row.text), "extra") for row in docs.collect()] * 2,
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_quantized_reference_except_for_false_positives(spark, order):
    train_texts = [generate_text(n, 300, 200) for n in range(30)] + ["", None]
    texts = [*(generate_text(n, 2, 200) for n in range(400)), "", None]
    smoothing = Smoothing(prior_count=5, lower_share=0.2)
    model = BloomLanguageModel.train(
        documents(spark, train_texts), order, text_bytes_per_shard=20_000
    )
    reference_score = fit_reference_model(train_texts, order, smoothing)
    scored_rows = model.scored(documents(spark, texts), smoothing).collect()
    errors = np.array([row.score - reference_score(row.text) for row in scored_rows])
    assert model.shards > 1
    assert np.mean(np.abs(errors) < 1e-9) > 0.7 and np.abs(errors).mean() < 0.15


def test_cogrouped_shard_scoring_matches_broadcast_scoring(cluster_like):
    train_docs = documents(cluster_like, [generate_text(0, 12)])
    docs = with_conflicting_columns(
        documents(
            cluster_like, [*EDGE_CASE_TEXTS, *(generate_text(n, 90) for n in range(9))]
        )
    )
    model = BloomLanguageModel.train(train_docs, 3, text_bytes_per_shard=10)
    broadcast_df = model.scored(docs)
    cogrouped_df = model.scored(docs, broadcast_bytes=0)
    assert model.table.count() < model.shards
    assert (
        "FlatMapCoGroups" in get_physical_plan(cogrouped_df)
        and cogrouped_df.columns == broadcast_df.columns
    )
    assert_same_rows(cogrouped_df, broadcast_df)


def test_score_depends_on_word_order(spark):
    sentence = " ".join(f"word{i}" for i in range(30))
    model = BloomLanguageModel.train(documents(spark, [sentence] * 200))
    docs = documents(spark, [sentence, " ".join(reversed(sentence.split()))])
    scores = dict(model.scored(docs).select("doc_id", "score").collect())
    assert scores[0] > scores[1] + 20


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = rng.zipf(2, 100_000)
    counts[::2] = 0
    bloom_filter = build_filter(keys, counts)
    levels = probe_levels(
        bloom_filter,
        np.zeros(len(keys), int),
        np.full(len(keys), len(bloom_filter)),
        keys,
    )
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert errors.min() == 0 and np.mean(errors > 0) < 0.02
