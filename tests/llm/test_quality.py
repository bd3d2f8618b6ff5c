"""Tests for exact text statistics and held-out accuracy of the quality rules and classifier."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_fold,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, frame, get_physical_plan, get_sample_dir
from vigia.llm.decision_list import Condition, Rule, learn_rules
from vigia.llm.quality_ranking import fit_ranker, fit_pairwise_weights, train_classifier
from vigia.llm.quality_rules import (
    learn_quality_rules,
    filter_by_rules,
    with_quality_checks,
)
from vigia.llm.queries import quality_scores, quality_verdicts
from vigia.llm.style_features import extract_style_features
from vigia.llm.tables import sample_by_hash

LABELS_SCHEMA = "doc_id long, quality int"


def reference_text_stats(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def get_holdout_labels():
    return {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows("labels")
        if not get_fold(row["doc_id"])
    }


def test_text_stats_match_reference_and_rules_reject_low_quality_holdout(
    spark, corpus_dir, texts
):
    result = quality_verdicts(spark, corpus_dir)
    rows = {row.doc_id: row for row in result.collect()}
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: reference_text_stats(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in rows.values() if row.base_failed)
    labeled_predictions = [
        (rows[doc_id].kept, label)
        for doc_id, label in get_holdout_labels().items()
        if not rows[doc_id].base_failed
    ]
    assert np.mean([kept for kept, label in labeled_predictions if label]) > 0.97
    assert np.mean([kept for kept, label in labeled_predictions if not label]) < 0.2
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))


def test_applies_base_checks_then_rules_in_order(spark):
    def make_numbered_words(start, count):
        return " ".join(f"w{number}" for number in range(start, start + count))

    texts = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        f"{make_numbered_words(0, 9)} {make_numbered_words(100, 42)} {make_numbered_words(0, 9)}",
        f"{make_numbered_words(0, 9)} {make_numbered_words(100, 41)} {make_numbered_words(0, 9)}",
        make_numbered_words(0, 20) + " ###" * 4,
        make_numbered_words(0, 99) + " ###" * 4,
    ]
    has_many_symbols = Condition("symbols_per_word", True, 0.1)
    is_long = Condition("n_words", True, 99.0)
    rules = [Rule((has_many_symbols, is_long)), Rule((has_many_symbols,))]
    docs = with_conflicting_columns(documents(spark, texts))
    assert [
        row.reason
        for row in with_quality_checks(docs, rules).orderBy("doc_id").collect()
    ] == [
        *("too short", None, None, "repetitive"),
        *("symbols_per_word > 0.1", "symbols_per_word > 0.1 AND n_words > 99.0"),
    ]
    assert_same_rows(filter_by_rules(docs, rules), docs.where("doc_id in (1, 2)"))


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    def generate_examples(seed):
        features = dict(
            zip("abcd", np.random.default_rng(seed).random((4, 4_000)), strict=True)
        )
        return features, ((features["a"] > 0.7) & (features["b"] < 0.4)) | (
            features["c"] > 0.9
        )

    (train_features, train_labels), (test_features, test_labels) = generate_examples(
        0
    ), generate_examples(1)
    rules = learn_rules(
        train_features, train_labels ^ (np.random.default_rng(2).random(4_000) < 0.03)
    )
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.985
    )
    assert sum(len(rule.conditions) for rule in rules) <= 10


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0), (1, None), (None, 1)]]
)
def test_empty_or_single_class_labels_reject_no_documents(spark, labels):
    docs = documents(spark, [generate_text(n, 50) for n in range(3)])
    labels = frame(spark, LABELS_SCHEMA, labels)
    assert learn_quality_rules(docs, labels) == []
    assert train_classifier(docs, labels)[0].passing(docs).count() == 3


def test_classifier_predicts_holdout_labels(spark, corpus_dir, texts):
    rows = {row.doc_id: row for row in quality_scores(spark, corpus_dir).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (
            get_fold(doc_id) == 0,
            row.score >= 0.3,
        )
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in get_holdout_labels().items()
            ]
        )
        > 0.95
    )
    assert len({(texts[doc_id], row.score) for doc_id, row in rows.items()}) == len(
        set(texts.values())
    )


def test_scores_are_independent_of_holdout_labels_and_unrelated_columns(
    spark, tmp_path
):
    docs = [
        row | {"lang": None, "source": "x"}
        for row in read_sample_rows("documents", "sf0.001")
    ]
    labels = [
        row
        | {"quality": row["quality"] if get_fold(row["doc_id"]) else 1 - row["quality"]}
        for row in read_sample_rows("labels", "sf0.001")
    ]
    modified_dir = write_corpus(tmp_path, documents=docs[::-1], labels=labels * 2)
    assert_same_rows(
        quality_scores(spark, modified_dir),
        quality_scores(spark, get_sample_dir("sf0.001")),
    )


def test_pairwise_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_pairwise_weights(
        np.where(first_preferred[:, None], differences, -differences), 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_ranker_learns_from_pairwise_preferences_only(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(n, 300) + "# " * 9 * n for n in range(20)])
    )
    pairs = frame(
        spark,
        "winner long, loser long",
        [(n, n + 4) for n in range(0, 40, 2)] + [(1, None)],
    )
    strengths = dict(
        docs.select("doc_id", fit_ranker(docs, pairs).strength()).collect()
    )
    assert all(strengths[n] > strengths[n + 6] for n in range(1, 14, 2))


def test_quantile_sets_rejection_rate_over_all_documents(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(n, 60) + "#" * n for n in range(100)])
    )
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n < 50)) for n in range(0, 100, 7)])
    classifier, _ = train_classifier(docs, labels, quantile=0.25)
    passing_docs = classifier.passing(docs)
    assert (passing_docs.count(), passing_docs.columns) == (75, docs.columns)


def test_style_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["one one", "one two one two"]
    unbatched_features = np.concatenate(
        [extract_style_features(pa.array([text])) for text in texts]
    )
    assert (extract_style_features(pa.array(texts)) == unbatched_features).all()


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        sample_by_hash(spark.range(0, 5_000, 1, num_partitions), 100).collect()
        for num_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 100
        and single_partition_sample == multi_partition_sample
    )
