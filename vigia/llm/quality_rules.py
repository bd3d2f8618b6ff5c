"""Interpretable rules for filtering low-quality documents, learned from labelled examples.

Text statistics and rules are evaluated as built-in Spark expressions, so applying them needs no
Python UDFs and no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from vigia.llm.decision_list import Rule, first_matching_rule, learn_rules
from vigia.llm.tables import sample_by_hash, resolve_quality_labels, sanitized_text
from vigia.llm.text_statistics import compute_text_statistics

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_STATS_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = (*_STATS_COLUMNS, "base_failed", "kept", "reason")


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents with `quality` 0 that pass the two base checks.

    Training uses at most `max_examples` labelled documents, sampled by hash. Unless both classes
    are present, no rules are learned and only the base checks apply.
    """
    sampled_labels = broadcast(
        sample_by_hash(resolve_quality_labels(labels), max_examples)
    )
    stats = col("counts")
    features = _build_features(stats)
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            "doc_id",
            "good",
            explode(array(compute_text_statistics(sanitized_text()))).alias("counts"),
        )
        .filter(_base_failure_reason(stats).isNull())
        # Deduplicate so that rows sharing a doc_id yield a single example.
        .groupBy("doc_id", "good")
        .agg(F.min(array(*features.values())).alias("values"))
        .collect()
    )
    examples.sort()
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(features)
    )
    is_bad = np.array([not example.good for example in examples], bool)
    rules = learn_rules(dict(zip(features, feature_matrix.T, strict=True)), is_bad)
    log.info(
        "quality rules from %d examples: %s", len(examples), "; ".join(map(str, rules))
    )
    return rules


def with_quality_checks(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add five text statistics, `base_failed`, `kept` and the rejection `reason` to `docs`.

    The base checks reject texts with fewer than 20 words, including null and empty ones, and texts
    with over 30% of their words in repeated 8-grams. Other texts are rejected by the first matching
    rule, if any. Checks run on the full text, and existing columns with these names are replaced.
    """
    result = _evaluate_rules(rules)
    return docs.withColumn("kept", result).withColumns(
        {name: col("kept")[name] for name in _RESULT_COLUMNS}
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter `docs` to the rows that pass the base checks and `rules`, adding no columns."""
    return docs.filter(_evaluate_rules(rules)["kept"])


def _evaluate_rules(rules: Sequence[Rule]) -> Column:
    def build_result(stats: Column) -> Column:
        base_failure = _base_failure_reason(stats)
        reason = coalesce(
            base_failure, first_matching_rule(rules, _build_features(stats))
        )
        values = [
            *(stats[name] for name in _STATS_COLUMNS),
            base_failure.isNotNull(),
            reason.isNull(),
            reason,
        ]
        return struct(
            *(
                value.alias(name)
                for name, value in zip(_RESULT_COLUMNS, values, strict=True)
            )
        )

    return transform(array(compute_text_statistics(sanitized_text())), build_result)[0]


def _base_failure_reason(stats: Column) -> Column:
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )
    return when(stats["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def _build_features(stats: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return stats[numerator] / greatest(stats[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "doubled_word_share": ratio("n_doubled_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": stats["n_words"].cast("double"),
    }
