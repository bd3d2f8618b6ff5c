"""A quality classifier trained on pairwise document preferences (Bradley-Terry model).

A document's strength is a linear function of its style features, and the odds that one document
is preferred to another are the exponential of their strength difference. Strengths only define a
ranking, so the decision threshold is chosen afterwards as a quantile of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
)

from vigia.llm.batches import to_list_array, make_text_udf
from vigia.llm.style_features import NUM_FEATURES, extract_style_features
from vigia.llm.tables import sample_by_hash, resolve_quality_labels, sanitized_text
from vigia.operators.joins import lookup_join
from vigia.operators.percentiles import exact_percentiles
from vigia.sources.scratch import materialize

PASS_THRESHOLD = 0.3

_NEWTON_ITERATIONS = 30
_BINS_PER_UNIT = 100
_MAX_STRENGTH = 200


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per style feature."""

    weights: tuple[float, ...]

    def strength(self) -> Column:
        """Return the strength of the full `text`, or 0 if it is null or empty."""
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> pa.Array:
            # Unlike a matrix product, a row-wise sum gives the same result regardless of batching.
            return pa.array((extract_style_features(texts) * weights).sum(axis=1))

        return make_text_udf(compute_strengths, "double")(sanitized_text())


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker and the minimum strength at which a document is classified as good."""

    ranker: Ranker
    threshold: float

    def score(self, strength: Column | None = None) -> Column:
        """Return a score from 0 to 1 that equals `PASS_THRESHOLD` at the threshold strength.

        Pass a precomputed `strength` column to avoid recomputing it.
        """
        strength = self.ranker.strength() if strength is None else strength
        return PASS_THRESHOLD / (
            PASS_THRESHOLD + (1 - PASS_THRESHOLD) * exp(self.threshold - strength)
        )

    def passing(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to passing rows, adding no columns. Identical texts get the same result."""
        return docs.filter(self.score() >= PASS_THRESHOLD)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    quantile: float | None = None,
    max_examples: int = 10_000,
) -> tuple[QualityClassifier, DataFrame]:
    """Train a classifier and return it with the materialized `doc_id` and `strength` of every row.

    The ranker is fitted on at most `max_examples` labelled documents. The threshold is the exact
    `quantile` of all document strengths, defaulting to the quantile that best fits the full label
    set. Unless both classes are present in the labels, every document has strength 0 and passes.
    """
    labels = materialize(resolve_quality_labels(labels), "labels")
    ranker = fit_ranker(docs, build_preference_pairs(labels, max_examples))
    strengths = materialize(
        docs.select("doc_id", ranker.strength().alias("strength")), "strengths"
    )
    threshold_quantile = (
        find_threshold_quantile(strengths, labels) if quantile is None else quantile
    )
    rows = exact_percentiles(
        strengths, [], "strength", {"threshold": threshold_quantile}
    ).collect()
    return QualityClassifier(ranker, rows[0].threshold if rows else 0.0), strengths


def build_preference_pairs(
    labels: DataFrame, max_examples: int, rounds: int = 10
) -> DataFrame:
    """Return `winner` and `loser` ids, pairing each sampled document with the other class per round.

    `labels` has one row per document, with `doc_id` and `good`. Each class gets half the sample.
    """
    good_ids, bad_ids = (
        sorted(
            row.doc_id
            for row in sample_by_hash(
                labels.filter(condition), max_examples // 2
            ).collect()
        )
        for condition in (col("good"), ~col("good"))
    )
    rng = np.random.default_rng(0)
    pairs_per_round = max(len(good_ids), len(bad_ids)) if good_ids and bad_ids else 0

    def shuffle_and_repeat(ids: Sequence[int]) -> np.ndarray:
        permutations = [
            np.resize(rng.permutation(ids), pairs_per_round) for _ in range(rounds)
        ]
        return np.concatenate(permutations).astype(np.int64)

    return labels.sparkSession.createDataFrame(
        pa.table(
            {
                "winner": shuffle_and_repeat(good_ids),
                "loser": shuffle_and_repeat(bad_ids),
            }
        )
    )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    l2_penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker on at most `max_pairs` distinct `winner` and `loser` pairs, sampled by hash.

    Pairs that reference a document missing from `docs` are dropped.
    """
    pairs = sample_by_hash(
        preferences.select("winner", "loser").dropna().distinct(), max_pairs
    )
    pairs = materialize(pairs, "preferences")
    doc_ids = broadcast(
        pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()
    )
    features_udf = make_text_udf(_extract_feature_arrays, "array<double>")
    features_by_id = dict(
        docs.select("doc_id", "text")
        .join(doc_ids, "doc_id", "left_semi")
        .select("doc_id", features_udf(sanitized_text()).alias("features"))
        # Deduplicate so that rows sharing a doc_id yield a single example.
        .groupBy("doc_id")
        .agg(F.min("features"))
        .collect()
    )
    feature_matrix = np.array(list(features_by_id.values())).reshape(-1, NUM_FEATURES)
    index_by_id = {doc_id: index for index, doc_id in enumerate(features_by_id)}
    valid_pairs = [
        pair
        for pair in sorted(pairs.collect())
        if all(doc_id in index_by_id for doc_id in pair)
    ]
    winners, losers = (
        feature_matrix[[index_by_id[pair[side]] for pair in valid_pairs]]
        for side in (0, 1)
    )
    return Ranker(tuple(fit_pairwise_weights(winners - losers, l2_penalty).tolist()))


def fit_pairwise_weights(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss of winner-minus-loser rows by Newton's method."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)
    ridge = l2_penalty * max(num_pairs, 1)
    for _ in range(_NEWTON_ITERATIONS):
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_probs @ differences
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences + ridge * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def find_threshold_quantile(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all strengths that misclassifies the fewest labelled documents.

    Strengths are binned in steps of 0.01 from -200 to 200, so at most 40,001 rows are collected.
    """
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    histogram = (
        lookup_join(strengths, labels, "doc_id")
        .groupBy(floor(clipped * _BINS_PER_UNIT))
        .agg(count("*"), count_if("good"), count_if(~col("good")))
        .collect()
    )
    _, cum_total, cum_good, cum_bad = np.cumsum(
        [(0, 0, 0, 0), *sorted(histogram)], axis=0
    ).T
    relative_errors = cum_good - cum_bad
    best_bins = np.flatnonzero(relative_errors == relative_errors.min())
    # Subtract half a rank to put the threshold midway between the two documents it separates.
    return float(
        np.clip(
            (cum_total[best_bins[len(best_bins) // 2]] - 0.5)
            / max(cum_total[-1] - 1, 1),
            0,
            1,
        )
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_style_features(texts).ravel(), np.full(len(texts), NUM_FEATURES)
    )
