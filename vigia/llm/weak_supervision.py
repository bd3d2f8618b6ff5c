"""Weak supervision from the votes of labeling functions whose accuracy is unknown.

Expectation-maximisation estimates each labeling function's accuracy from their agreement (Dawid and
Skene, 1979). The resulting soft labels train a classifier that also uses other features, so it
generalizes to examples on which every function abstains (Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_HASH_BUCKETS = 1 << 16

# Accuracy prior: each labeling function starts with 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RELIABILITY_RANGE = (0.55, 0.99)
# The soft label of an example on which every labeling function abstains.
_NO_VOTE_PRIOR = 0.2
_EM_STEPS = 200
_EPOCHS = 100
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, from vote patterns and counts.

    A single vote carries no agreement signal, so only rows with two or more votes are used.
    """
    has_overlap = np.abs(votes).sum(axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posterior = _sigmoid(votes @ _logit(reliabilities))
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        reliabilities = np.clip(
            (correct_votes + _PRIOR_RIGHT) / total_votes, *_RELIABILITY_RANGE
        )
    return reliabilities


@dataclass(frozen=True, eq=False)
class VoteClassifier:
    """Logistic regression on votes and hashed features, with the reliabilities used to train it."""

    reliabilities: np.ndarray
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, features: np.ndarray, reliabilities: np.ndarray
    ) -> VoteClassifier:
        """Fit the soft labels with AdaGrad; with no examples the model is the weighted vote.

        Each example is also used with its votes masked; otherwise the features would learn nothing.
        """
        vote_inputs = _with_abstain_indicator(votes)
        initial_vote_weights = _logit(np.append(reliabilities, _NO_VOTE_PRIOR))
        soft_labels = _sigmoid(vote_inputs @ initial_vote_weights)
        prior_weights = np.concatenate(
            [np.zeros(NUM_HASH_BUCKETS), initial_vote_weights]
        )
        weights = prior_weights.copy()
        squared_gradient_sum = np.full(len(prior_weights), 1e-9)
        for _ in range(_EPOCHS):
            feature_logits = weights[features].sum(axis=1)
            errors = (
                _sigmoid(feature_logits + vote_inputs @ weights[NUM_HASH_BUCKETS:])
                - soft_labels
            )
            feature_errors = np.repeat(
                errors + _sigmoid(feature_logits) - soft_labels, features.shape[1]
            )
            loss_gradients = [
                np.bincount(features.ravel(), feature_errors, NUM_HASH_BUCKETS),
                errors @ vote_inputs,
            ]
            gradient = np.concatenate(loss_gradients) + _L2_PENALTY * (
                weights - prior_weights
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        return cls(
            reliabilities, weights[NUM_HASH_BUCKETS:], weights[:NUM_HASH_BUCKETS]
        )

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each example."""
        feature_logits = self.feature_weights[features].sum(axis=1)
        return _sigmoid(
            feature_logits
            + (_with_abstain_indicator(votes) * self.vote_weights).sum(axis=1)
        )


def _with_abstain_indicator(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([votes, ~votes.any(axis=1)]).astype(float)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
