"""Ordered threshold rules learned by sequential covering.

Each rule is grown on two thirds of the examples that are still uncovered and pruned on the other
third (Fürnkranz and Widmer, "Incremental reduced error pruning", 1994).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Examples,
    labels: np.ndarray,
    *,
    min_precision: float = 0.7,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that predict the positive `labels`, and return them in the order found.

    Learning stops at the first rule that covers fewer than `min_support` new positive examples,
    or whose precision on newly covered examples is below `min_precision`. Returns no rules if all
    examples belong to one class.
    """
    rules = []
    while labels.any():
        # Hold out every third example of each class for pruning.
        holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(_select_examples(features, ~holdout), labels[~holdout])
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_examples(features, holdout), labels[holdout]
        )
        covered = rule.holds(features)
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = _select_examples(features, ~covered)
        labels = labels[~covered]
    return rules


def _select_examples(features: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(features: Examples, labels: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while not labels.all():
        candidates = [
            candidate
            for name, values in features.items()
            for above in (True, False)
            if (candidate := _find_best_split(name, values, above, labels))
        ]
        if not candidates:
            break
        _, condition = max(candidates, key=operator.itemgetter(0))
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _select_examples(features, covered), labels[covered]
    return tuple(conditions)


def _find_best_split(
    name: str, values: np.ndarray, above: bool, labels: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Return `((gain, margin), condition)` for the split with the highest FOIL gain, or None."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    positives = np.bincount(inverse, labels).cumsum()[:-1]
    covered = np.bincount(inverse).cumsum()[:-1]
    if above:
        positives = labels.sum() - positives
        covered = len(labels) - covered
    gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
    if gains.max(initial=0) <= 0:
        return None
    low, high = unique_values[gains.argmax() :][:2].tolist()
    return (gains.max(), (high - low) / values.std()), Condition(
        name, above, _choose_threshold(low, high)
    )


def _choose_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    return next(
        (value for value in candidates if abs(value - midpoint) < (high - low) / 4), low
    )


def _prune_rule(
    conditions: tuple[Condition, ...], features: Examples, labels: np.ndarray
) -> Rule:
    """Drop trailing conditions if doing so reduces the error on the holdout examples."""

    def score_rule(rule: Rule) -> int:
        return np.where(labels, 1, -1)[rule.holds(features)].sum()

    return max(
        (Rule(conditions[:size]) for size in range(len(conditions), 0, -1)),
        key=score_rule,
    )
