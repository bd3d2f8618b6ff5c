"""Logistic regression on the fraud flag with one weight per feature value, at any cardinality.

Frequent values are fitted jointly, with each categorical feature's rare values pooled into one
term. Each rare value then gets its own additional weight, holding the other weights fixed. The
first stage has at most a few hundred weights, and the second is an aggregation whose results stay
in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from vigia.functions.fraud import sum_counts, flagged
from vigia.learning.traits import CATEGORICAL_FEATURES, feature_columns
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize, materialize_with_metrics
from vigia.sources.tables import union_all

# A categorical value is rare if it appears in less than this fraction of the rows.
_RARE_VALUE_THRESHOLD = 0.005
_NEWTON_ITERATIONS = 25


def fit_scorecard(enriched_df: DataFrame) -> tuple[float, float, DataFrame]:
    """Return the fraud rate, the intercept, and a DataFrame of `trait`, `value` and `effect`.

    Fits on one weighted row per feature combination, which is equivalent to fitting on all rows.
    """
    feature_names = list(feature_columns())
    training_df, totals = materialize_with_metrics(
        enriched_df.withColumns(feature_columns())
        .groupBy(*feature_names)
        .agg(count("*").alias("rows"), count_if(flagged()).alias("frauds")),
        "training-cases",
        rows=sum_counts("rows"),
        frauds=sum_counts("frauds"),
    )
    row_count = totals["rows"]
    fraud_count = totals["frauds"]
    # A pseudocount of 0.5 per class keeps the odds finite for single-class or empty training data.
    fraud_rate = (fraud_count + 0.5) / (row_count + 1)
    is_rare = col("trait").isin(*CATEGORICAL_FEATURES) & (
        col("rows") < _RARE_VALUE_THRESHOLD * row_count
    )
    value_counts_df, metrics = materialize_with_metrics(
        training_df.unpivot("rows", feature_names, "trait", "value")
        .groupBy("trait", "value")
        .agg(sum_counts("rows")),
        "trait-values",
        terms=collect_set(concat_ws("=", "trait", when(~is_rare, col("value")))),
    )
    if not 0 < fraud_count < row_count:
        zero_effects_df = value_counts_df.select(
            "trait", "value", lit(0.0).alias("effect")
        )
        return fraud_rate, math.log(fraud_rate / (1 - fraud_rate)), zero_effects_df
    # This L2 penalty is equivalent to a standard normal prior on each weight.
    reg_param = 1 / (row_count * fraud_rate * (1 - fraud_rate))
    intercept, weights_df = _fit_weights(
        training_df, value_counts_df, sorted(metrics["terms"]), reg_param
    )
    contribution = col("weight") * col("rows") / row_count
    mean_aggs = {
        name: F.sum(when(col("trait") == name, contribution)) for name in feature_names
    }
    weights_df, mean_weights = materialize_with_metrics(
        weights_df, "weights", **mean_aggs
    )
    effect = (col("weight") - _map_lookup(mean_weights, col("trait"))).alias("effect")
    return (
        fraud_rate,
        intercept + sum(mean_weights.values()),
        weights_df.select("trait", "value", effect),
    )


def _fit_weights(
    training_df: DataFrame,
    value_counts_df: DataFrame,
    vocabulary: Sequence[str],
    reg_param: float,
) -> tuple[float, DataFrame]:
    """Return the intercept and `value_counts_df` with a `weight` column.

    In `vocabulary`, a bare feature name is the pooled term for that feature's rare values.
    """

    def to_term(feature: Column, value: Column) -> Column:
        value_term = concat_ws("=", feature, value)
        return when(value_term.isin(*vocabulary), value_term).otherwise(feature)

    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    row_terms = array(
        *(to_term(lit(feature), col(feature)) for feature in feature_columns())
    )
    training_df = training_df.withColumns(
        {"terms": row_terms, "label": col("frauds") / col("rows")}
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="rows", regParam=reg_param, tol=0.01
    ).fit(encoder.transform(training_df))
    term_weights = dict(zip(vocabulary, map(float, model.coefficients), strict=True))
    log_odds = aggregate(
        "terms",
        lit(model.intercept),
        lambda acc, term: acc + _map_lookup(term_weights, term),
    )
    training_df = training_df.withColumn("log_odds", log_odds)
    weight_dfs = [
        value_counts_df.withColumn(
            "weight", _map_lookup(term_weights, to_term(col("trait"), col("value")))
        )
    ]
    for feature in filter(vocabulary.__contains__, CATEGORICAL_FEATURES):
        rare_weights_df = materialize(
            _fit_rare_value_weights(training_df, feature), "rare-weights"
        )
        weight_dfs.append(
            rare_weights_df.select(lit(feature), feature, lit(0), "weight").toDF(
                *weight_dfs[0].columns
            )
        )
        log_odds = col("log_odds") + zeroifnull("weight")
        training_df = (
            lookup_join(training_df, rare_weights_df, feature)
            .withColumn("log_odds", log_odds)
            .drop("weight")
        )
    aggs = sum_counts("rows"), F.sum("weight").alias("weight")
    return model.intercept, union_all(weight_dfs).groupBy("trait", "value").agg(*aggs)


def _fit_rare_value_weights(training_df: DataFrame, feature: str) -> DataFrame:
    """Estimate the MAP log-odds adjustment for each rare value under a standard normal prior.

    Each value's rows are binned by their current log-odds to keep the collected list small.
    """

    def newton_update(weight: Column, _: Column) -> Column:
        def sum_probabilities(power: int) -> Column:
            def add_bin(acc: Column, bin_: Column) -> Column:
                return (
                    acc + bin_["rows"] / (1 + exp(-bin_["log_odds"] - weight)) ** power
                )

            return aggregate("bins", lit(0.0), add_bin)

        step = (col("frauds") - sum_probabilities(1) - weight) / (
            sum_probabilities(1) - sum_probabilities(2) + 1
        )
        return weight + greatest(least(step, lit(1.0)), lit(-1.0))

    return (
        training_df.filter(array_contains("terms", feature))
        .groupBy(feature, F.round("log_odds", 1).alias("log_odds"))
        .agg(sum_counts("rows"), sum_counts("frauds"))
        .groupBy(feature)
        .agg(
            sum_counts("frauds"), collect_list(struct("log_odds", "rows")).alias("bins")
        )
        .select(
            feature,
            aggregate(lit([0] * _NEWTON_ITERATIONS), lit(0.0), newton_update).alias(
                "weight"
            ),
        )
    )


def _map_lookup(mapping: dict[str, float], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
