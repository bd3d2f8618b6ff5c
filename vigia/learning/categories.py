"""Prediction of merchant categories from merchant names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    struct,
)

from vigia.functions.text import merchant_name
from vigia.operators.joins import lookup_join
from vigia.sources.scratch import materialize


def predict_categories(training_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `predicted_category` to `df`, using the `categoria` labels in `training_df`.

    A merchant's features are its full name, each word in the name, and a constant fallback shared
    by all rows. Each feature maps to its most frequent category, and the feature with the highest
    confidence determines the prediction. A known merchant therefore keeps its category, an unseen
    "Farmacia ..." is classified like other pharmacies, and a row with no name gets the most common
    category. Predictions are computed once per distinct name rather than per row.
    """
    merchant_counts = training_df.groupBy("comercio", "categoria").agg(
        count("*").alias("rows")
    )
    # Adding one to the denominator gives rare features lower confidence than frequent ones.
    feature_categories = materialize(
        _explode_merchant_features(merchant_counts)
        .groupBy("clue", "categoria")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("clue")
        .agg(
            (F.max("rows") / (F.sum("rows") + 1)).alias("reliability"),
            F.max(struct("rows", "categoria"))["categoria"].alias("category"),
        ),
        "category-clues",
    )
    merchant_features = materialize(
        _explode_merchant_features(df.select("comercio").distinct()), "merchant-clues"
    )
    predictions = materialize(
        lookup_join(merchant_features, feature_categories, "clue", "inner")
        .groupBy("comercio")
        .agg(
            F.max(struct("reliability", "category"))["category"].alias(
                "predicted_category"
            )
        ),
        "merchant-categories",
    )
    return lookup_join(df, predictions, "comercio", match_nulls=True)


def _explode_merchant_features(merchants: DataFrame) -> DataFrame:
    """Explode merchant names into one row per feature, stored in the `clue` column.

    Words contain only letters, so they cannot collide with the full-name or fallback features.
    """
    name = coalesce(merchant_name(col("comercio")), lit(""))
    words = regexp_extract_all(name, lit(r"[\p{L}\p{M}]+"), 0)
    full_name_and_fallback = array(concat(lit("="), name), lit("*"))
    return merchants.withColumn(
        "clue", explode(array_union(words, full_name_and_fallback))
    )
