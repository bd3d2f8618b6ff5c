"""Customer segmentation by spending behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit, ln, stddev_pop

from vigia.functions.dates import is_night
from vigia.sources.scratch import materialize_with_metrics

FEATURES = ("mean_log_amount", "night_share", "online_share", "cash_share")

# A standard deviation this small is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def spending_habits(transactions: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute `FEATURES` for customers with at least `min_rows` dated, positive-amount rows."""
    row_count = count("*")
    return (
        transactions.dropna(subset=["id_cliente", "fecha"])
        .filter(col("monto") > 0)
        .groupBy("id_cliente")
        .agg(
            row_count.alias("rows"),
            avg(ln("monto")).alias("mean_log_amount"),
            (count_if(is_night("fecha")) / row_count).alias("night_share"),
            (count_if(col("canal").isin("App", "Web")) / row_count).alias(
                "online_share"
            ),
            (count_if(col("canal") == "ATM") / row_count).alias("cash_share"),
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def cluster_customers(
    transactions: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's features and k-means `cluster`, fitted on unit-variance features."""
    features_df, stats = materialize_with_metrics(
        spending_habits(transactions),
        "spending-habits",
        customers=count("*"),
        **{name: stddev_pop(name) for name in FEATURES},
    )
    varying_features = [
        name for name in FEATURES if stats["customers"] and stats[name] > _MIN_STDDEV
    ]
    if not varying_features:
        return features_df.withColumn("cluster", lit(0))
    scaled_features = array(*(col(name) / stats[name] for name in varying_features))
    vectors_df = features_df.withColumn("features", array_to_vector(scaled_features))
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
    )
    return k_means.fit(vectors_df).transform(vectors_df).drop("features")
