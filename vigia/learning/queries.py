"""Machine learning jobs that run on a directory of Parquet tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from vigia.functions.dates import timestamp_literal
from vigia.functions.fraud import FRAUD_FLAG_COLUMN
from vigia.learning import anomalies, categories, drift, forecast, rules, segments
from vigia.learning.scoring import FraudModel, compute_roc_auc
from vigia.schemas import DOUBLE, columns
from vigia.sources.scratch import new_scratch_path
from vigia.sources.stored import overwrite_table
from vigia.sources.tables import create_literal_df, read_transactions

# Models are trained on rows before this timestamp and evaluated on the later (holdout) rows.
TRAINING_CUTOFF = datetime(2024, 1, 1)

_TRANSACTION_COLUMNS = ["id_transaccion", "fecha", "monto"]


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the fraud probability of each holdout transaction, to prioritize review.

    The model, the scores and their ROC AUC are saved under `store`. An existing model is reused
    without retraining; a ValueError is raised if its training cutoff differs from `trained_until`.
    """
    store = store or new_scratch_path(spark, "fraud-model")
    model, holdout_df = _get_model_and_holdout(spark, data_dir, store, trained_until)
    scored_df = model.score(holdout_df).select(
        *_TRANSACTION_COLUMNS, FRAUD_FLAG_COLUMN, "score"
    )
    saved_scores_df = overwrite_table(scored_df, f"{store}/scores")
    evaluation_df = create_literal_df(
        spark, [[compute_roc_auc(saved_scores_df)]], columns(area_under_roc=DOUBLE)
    )
    overwrite_table(evaluation_df, f"{store}/evaluation")
    return saved_scores_df


def alert_reason_codes(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    trained_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the top three contributing features for each high-scoring holdout transaction."""
    store = store or new_scratch_path(spark, "fraud-model")
    model, holdout_df = _get_model_and_holdout(spark, data_dir, store, trained_until)
    return model.reasons(holdout_df).select(
        *_TRANSACTION_COLUMNS, "score", "position", "trait", "value", "odds_factor"
    )


def trait_drift(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Measure monthly feature drift (PSI) from the training data, to signal when to retrain."""
    transactions = read_transactions(spark, data_dir)
    return drift.compute_monthly_psi(
        transactions, is_baseline=_is_before(trained_until)
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per transaction, to surface fraud that the upstream flag misses."""
    return anomalies.compute_anomaly_scores(
        read_transactions(spark, data_dir), [*_TRANSACTION_COLUMNS, FRAUD_FLAG_COLUMN]
    )


def customer_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by spending amount, time of day and channel."""
    return segments.cluster_customers(read_transactions(spark, data_dir))


def category_imputation(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for rows that lack one, and for the holdout rows for evaluation."""
    transactions = read_transactions(spark, data_dir)
    is_training = _is_before(trained_until) & col("categoria").isNotNull()
    inference_df = transactions.filter(~is_training.eqNullSafe(True))
    return categories.predict_categories(
        transactions.filter(is_training),
        inference_df.select("id_transaccion", "fecha", "comercio", "categoria"),
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast a month of daily transaction and alert counts per channel, alongside actuals."""
    return forecast.forecast_volume(
        read_transactions(spark, data_dir), start_date, end_date
    )


def fraud_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations with at least twice the overall fraud rate."""
    return rules.mine_high_lift_rules(read_transactions(spark, data_dir))


def _get_model_and_holdout(
    spark: SparkSession, data_dir: str, store: str, trained_until: datetime
) -> tuple[FraudModel, DataFrame]:
    transactions = read_transactions(spark, data_dir)
    if FraudModel.is_saved(spark, store):
        model = FraudModel.load(spark, store)
    else:
        model = FraudModel.train(transactions, store, trained_until)
    if model.trained_until != trained_until:
        raise ValueError(
            f"the model in {store} was trained until {model.trained_until}"
        )
    return model, transactions.filter(~_is_before(trained_until))


def _is_before(cutoff: datetime) -> Column:
    return col("fecha") < timestamp_literal(cutoff)
