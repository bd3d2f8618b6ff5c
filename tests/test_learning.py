"""Tests for the ML jobs: accuracy on held-out data and absence of target leakage."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, year

from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    frame,
    get_sample_dir,
    table,
)
from vigia.functions.fraud import FRAUD_FLAG_COLUMN
from vigia.learning import queries
from vigia.learning.anomalies import compute_anomaly_scores
from vigia.learning.categories import predict_categories
from vigia.learning.drift import MIN_BIN_SHARE, compute_monthly_psi
from vigia.learning.forecast import CHANNELS, forecast_volume
from vigia.learning.scoring import FraudModel
from vigia.learning.segments import FEATURES, cluster_customers
from vigia.learning.traits import feature_columns
from vigia.sources.tables import read_transactions


def reference_roc_auc(scores_pdf, score_col):
    labeled_pdf = scores_pdf.dropna(subset=FRAUD_FLAG_COLUMN)
    is_fraud = labeled_pdf[FRAUD_FLAG_COLUMN].astype(bool)
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (labeled_pdf[score_col].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def hostile_model(spark, hostile_dir, tmp_path_factory):
    history_df = read_transactions(spark, hostile_dir)
    path = str(tmp_path_factory.mktemp("model"))
    return FraudModel.train(history_df, path, queries.TRAINING_CUTOFF)


def test_fraud_model_auc_and_calibration_on_holdout(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    result_df = queries.fraud_score_model(spark, data_dir, str(tmp_path))
    passthrough_cols = f"id_transaccion, fecha, monto, {FRAUD_FLAG_COLUMN}"
    holdout_sql = (
        f"SELECT {passthrough_cols} FROM transacciones WHERE year(fecha) > 2023"
    )
    assert_same_rows(result_df.drop("score"), run_duckdb_query(data_dir, holdout_sql))

    scores_pdf = result_df.toPandas()
    auc = reference_roc_auc(scores_pdf, "score")
    assert auc > 0.8
    assert (
        0.7
        < scores_pdf.score.mean()
        / scores_pdf[FRAUD_FLAG_COLUMN].dropna().astype(float).mean()
        < 1.4
    )
    assert spark.read.parquet(f"{tmp_path}/evaluation").first()[0] == pytest.approx(
        auc, abs=0.01
    )

    reasons_df = queries.alert_reason_codes(spark, data_dir, str(tmp_path))
    high_risk_df = result_df.where(
        col("score") >= 3 * FraudModel.load(spark, str(tmp_path)).fraud_rate
    )
    explained_df = reasons_df.where("position = 1").select(
        "id_transaccion", "fecha", "monto", "score"
    )
    assert not high_risk_df.isEmpty()
    assert_same_rows(explained_df, high_risk_df.drop(FRAUD_FLAG_COLUMN))
    with pytest.raises(ValueError, match="trained until 2024-01-01"):
        queries.alert_reason_codes(spark, data_dir, str(tmp_path), at("2023-01-01"))


def test_rare_value_of_high_cardinality_feature_drives_score_and_reason_code(
    spark, tmp_path
):
    def make_rows(category, labels):
        return [
            {"fecha": at("2023-05-05"), "categoria": category, FRAUD_FLAG_COLUMN: label}
            for label in labels
        ]

    history = [
        row
        for n in range(1_100)
        for row in make_rows(f"c{n}", [n % 3 == 0, *[False] * 29])
    ]
    history = table(spark, "transacciones", history + make_rows("rare", [True] * 25))
    model = FraudModel.train(history, str(tmp_path), queries.TRAINING_CUTOFF)
    unlabeled_df = table(
        spark, "transacciones", make_rows("rare", [None]) + make_rows("c1", [None])
    )
    scores = dict(model.score(unlabeled_df).select("categoria", "score").collect())
    assert scores["rare"] > 0.6 and scores["c1"] < model.fraud_rate
    assert model.effects.where("trait = 'category'").count() == 1_101
    assert_same_rows(
        model.reasons(unlabeled_df, most=1).select("trait", "value"),
        [("category", "rare")],
    )


def test_scoring_ignores_label_and_covers_every_row(spark, hostile_dir, hostile_model):
    edge_cases_df = table(
        spark, "transacciones", [{}, {"canal": "nuevo", "monto": math.inf}]
    )
    df = read_transactions(spark, hostile_dir).union(edge_cases_df)
    scores_df = hostile_model.score(df).select("id_transaccion", "score")
    flipped_df = hostile_model.score(
        df.withColumn(FRAUD_FLAG_COLUMN, ~col(FRAUD_FLAG_COLUMN))
    )
    assert_same_rows(scores_df, flipped_df.select("id_transaccion", "score"))
    assert scores_df.where("score between 0 and 1").count() == df.count()


def test_reason_codes_are_top_score_contributions(spark, hostile_model):
    effects = [("channel", "Web", 2.0), ("channel", "TPV", -1.0)]
    effects += [("hours", "3 to 6", 1.0), ("kind", "Compra", -0.5)]
    effects = frame(spark, "trait string, value string, effect double", effects)
    model = replace(hostile_model, fraud_rate=0.02, intercept=-4.0, effects=effects)
    night_purchase = {"fecha": at("2024-05-05 04:00"), "tipo": "Compra"}
    df = table(
        spark,
        "transacciones",
        [{**night_purchase, "canal": "Web"}, {**night_purchase, "canal": "TPV"}],
    )
    score = 1 / (1 + math.exp(1.5))
    assert_same_rows(
        model.reasons(df).select("score", "position", "trait", "value", "odds_factor"),
        [
            (score, 1, "channel", "Web", math.exp(2)),
            (score, 2, "hours", "3 to 6", math.e),
        ],
    )


def test_psi_is_nonzero_only_for_drifted_feature_and_month(spark):
    def make_month_rows(start, **channel_counts):
        rows = [
            {"fecha": at(start), "canal": channel}
            for channel in Counter(channel_counts).elements()
        ]
        return rows + [{"canal": "undated"}]

    rows = make_month_rows("2023-05-01", App=6, Web=2) + make_month_rows(
        "2024-01-01", App=3, Web=1
    )
    rows += make_month_rows("2024-02-01", App=1, ATM=1)
    drift_df = compute_monthly_psi(
        table(spark, "transacciones", rows), year("fecha") < 2024
    )
    shares = [(0.5, 0.75), (MIN_BIN_SHARE, 0.25), (0.5, MIN_BIN_SHARE)]
    expected_psi = sum(
        (current - baseline) * math.log(current / baseline)
        for current, baseline in shares
    )
    assert_same_rows(
        drift_df,
        [("2024-01", feature, 4, 0.0) for feature in feature_columns()]
        + [
            ("2024-02", feature, 2, expected_psi if feature == "channel" else 0.0)
            for feature in feature_columns()
        ],
    )


def test_anomaly_scores_detect_fraud_without_labels(spark):
    transactions_df = read_transactions(spark, get_sample_dir("sf0.01"))
    renamed_label_df = transactions_df.withColumnRenamed(FRAUD_FLAG_COLUMN, "answer")
    scores_pdf = (
        compute_anomaly_scores(renamed_label_df, ["answer"])
        .toDF(FRAUD_FLAG_COLUMN, "anomaly_score")
        .toPandas()
    )
    assert len(scores_pdf) == transactions_df.count()
    assert np.isfinite(scores_pdf.anomaly_score).all()
    assert reference_roc_auc(scores_pdf, "anomaly_score") > 0.7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_clusters_converge_with_low_inertia(spark, scale):
    customers_pdf = queries.customer_behavior_clusters(
        spark, get_sample_dir(scale)
    ).toPandas()
    features = customers_pdf[list(FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(customers_pdf.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), customers_pdf.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.55 * (points.to_numpy() ** 2).sum()


def test_identical_customers_share_one_cluster(spark):
    times = ["03:00", "05:59", "06:00", "12:00", "12:00"]
    events = list(zip(times, ["App", "Web", "ATM", "atm", None], strict=True))
    rows = [
        {
            "id_cliente": customer_id,
            "fecha": at(f"2024-01-01 {time}"),
            "canal": channel,
            "monto": math.e,
        }
        for customer_id in (1, 2, 3)
        for time, channel in events
    ]
    rows[-1]["monto"] = 0.0
    clusters_df = cluster_customers(table(spark, "transacciones", rows))
    assert_same_rows(
        clusters_df, [(customer_id, 1.0, 0.4, 0.4, 0.2, 0) for customer_id in (1, 2)]
    )


def test_category_imputation_is_accurate_on_holdout(spark):
    data_dir = get_sample_dir("sf0.01")
    result_df = queries.category_imputation(spark, data_dir)
    holdout_sql = """
        SELECT id_transaccion, fecha, comercio, categoria FROM transacciones
        WHERE categoria IS NULL OR fecha IS NULL OR year(fecha) > 2023
    """
    assert_same_rows(
        result_df.drop("predicted_category"), run_duckdb_query(data_dir, holdout_sql)
    )
    predictions_pdf = result_df.toPandas()
    assert predictions_pdf.predicted_category.notna().all()
    labeled_pdf = predictions_pdf.dropna(subset="categoria")
    assert (labeled_pdf.categoria == labeled_pdf.predicted_category).mean() > 0.88


def test_predicts_category_for_unseen_and_null_merchants(spark):
    training_rows = [("Farmacia Sol", "Salud")] * 4 + [("Taxis Luna", "Transporte")] * 5
    labeled_df = table(
        spark,
        "transacciones",
        [{"comercio": m, "categoria": c} for m, c in training_rows],
    )
    expected = {
        "La Gran  FARMACIA 7": "Salud",
        "Otra": "Transporte",
        None: "Transporte",
    }
    merchants_df = frame(spark, "comercio string", [(name,) for name in expected])
    assert dict(predict_categories(labeled_df, merchants_df).collect()) == expected


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 1.0), ("sf0.1", 0.85)])
def test_forecast_beats_trailing_mean_baseline(spark, scale, most):
    forecast_pdf = queries.daily_volume_forecast(
        spark, get_sample_dir(scale)
    ).toPandas()
    assert len(forecast_pdf) == 31 * len(CHANNELS)

    def compute_relative_mae(actual_col, predicted_col, count_filter):
        baseline_sql = f"""
            SELECT canal, count(*) FILTER ({count_filter}) / 28 FROM transacciones
            WHERE fecha::DATE BETWEEN DATE '2024-11-03' AND DATE '2024-11-30' GROUP BY canal
        """
        baseline = forecast_pdf.canal.map(
            dict(run_duckdb_query(get_sample_dir(scale), baseline_sql))
        )
        errors = [
            (forecast_pdf[actual_col] - pred).abs().mean()
            for pred in (forecast_pdf[predicted_col], baseline)
        ]
        return errors[0] / errors[1]

    assert (
        compute_relative_mae("total_transacciones", "forecast_transactions", "true")
        < most
    )
    if scale == "sf0.1":
        assert (
            compute_relative_mae("total_fraudes", "forecast_frauds", FRAUD_FLAG_COLUMN)
            < 1.2
        )


def test_forecast_has_no_lookahead_leakage(spark):
    transactions_df = read_transactions(spark, get_sample_dir("sf0.001"))
    full_df, truncated_df = (
        forecast_volume(df, date(2024, 6, 10), date(2024, 6, 20)).drop(
            "total_transacciones", "total_fraudes"
        )
        for df in (
            transactions_df,
            transactions_df.where("to_date(fecha) < '2024-06-10'"),
        )
    )
    assert_same_rows(full_df, truncated_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_score_model,
        queries.alert_reason_codes,
        queries.trait_drift,
        queries.transaction_anomaly_scores,
        queries.customer_behavior_clusters,
        queries.category_imputation,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_is_zero_without_history(spark, empty_dir):
    forecast_df = queries.daily_volume_forecast(spark, empty_dir).drop(
        "canal", "fecha_dia"
    )
    assert_same_rows(forecast_df, [(0, 0, 0.0, 0.0)] * 155)
