"""An explainable fraud model that provides reason codes for high-scoring transactions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vigia.functions.dates import timestamp_literal
from vigia.functions.fraud import FRAUD_FLAG_COLUMN, flagged
from vigia.learning.scorecard import fit_scorecard
from vigia.learning.traits import (
    build_customer_profiles,
    feature_columns,
    join_customer_profiles,
)
from vigia.operators.joins import lookup_join, with_size_statistics
from vigia.sources import files
from vigia.sources.stored import overwrite_table

log = logging.getLogger(__name__)

_SCORECARD_FILE = "scorecard.json"


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression on transaction features, stored as a scorecard.

    The log-odds of fraud are `intercept` plus one row of `effects` (`trait`, `value`, `effect`) per
    feature. Every value seen in training has an effect, centered on its feature's mean, so unseen
    values contribute zero. `habits` holds the customer profiles as of `trained_until`.
    """

    habits: DataFrame
    effects: DataFrame
    fraud_rate: float
    intercept: float
    trained_until: datetime

    @classmethod
    def train(
        cls, transactions: DataFrame, path: str, trained_until: datetime
    ) -> FraudModel:
        """Train on labeled rows before the cutoff, save to a new `path` and reload the model."""
        spark = transactions.sparkSession
        if cls.is_saved(spark, path):
            raise FileExistsError(f"{path} already holds a model")
        is_before_cutoff = col("fecha") < timestamp_literal(trained_until)
        labeled_df = transactions.filter(is_before_cutoff & flagged().isNotNull())
        profiles_df = overwrite_table(
            build_customer_profiles(labeled_df), f"{path}/habits"
        )
        fraud_rate, intercept, effects_df = fit_scorecard(
            join_customer_profiles(labeled_df, profiles_df)
        )
        overwrite_table(effects_df, f"{path}/effects")
        metadata = {
            "fraud_rate": fraud_rate,
            "intercept": intercept,
            "until": trained_until.isoformat(),
        }
        files.write_record(spark, f"{path}/{_SCORECARD_FILE}", metadata)
        return cls.load(spark, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a model whose training completed."""
        return files.exists(spark, f"{path}/{_SCORECARD_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FraudModel:
        """Load a model saved by `train`."""
        metadata = files.read_record(spark, f"{path}/{_SCORECARD_FILE}")
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("habits", "effects")
        )
        return cls(
            *tables,
            trained_until=datetime.fromisoformat(metadata.pop("until")),
            **metadata,
        )

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that each row is flagged as fraud."""
        return self._weighed(transactions).select(*transactions.columns, "score")

    def reasons(
        self, transactions: DataFrame, min_lift: float = 3, most: int = 3
    ) -> DataFrame:
        """Return up to `most` reason codes per row scoring at least `min_lift` times the fraud rate.

        `odds_factor` is the multiplier that the feature value applies to the odds of fraud. The
        model is additive, so these factors are exact rather than approximate.
        """
        top_features = F.slice(
            sort_array(array(*feature_columns()), asc=False), 1, most
        )
        reasons = posexplode(
            when(col("score") >= min_lift * self.fraud_rate, top_features)
        )
        return (
            self._weighed(transactions)
            .select(*transactions.columns, "score", reasons.alias("index", "reason"))
            .filter(col("reason.effect") > 0)
            .select(
                *transactions.columns,
                "score",
                (col("index") + 1).alias("position"),
                "reason.trait",
                "reason.value",
                exp("reason.effect").alias("odds_factor"),
            )
        )

    def _weighed(self, transactions: DataFrame) -> DataFrame:
        """Add `score` and, for each feature, a struct of its effect, name and value."""
        df = features_df = join_customer_profiles(
            transactions, self.habits
        ).withColumns(feature_columns())
        for feature in feature_columns():
            feature_effects_df = self.effects.filter(col("trait") == feature).select(
                "value", "effect"
            )
            lookup_df = with_size_statistics(
                feature_effects_df.toDF(feature, "effect"), "effects"
            )
            df = lookup_join(df, lookup_df, feature, keys_like=features_df)
            effect_fields = zeroifnull("effect").alias("effect"), lit(feature).alias(
                "trait"
            )
            df = df.withColumn(
                feature, struct(*effect_fields, col(feature).alias("value"))
            )
            df = df.drop("effect")
        log_odds = sum(
            (col(f"{feature}.effect") for feature in feature_columns()),
            lit(self.intercept),
        )
        return df.withColumn("score", 1 / (1 + exp(-log_odds)))


def compute_roc_auc(scored_df: DataFrame, score_col: str = "score") -> float:
    """Return the ROC AUC: the probability that a flagged row outscores an unflagged one."""
    labeled_df = scored_df.filter(flagged().isNotNull()).select(
        score_col, flagged().cast("double")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=FRAUD_FLAG_COLUMN
    ).evaluate(labeled_df)
    log.info("area under the ROC curve of %s: %.3f", score_col, auc)
    return auc
