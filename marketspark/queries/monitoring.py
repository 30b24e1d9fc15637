"""Model monitoring queries for prediction quality, prediction drift and feature drift."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import drift, predictions
from marketspark.operators.features import compute_complete_features
from marketspark.operators.predictions import ACTIVE, SHADOW
from marketspark.operators.serving import flatten_prediction
from marketspark.queries.common import TEST_START
from marketspark.sources.inputs import read_input


def decision_outputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active prediction's confidence, risk signal and features ranked from most to least anomalous."""
    raw_prices = read_input(spark, input_dir, "raw_prices")
    enriched_predictions = predictions.with_decision_support(
        _read_valid_predictions(spark, input_dir, ACTIVE), raw_prices
    )
    return flatten_prediction(
        enriched_predictions.select(
            "decision_id", "ticker", "confidence", "risk_signal", "top_features"
        )
    )


def calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare served probabilities with observed frequencies in ten bins, per model version and regime."""
    return predictions.calibration_bins(_read_prediction_outcomes(spark, input_dir))


def regime_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of served predictions per model version."""
    return predictions.confusion_counts(_read_prediction_outcomes(spark, input_dir))


def training_overlap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether any model version was scored on dates within its training window."""
    served_predictions = read_input(spark, input_dir, "served_predictions")
    registry = read_input(spark, input_dir, "model_registry")
    return predictions.training_overlap(served_predictions, registry)


def shadow_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure agreement between each shadow model and the active model on the same decisions."""
    return predictions.shadow_agreement(
        _read_valid_predictions(spark, input_dir, ACTIVE),
        _read_valid_predictions(spark, input_dir, SHADOW),
    )


def prediction_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the daily share and mean confidence of each regime predicted by the active model versions."""
    return predictions.daily_distribution(
        _read_valid_predictions(spark, input_dir, ACTIVE)
    )


def regime_drift(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = datetime.date(2025, 3, 3),
) -> DataFrame:
    """Measure weekly drift in the predicted regime distribution against the baseline before ``cutoff``."""
    return drift.weekly_regime_drift(
        _read_valid_predictions(spark, input_dir, ACTIVE), cutoff
    )


def feature_drift(
    spark: SparkSession, input_dir: str, cutoff: datetime.date = TEST_START
) -> DataFrame:
    """Measure monthly drift in each feature's distribution against the training period."""
    return drift.monthly_feature_drift(
        compute_complete_features(read_input(spark, input_dir, "raw_prices")), cutoff
    )


def feature_quantiles_approx(
    spark: SparkSession, input_dir: str, cutoff: datetime.date = TEST_START
) -> DataFrame:
    """Compute approximate deciles of each feature before ``cutoff``, to define drift bins without test data leakage."""
    training_bars = read_input(spark, input_dir, "raw_prices").filter(
        F.col("date") < cutoff
    )
    return drift.approximate_deciles(compute_complete_features(training_bars))


def _read_valid_predictions(
    spark: SparkSession, input_dir: str, slot: str | None = None
) -> DataFrame:
    return predictions.get_valid_predictions(
        read_input(spark, input_dir, "served_predictions"), slot
    )


def _read_prediction_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    return predictions.with_outcome(
        _read_valid_predictions(spark, input_dir),
        read_input(spark, input_dir, "raw_prices"),
    )
