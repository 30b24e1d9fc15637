"""Explain, evaluate and monitor served predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.regimes import (
    PROBABILITY_COLUMNS,
    REGIMES,
    brier_score,
    confidence,
    log_loss,
    predicted_regime,
    regime_probability,
    risk_signal,
)
from marketspark.operators.calendar import get_surrounding_bars, explode_date_range
from marketspark.operators.features import (
    MODEL_FEATURES,
    WARM_UP_BARS,
    with_features,
    with_regime,
    with_rolling_stats,
)
from marketspark.operators.joins import asof_join_forward, asof_join_backward
from marketspark.schemas import BAR_KEY

ACTIVE, SHADOW = "active", "shadow"

CONTEXT_BARS = 60
REGIME_MIX_DAYS = 7


def get_valid_predictions(predictions: DataFrame, slot: str | None = None) -> DataFrame:
    """Return distinct predictions whose three probabilities lie in [0, 1], optionally filtered by ``slot``.

    Flattens the probabilities into columns and adds ``day``, the ``predicted`` regime and its ``confidence``.
    """
    flattened = predictions.withColumns(
        {f"p_{regime}": F.col(f"regime_probabilities.{regime}") for regime in REGIMES}
    )
    if slot is not None:
        flattened = flattened.filter(F.col("slot") == slot)
    return (
        flattened.filter(
            " AND ".join(f"{name} BETWEEN 0 AND 1" for name in PROBABILITY_COLUMNS)
        )
        .drop("regime_probabilities")
        .distinct()
        .withColumns(
            {
                "day": F.col("served_at").cast("date"),
                "predicted": predicted_regime(),
                "confidence": confidence(),
            }
        )
    )


def with_outcome(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``actual``, the regime of the ticker's first bar on or after the prediction day.

    Predictions without an outcome are dropped.
    """
    regimes = with_regime(bars).select(*BAR_KEY, F.col("regime").alias("actual"))
    return (
        asof_join_forward(predictions, regimes, F.col("day"))
        .drop("date")
        .dropna(subset="actual")
    )


def quality_metrics() -> list[Column]:
    """Return aggregate expressions for accuracy, Brier score and log loss against the ``actual`` regime."""
    actual = F.col("actual")
    return [
        F.avg((predicted_regime() == actual).cast("double")).alias("accuracy"),
        F.avg(brier_score(actual)).alias("brier"),
        F.avg(log_loss(actual)).alias("log_loss"),
    ]


def calibration_bins(outcomes: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with observed frequency per model version, regime and probability bin."""
    probability = F.col("probability")
    observed = F.expr("double(actual = regime)")
    return (
        outcomes.withColumn("regime", F.explode(F.lit(list(REGIMES))))
        .withColumn("probability", regime_probability(F.col("regime")))
        .withColumn(
            "bin",
            F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int"),
        )
        .groupBy("model_version", "regime", "bin")
        .agg(
            F.count("*").alias("n"),
            F.avg(probability).alias("mean_probability"),
            F.avg(observed).alias("observed_rate"),
            F.avg(F.pow(probability - observed, 2)).alias("brier"),
        )
    )


def confusion_counts(outcomes: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and overall ``accuracy`` per model version."""
    version_window = Window.partitionBy("model_version")
    accuracy = F.sum(F.expr("IF(actual = predicted, n, 0)")).over(
        version_window
    ) / F.sum("n").over(version_window)
    counts = outcomes.groupBy("model_version", "actual", "predicted").agg(
        F.count("*").alias("n")
    )
    return counts.withColumn("accuracy", accuracy)


def daily_distribution(predictions: DataFrame) -> DataFrame:
    """Compute each predicted regime's count, share and mean confidence per day and model version."""
    counts = predictions.groupBy(
        "day", "model_version", F.col("predicted").alias("regime")
    ).agg(F.count("*").alias("n"), F.avg("confidence").alias("mean_confidence"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("day", "model_version"))
    return counts.select(
        "day", "model_version", "regime", "n", share.alias("share"), "mean_confidence"
    )


def explode_period_starts(day_col: str, period_days: int = REGIME_MIX_DAYS) -> Column:
    """Explode ``day_col`` into the start dates of all periods of length ``period_days`` that contain it."""
    return explode_date_range(F.date_sub(day_col, period_days - 1), F.col(day_col))


def rolling_regime_mix(
    predictions: DataFrame, period_days: int = REGIME_MIX_DAYS
) -> DataFrame:
    """Compute predicted ``regime`` counts and mean confidence per ticker over windows that slide by one day.

    Predictions are pre-aggregated by day, so only the daily totals are replicated across overlapping windows.
    """
    daily = predictions.groupBy("ticker", "day", "regime").agg(
        F.count("*").alias("n"), F.sum("confidence").alias("confidence")
    )
    return (
        daily.withColumn("period_start", explode_period_starts("day", period_days))
        .groupBy("ticker", "period_start")
        .agg(
            F.sum("n").alias("n"),
            *(
                F.expr(f"sum(IF(regime = '{regime}', n, 0)) AS n_{regime}")
                for regime in REGIMES
            ),
            (F.sum("confidence") / F.sum("n")).alias("mean_confidence"),
        )
    )


def shadow_agreement(active: DataFrame, shadow: DataFrame) -> DataFrame:
    """Compute the agreement rate and probability differences on shared decisions per active/shadow version pair."""
    pairs = active.alias("a").join(shadow.alias("s"), "decision_id")
    gap = F.expr(
        " + ".join(f"abs(a.{name} - s.{name})" for name in PROBABILITY_COLUMNS)
    ) / len(PROBABILITY_COLUMNS)
    return pairs.groupBy(
        F.expr("a.model_version AS active_version"),
        F.expr("s.model_version AS shadow_version"),
    ).agg(
        F.count("*").alias("n_pairs"),
        F.expr("avg(double(a.predicted = s.predicted)) AS agreement_rate"),
        F.avg(gap).alias("mean_gap"),
        F.max(gap).alias("max_gap"),
    )


def training_overlap(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Check whether serving dates overlap the training window for each model version and slot."""
    daily = (
        predictions.dropDuplicates(["decision_id", "slot"])
        .groupBy("model_version", "slot", F.col("served_at").cast("date").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    verdict = (
        F.when(F.isnull("train_end"), "unknown")
        .when(F.col("n_overlapping") > 0, "overlap")
        .otherwise("separate")
    )
    return (
        daily.join(
            registry.select("model_version", "train_end"), "model_version", "left"
        )
        .groupBy("model_version", "slot")
        .agg(
            F.sum("n").alias("n_predictions"),
            F.min("day").alias("first_served"),
            F.max("day").alias("last_served"),
            F.max("train_end").alias("train_end"),
            F.expr("sum(n * int(day <= train_end)) AS n_overlapping"),
        )
        .withColumn("verdict", verdict)
    )


def rank_features(bars: DataFrame) -> DataFrame:
    """Return each bar's ``top_features``, ranked by descending absolute z-score, or null during warm-up.

    Each feature's z-score is computed over its last 60 values.
    It is a proxy for feature contribution when the model behind a prediction is unavailable.
    """
    feature_stats = with_rolling_stats(
        with_features(bars), MODEL_FEATURES, CONTEXT_BARS
    )
    scores = (
        F.expr(
            f"struct(-IF({name}_stddev < 1E-9, 0, round(abs({name} - {name}_mean) / {name}_stddev, 6)) AS score, "
            f"{index} AS place, '{name}' AS name)"
        )
        for index, name in enumerate(MODEL_FEATURES)
    )
    is_complete = F.expr(
        " AND ".join(f"{name}_mean IS NOT NULL" for name in MODEL_FEATURES)
    )
    ranking = F.when(is_complete, F.sort_array(F.array(*scores))["name"])
    return feature_stats.select(*BAR_KEY, ranking.alias("top_features"))


def with_decision_support(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add a ``risk_signal`` and the ``top_features`` as of the last bar before each prediction's day."""
    prediction_dates = predictions.select("ticker", F.col("day").alias("date"))
    recent_bars = get_surrounding_bars(
        bars.select(*BAR_KEY, "close"), prediction_dates, WARM_UP_BARS + CONTEXT_BARS
    )
    enriched = asof_join_backward(predictions, rank_features(recent_bars), F.col("day"))
    return enriched.drop("date").withColumn("risk_signal", risk_signal())
