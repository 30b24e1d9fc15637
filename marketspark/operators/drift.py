"""Prediction and feature drift from a baseline period, measured by the population stability index (PSI)."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.regimes import REGIMES, laplace_smooth
from marketspark.operators.features import MODEL_FEATURES, unpivot_features

# The inner edges of each feature's bins. A value on an edge belongs to the bin above it.
FEATURE_BIN_EDGES = {
    "return_5d": (-0.05, -0.02, 0.0, 0.02, 0.05),
    "volatility_20d": (0.005, 0.01, 0.02, 0.03, 0.05),
    "momentum_14d": (-5.0, -1.0, 0.0, 1.0, 5.0),
}


def population_stability(observations: DataFrame, n_bins: int) -> DataFrame:
    """Compute the PSI per ``subject`` and ``period`` against the subject's baseline (its rows with a null period).

    ``bin`` is an observation's zero-based bin index. Laplace smoothing adds one observation to every bin, so
    ``psi`` is finite even when a bin or the whole baseline is empty.
    """
    counts = observations.groupBy("subject", "period").agg(
        F.count("*").alias("n_current"),
        F.array(*(F.count_if(F.col("bin") == index) for index in range(n_bins))).alias(
            "current"
        ),
    )

    def get_baseline(name: str, default: Column) -> Column:
        return F.coalesce(
            F.max(F.when(F.isnull("period"), F.col(name))).over(
                Window.partitionBy("subject")
            ),
            default,
        )

    def compute_psi_term(current_count: Column, baseline_count: Column) -> Column:
        p = laplace_smooth(current_count, F.col("n_current"), n_bins)
        q = laplace_smooth(baseline_count, F.col("n_baseline"), n_bins)
        return (p - q) * F.log(p / q)

    psi = F.aggregate(
        F.zip_with("current", "baseline", compute_psi_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        counts.withColumns(
            {
                "n_baseline": get_baseline("n_current", F.lit(0)),
                "baseline": get_baseline("current", F.lit([0] * n_bins)),
            }
        )
        .dropna(subset="period")
        .select("subject", "period", "n_baseline", "n_current", psi.alias("psi"))
    )


def weekly_regime_drift(
    predictions: DataFrame, baseline_end: datetime.date
) -> DataFrame:
    """Compute the weekly PSI of predicted regimes against their distribution before ``baseline_end``."""
    observations = predictions.select(
        F.lit("regime").alias("subject"),
        F.when(F.col("day") >= baseline_end, F.trunc("day", "week")).alias("period"),
        (F.array_position(F.lit(list(REGIMES)), F.col("predicted")) - 1).alias("bin"),
    )
    return (
        population_stability(observations, len(REGIMES))
        .drop("subject")
        .withColumnRenamed("period", "week_start")
    )


def monthly_feature_drift(
    features: DataFrame,
    baseline_end: datetime.date,
    bin_edges: Mapping[str, Sequence[float]] = FEATURE_BIN_EDGES,
) -> DataFrame:
    """Compute the monthly PSI of each feature against its distribution before ``baseline_end``.

    Values are rounded to nine decimal places first, so that floating-point error cannot move one across a bin edge.
    """
    edge_counts = {len(edges) for edges in bin_edges.values()}
    if len(edge_counts) != 1:
        raise ValueError("Every feature needs the same number of bin edges")
    rounded = features.withColumns({name: F.round(name, 9) for name in bin_edges})
    bins = {
        name: F.expr(" + ".join(f"int({name} >= {edge!r}D)" for edge in edges))
        for name, edges in bin_edges.items()
    }
    observations = unpivot_features(rounded.withColumns(bins), list(bin_edges)).select(
        F.col("feature").alias("subject"),
        F.when(F.col("date") >= baseline_end, F.trunc("date", "month")).alias("period"),
        F.col("value").alias("bin"),
    )
    drift = population_stability(observations, edge_counts.pop() + 1)
    return drift.withColumnsRenamed({"subject": "feature", "period": "month_start"})


def approximate_deciles(
    features: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate each model feature's nine deciles with a mergeable sketch, as candidates for bin edges."""
    quantiles = [decile / 10 for decile in range(1, 10)]
    sketches = (
        unpivot_features(features, MODEL_FEATURES)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", quantiles, round(1 / relative_error)).alias(
                "deciles"
            ),
        )
    )
    deciles = sketches.select("feature", "n", F.posexplode("deciles"))
    return deciles.selectExpr("feature", "pos + 1 AS decile", "n", "col AS value")
