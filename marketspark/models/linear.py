"""The multinomial logistic regression regime model.

The model is trained with MLlib and stored as two weight arrays, matching the registry format, so that
scoring is a plain column expression and each row can use the weights of a different version.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import (
    PROBABILITY_COLUMNS,
    REGIMES,
    brier_score,
    zero_if_negligible,
)
from marketspark.models.examples import (
    filter_labelled_before,
    with_class_label,
    with_feature_vector,
)
from marketspark.operators.features import MODEL_FEATURES
from marketspark.operators.predictions import quality_metrics
from marketspark.session import coalesce_by_row_count
from marketspark.sources.inputs import create_literal_df

MODEL_NAME = "linear-regime-scorer"

# Each array holds an intercept, then one coefficient per feature. Sideways is the reference class, with logit 0.
WEIGHT_COLUMNS = ("bull_weights", "bear_weights")
WEIGHTS_SCHEMA = "bull_weights ARRAY<DOUBLE>, bear_weights ARRAY<DOUBLE>"

MIN_FOLD_EXAMPLES = 200

_FOLD_SCHEMA = (
    f"fold_year INT, train_start DATE, train_end DATE, n_train BIGINT, {WEIGHTS_SCHEMA}, "
    "prior STRUCT<p_bull: DOUBLE, p_bear: DOUBLE, p_sideways: DOUBLE>"
)

# An unadjusted stock split looks like an extreme return. Downweight such outliers so they do not dominate the fit.
DAMPED_MOVES = "pow(greatest(1, abs(return_5d) / 0.1D, volatility_20d / 0.05D), -2)"


def fit(
    examples: DataFrame, regularization: float = 1e-4, weight: str = DAMPED_MOVES
) -> dict[str, list[float]]:
    """Fit the model weights to labelled examples. Features are standardized using only these examples.

    ``weight`` is a SQL expression for the sample weight; use ``"1"`` for uniform weights. As a prior, one example
    with all features 0 is added per regime, which keeps the model weights finite even if a regime never occurs.
    """
    pseudo_examples = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0).alias(name) for name in MODEL_FEATURES),
        F.explode(F.lit(list(REGIMES))).alias("actual"),
    )
    train_df = (
        examples.select(*pseudo_examples.columns)
        .unionByName(pseudo_examples)
        .withColumn("weight", F.expr(weight))
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=regularization, tol=1e-4
    )
    model = estimator.fit(with_class_label(with_feature_vector(train_df)))
    bull, bear, sideways = np.column_stack(
        [model.interceptVector.toArray(), model.coefficientMatrix.toArray()]
    )
    return {
        "bull_weights": (bull - sideways).tolist(),
        "bear_weights": (bear - sideways).tolist(),
    }


def has_valid_weights() -> Column:
    """Check that both weight arrays hold a finite intercept and one finite coefficient per feature."""
    return F.expr(
        " AND ".join(
            f"size({name}) = {1 + len(MODEL_FEATURES)} AND forall({name}, w -> abs(w) < double('inf'))"
            for name in WEIGHT_COLUMNS
        )
    )


def with_probabilities(df: DataFrame) -> DataFrame:
    """Add the regime probabilities from each row's features and weight arrays, or null if any input is missing."""

    def compute_logit(weights_col: str) -> Column:
        # Scaling by a power of two is exact, and keeps two overflowing terms from adding up to NaN.
        terms = (
            f"{weights_col}[{index}] * pow(2, -64) * {name}"
            for index, name in enumerate(["1", *MODEL_FEATURES])
        )
        return F.expr(f"({' + '.join(terms)}) * pow(2, 64)")

    # Numerically stable softmax: shift by the largest logit to avoid overflow, even if that logit is infinite.
    odds = {
        f"_odds_{regime}": F.expr(f"IF({logit} = _top, 1, exp({logit} - _top))")
        for regime, logit in zip(REGIMES, ("_bull", "_bear", "0"), strict=True)
    }
    total = F.expr(" + ".join(odds))
    return (
        df.withColumns(
            {
                "_bull": compute_logit("bull_weights"),
                "_bear": compute_logit("bear_weights"),
            }
        )
        .withColumn("_top", F.expr("greatest(_bull, _bear, 0)"))
        .withColumns(odds)
        .withColumns(
            {
                f"p_{regime}": zero_if_negligible(F.col(f"_odds_{regime}") / total)
                for regime in REGIMES
            }
        )
        .drop("_bull", "_bear", "_top", *odds, *WEIGHT_COLUMNS)
    )


def score(features: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """Add the regime probabilities using a single model's weights."""
    return with_probabilities(
        features.withColumns({name: F.lit(weights[name]) for name in WEIGHT_COLUMNS})
    )


def yearly_walk_forward(
    examples: DataFrame, min_examples: int = MIN_FOLD_EXAMPLES, parallelism: int = 8
) -> DataFrame:
    """Score each year's examples with a model trained on the examples labelled before that year.

    Years with fewer than ``min_examples`` training examples are skipped. Each row includes its fold's training
    window and class distribution (``prior``). Up to ``parallelism`` folds are fitted concurrently. Every fold
    scans ``examples``, so callers should cache it.
    """
    spark = examples.sparkSession

    def fit_fold(fold: dict) -> dict:
        train_df = filter_labelled_before(
            examples, datetime.date(fold["fold_year"], 1, 1)
        )
        return fold | fit(coalesce_by_row_count(train_df, fold["n_train"]))

    folds = [
        fold for fold in _yearly_folds(examples) if fold["n_train"] >= min_examples
    ]
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fold), fold)
            for fold in folds
        ]
    fold_models = F.broadcast(
        create_literal_df(spark, [future.result() for future in futures], _FOLD_SCHEMA)
    )
    return with_probabilities(
        examples.withColumn("fold_year", F.year("date")).join(fold_models, "fold_year")
    )


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Return each walk-forward fold's training window, test metrics and the baseline Brier score of its prior."""
    prior_brier = F.avg(brier_score(F.col("actual"), within="prior"))
    return scored.groupBy("fold_year", "train_start", "train_end", "n_train").agg(
        F.count("*").alias("n_test"),
        *quality_metrics(),
        prior_brier.alias("prior_brier"),
    )


def _yearly_folds(examples: DataFrame) -> list[dict]:
    """Build the training set metadata for each yearly fold from one aggregate row per (year, label year)."""
    summaries = (
        examples.groupBy(
            F.year("date").alias("year"), F.year("label_date").alias("label_year")
        )
        .agg(
            F.min("date").alias("start"),
            F.max("label_date").alias("end"),
            *(
                F.count_if(F.col("actual") == regime).alias(regime)
                for regime in REGIMES
            ),
        )
        .collect()
    )
    folds = []
    for year in sorted({summary.year for summary in summaries}):
        if train_summaries := [
            summary for summary in summaries if summary.label_year < year
        ]:
            counts = [
                sum(summary[regime] for summary in train_summaries)
                for regime in REGIMES
            ]
            folds.append(
                {
                    "fold_year": year,
                    "train_start": min(summary.start for summary in train_summaries),
                    "train_end": max(summary.end for summary in train_summaries),
                    "n_train": sum(counts),
                    "prior": {
                        name: count / sum(counts)
                        for name, count in zip(PROBABILITY_COLUMNS, counts, strict=True)
                    },
                }
            )
    return folds
