"""Recurring model promotion job: retrain, validate, register, shadow-test, then promote or reject the candidate."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import (
    PROBABILITY_COLUMNS,
    REGIMES,
    brier_score,
    predicted_regime,
)
from marketspark.functions.times import utc_now
from marketspark.models import linear
from marketspark.models.artifacts import find_artifact
from marketspark.models.examples import filter_labelled_before
from marketspark.models.registry import active_weights
from marketspark.operators.calendar import prune_to_surrounding_bars
from marketspark.operators.features import (
    MODEL_FEATURES,
    REGIME_BARS,
    with_point_in_time_features,
    with_label,
)
from marketspark.operators.predictions import (
    ACTIVE,
    SHADOW,
    get_valid_predictions,
    with_outcome,
)
from marketspark.operators.serving import BASELINE_PROBABILITIES
from marketspark.plans import releases
from marketspark.plans.features import refresh_features
from marketspark.plans.train import (
    NoTrainingDataError,
    load_weights,
    train_logistic,
    validate_logistic,
)
from marketspark.plans.workflows import daily_update
from marketspark.schemas import BAR_KEY
from marketspark.session import cached, coalesce_by_row_count
from marketspark.sources.inputs import create_literal_df
from marketspark.sources.store import Store

_PROMOTION_NOTE = "promoted after its shadow run"


@dataclass(frozen=True)
class PromotionPolicy:
    """Criteria a candidate model must meet to be promoted.

    The candidate is shadow-tested on the last ``shadow_days`` of served decisions and trained only on earlier data.
    It must beat the class priors in walk-forward validation. Over at least ``min_shadow_decisions``, its Brier
    score must be at least ``min_brier_gain`` lower than the active version's on the same decisions. An active
    version without usable weights serves the baseline and is evaluated as the baseline.
    """

    shadow_days: int = 90
    min_shadow_decisions: int = 100
    min_brier_gain: float = 0.005

    def objection(self, metrics: dict) -> str | None:
        """Return the reason to reject the candidate, or None if it meets all criteria."""
        if not metrics["n_validation"]:
            return "too little history to validate"
        if metrics["validation_brier"] >= metrics["prior_brier"]:
            return "no better than the label shares in validation"
        if metrics["n_shadow"] < max(self.min_shadow_decisions, 1):
            return "too few shadow decisions"
        if metrics["incumbent_brier"] - metrics["shadow_brier"] < self.min_brier_gain:
            return "no better than the active version in shadow"
        return None


DEFAULT_POLICY = PromotionPolicy()


def retrain_and_promote(
    store: Store,
    vendor_bars: DataFrame,
    served_predictions: DataFrame,
    version: str,
    policy: PromotionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest new bars, train the logistic candidate ``version`` and activate it if it satisfies ``policy``.

    Returns a single row with the stored promotion result and its metrics. A retry reuses the output of
    completed steps, and each version is evaluated and activated only once.
    """
    if releases.is_registered(store, version) and find_artifact(store, version) is None:
        raise ValueError(f"Version {version} is already registered for another model")
    daily_update(store, vendor_bars)
    refresh_features(store)

    is_candidate = F.col("model_version") == version
    if store.promotions.read().filter(is_candidate).isEmpty():
        result = {
            "model_version": version,
            "previous_version": releases.active_version(store),
        }
        result |= _evaluate_candidate(store, served_predictions, version, policy)
        store.promotions.append(
            create_literal_df(store.spark, [result], store.promotions.schema)
        )

    stored_result = store.promotions.read().filter(is_candidate)
    existing_activation = store.model_activations.read().filter(
        is_candidate & (F.col("note") == _PROMOTION_NOTE)
    )
    if stored_result.first().promoted and existing_activation.isEmpty():
        releases.activate(store, version, _PROMOTION_NOTE, utc_now())
    return stored_result


def _evaluate_candidate(
    store: Store, served_predictions: DataFrame, version: str, policy: PromotionPolicy
) -> dict:
    last_served_date = served_predictions.agg(F.max("served_at").cast("date")).first()[
        0
    ]
    shadow_start = (
        last_served_date - datetime.timedelta(policy.shadow_days - 1)
        if last_served_date
        else datetime.date.max
    )

    labels = with_label(store.raw_prices.read()).select(
        *BAR_KEY, "actual", "label_date"
    )
    features = store.features.read().select(*BAR_KEY, *MODEL_FEATURES)
    train_df = filter_labelled_before(
        features.join(labels, list(BAR_KEY)).dropna(), shadow_start
    )
    # Sorting by label date lets each fold skip the cached batches after its training window.
    with cached(train_df.sortWithinPartitions("label_date")) as examples:
        try:
            artifact = train_logistic(store, examples, version)
        except NoTrainingDataError:
            return {
                "n_validation": 0,
                "n_shadow": 0,
                "promoted": False,
                "reason": "no training examples",
            }
        artifact.require_trained_before(shadow_start)
        validate_logistic(store, examples, version)

    validation_metrics = _summarize_validation(store, version)
    releases.register_model(
        store,
        artifact,
        {
            name: validation_metrics[f"validation_{name}"]
            for name in ("accuracy", "log_loss")
        },
    )

    recent_predictions = served_predictions.filter(
        F.col("served_at").cast("date") >= shadow_start
    )
    metrics = validation_metrics | _run_shadow_evaluation(
        store, recent_predictions, version, load_weights(store, artifact)
    )
    rejection_reason = policy.objection(metrics)
    return metrics | {
        "promoted": rejection_reason is None,
        "reason": rejection_reason or "better than the active version",
    }


def _summarize_validation(store: Store, version: str) -> dict:
    """Average the candidate's metrics across folds, weighted by test set size."""
    aliases = {
        name: f"validation_{name}" for name in ("accuracy", "brier", "log_loss")
    } | {"prior_brier": "prior_brier"}
    weighted_means = (
        F.expr(f"sum({name} * n_test) / sum(n_test) AS {alias}")
        for name, alias in aliases.items()
    )
    folds = store.validation_folds.read().filter(F.col("run_id") == version)
    return (
        folds.agg(F.expr("coalesce(sum(n_test), 0) AS n_validation"), *weighted_means)
        .first()
        .asDict()
    )


def _run_shadow_evaluation(
    store: Store,
    served_predictions: DataFrame,
    version: str,
    weights: dict[str, list[float]],
) -> dict:
    """Score the served decisions with the candidate and active versions, and compare both with actual outcomes."""
    decisions = get_valid_predictions(served_predictions, ACTIVE)
    served_dates = served_predictions.select(
        "ticker", F.col("served_at").cast("date").alias("date")
    )
    features = prune_to_surrounding_bars(store.features.read(), served_dates, margin=1)
    bars = prune_to_surrounding_bars(store.raw_prices.read(), served_dates, REGIME_BARS)
    enriched = with_point_in_time_features(decisions, features, "served_at").dropna(
        subset=MODEL_FEATURES
    )
    if active_model := active_weights(
        store.model_activations.read(), store.model_registry.read()
    ):
        enriched = linear.score(enriched, active_model)
    else:
        enriched = enriched.withColumns(
            {name: F.lit(value) for name, value in BASELINE_PROBABILITIES.items()}
        )
    enriched = enriched.withColumns(
        {"incumbent": F.struct(*PROBABILITY_COLUMNS), "predicted": predicted_regime()}
    )
    probabilities = F.struct(
        *(F.col(f"p_{regime}").alias(regime) for regime in REGIMES)
    )
    shadow_columns = {
        "slot": F.lit(SHADOW),
        "model_version": F.lit(version),
        "regime_probabilities": probabilities,
    }
    with cached(linear.score(enriched, weights)) as scored:
        shadow_predictions = coalesce_by_row_count(scored, scored.count())
        store.shadow_predictions.upsert(shadow_predictions.withColumns(shadow_columns))
        comparison = with_outcome(shadow_predictions, bars).agg(
            F.count("*").alias("n_shadow"),
            F.avg(brier_score(F.col("actual"))).alias("shadow_brier"),
            F.avg(brier_score(F.col("actual"), within="incumbent")).alias(
                "incumbent_brier"
            ),
            F.avg((predicted_regime() == F.col("predicted")).cast("double")).alias(
                "agreement_rate"
            ),
        )
        return comparison.first().asDict()
