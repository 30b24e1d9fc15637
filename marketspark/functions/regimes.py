"""Market regimes, and expressions over the probability columns ``p_bull``, ``p_bear`` and ``p_sideways``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

REGIMES = ("bull", "bear", "sideways")
PROBABILITY_COLUMNS = tuple(f"p_{regime}" for regime in REGIMES)

REGIME_THRESHOLD = Decimal("0.02")
NEGLIGIBLE_PROBABILITY = 1e-12
LOW_RISK_THRESHOLD = 0.15
HIGH_RISK_THRESHOLD = 0.40


def classify_regime(
    close: Column, prior_close: Column, threshold: Decimal = REGIME_THRESHOLD
) -> Column:
    """Classify a return as bull if above ``threshold``, bear if below ``-threshold``, and sideways otherwise.

    The comparison uses decimal arithmetic because a move of exactly the threshold is common with round prices.
    """
    return (
        F.when(close > prior_close * F.lit(1 + threshold), "bull")
        .when(close < prior_close * F.lit(1 - threshold), "bear")
        .when(prior_close.isNotNull(), "sideways")
    )


def confidence() -> Column:
    """Return the largest of the three regime probabilities."""
    return F.greatest(*PROBABILITY_COLUMNS)


def predicted_regime() -> Column:
    """Return the most probable regime. Ties go to bull, then bear."""
    return F.expr(
        "CASE WHEN p_bull >= p_bear AND p_bull >= p_sideways THEN 'bull' "
        "WHEN p_bear >= p_sideways THEN 'bear' ELSE 'sideways' END"
    )


def regime_probability(regime: Column) -> Column:
    """Return the row's probability for the regime named in ``regime``."""
    return (
        F.when(regime == "bull", F.col("p_bull"))
        .when(regime == "bear", F.col("p_bear"))
        .when(regime == "sideways", F.col("p_sideways"))
    )


def risk_signal() -> Column:
    """Classify risk as ``low``, ``moderate`` or ``high`` based on the probability of a bear regime."""
    p_bear = F.col("p_bear")
    return (
        F.when(p_bear < LOW_RISK_THRESHOLD, "low")
        .when(p_bear >= HIGH_RISK_THRESHOLD, "high")
        .otherwise("moderate")
    )


def zero_if_negligible(probability: Column) -> Column:
    """Replace probabilities below ``NEGLIGIBLE_PROBABILITY`` with 0."""
    return F.when(probability < NEGLIGIBLE_PROBABILITY, 0.0).otherwise(probability)


def laplace_smooth(
    count: Column, total: Column, n_classes: int = len(REGIMES)
) -> Column:
    """Estimate a probability with add-one smoothing, so that it is never 0 or undefined."""
    return (count + 1) / (total + n_classes)


def brier_score(actual: Column, within: str | None = None) -> Column:
    """Compute the multiclass Brier score against ``actual``, using probabilities in the struct ``within`` if given."""
    prefix = f"{within}." if within else ""
    bull_err, bear_err, sideways_err = (
        F.col(f"{prefix}p_{regime}") - (actual == regime).cast("double")
        for regime in REGIMES
    )
    return bull_err * bull_err + bear_err * bear_err + sideways_err * sideways_err


def log_loss(actual: Column) -> Column:
    """Compute the negative log probability of the actual regime, clipping the probability to keep the loss finite."""
    return -F.log(F.greatest(regime_probability(actual), F.lit(NEGLIGIBLE_PROBABILITY)))
