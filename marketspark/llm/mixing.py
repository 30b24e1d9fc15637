"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A document with ``t`` tokens, domain posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * t * p``
tokens to the domains. Projected gradient descent with momentum (Beck and Teboulle, 2009) finds non-negative rates that
minimise the squared error between the domain totals and their targets. The corpus can have several groupings, such as
by source and by language, in which case a single rate per document is fitted to all of their targets.

Each step subtracts ``dot(p, s)`` from every rate, for a shared per-domain vector ``s``, and clips the result at zero.
Only those vectors are stored. Each pass replays them on every document and aggregates the new totals, so rates are
never collected, persisted or joined, and no state is lost when an executor fails.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from json import dumps

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import deterministic_uniform, unique_column_name
from marketspark.session import materialize

TOLERANCE = 1e-4
MAX_PASSES = 200

# Minimum relative reduction in squared error for a pass to count as an improvement.
_MIN_GAIN = 1e-3
_STEPS_TYPE = "ARRAY<STRUCT<momentum: DOUBLE, gradient: ARRAY<DOUBLE>>>"

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class DomainGrouping:
    """A grouping of a corpus into ``domains``, with per-row ``posteriors`` and target weights.

    Domains listed in ``weights`` split their combined tokens in proportion to those weights. The remaining domains
    split theirs in proportion to their sizes raised to ``exponent``: 1 preserves their proportions and 0 makes them
    uniform. A domain with no documents is allocated no tokens.
    """

    name: str
    domains: tuple[str, ...]
    posteriors: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("Weights must not be negative")

    def targets(self, token_counts: np.ndarray, is_present: np.ndarray) -> np.ndarray:
        """Compute each domain's target token count from the current counts."""
        targets = token_counts.copy()
        has_weight = np.array([domain in self.weights for domain in self.domains])
        weights = np.where(
            has_weight,
            [self.weights.get(domain, 0) for domain in self.domains],
            token_counts**self.exponent,
        )
        for mask in (is_present & has_weight, is_present & ~has_weight):
            targets[mask] = (
                token_counts[mask].sum() * weights[mask] / (weights[mask].sum() or 1)
            )
        return targets


@dataclass(frozen=True)
class GradientStep:
    """A rate update that adds ``momentum`` times the previous change and subtracts ``dot(posteriors, gradient)``."""

    momentum: float
    gradient: tuple[float, ...]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts for each ``grouping=domain``."""

    domains: tuple[str, ...]
    targets: tuple[float, ...]
    expected: tuple[float, ...]
    total_tokens: float
    first_rate: float
    steps: tuple[GradientStep, ...] = ()

    @property
    def gap(self) -> float:
        """The maximum absolute deviation from a target, as a fraction of the total tokens."""
        return float(
            np.abs(np.subtract(self.expected, self.targets)).max()
            / (self.total_tokens or 1)
        )

    def rate(self, shares: Column) -> Column:
        """Return the sampling rate (expected number of copies) for a document with the given ``memberships``."""

        def make_state(rate: Column, previous_rate: Column) -> Column:
            return F.struct(rate.alias("rate"), previous_rate.alias("before"))

        def apply_step(state: Column, step: Column) -> Column:
            lookahead = state["rate"] + step["momentum"] * (
                state["rate"] - state["before"]
            )
            updated = F.aggregate(
                shares,
                lookahead,
                lambda acc, x: acc - x["share"] * step.gradient[x["domain"]],
            )
            return make_state(F.greatest(updated, F.lit(0.0)), state["rate"])

        steps = F.from_json(
            F.lit(dumps([asdict(step) for step in self.steps])), _STEPS_TYPE
        )
        return F.aggregate(
            steps,
            make_state(F.lit(self.first_rate), F.lit(self.first_rate)),
            apply_step,
        )["rate"]


def memberships(groupings: Sequence[DomainGrouping]) -> Column:
    """Return a row's positive posteriors as (``domain``, ``share``) structs, indexing domains across all groupings."""
    posteriors = F.concat(*(grouping.posteriors for grouping in groupings))
    pairs = F.transform(
        posteriors,
        lambda share, domain: F.struct(domain.alias("domain"), share.alias("share")),
    )
    return F.filter(pairs, lambda pair: pair["share"] > 0)


def fit_mixture(
    profiles: DataFrame,
    groupings: Sequence[DomainGrouping],
    total_tokens: float | None = None,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> Mixture:
    """Fit sampling rates on a materialized table of per-document ``n_tokens`` and ``memberships``.

    ``total_tokens`` is the target size of the mix and defaults to the corpus size. Fitting stops once every total is
    within ``tolerance`` or the error stops improving. Heavily overlapping domains can make the targets infeasible. In
    that case, or if ``max_passes`` is too low to converge, a warning is logged and ``gap`` reports the remaining error.
    """
    domains = tuple(
        f"{grouping.name}={domain}"
        for grouping in groupings
        for domain in grouping.domains
    )
    overlaps = _compute_overlap_matrix(profiles, len(domains))
    token_counts = overlaps.sum(axis=1) / len(groupings)
    # The diagonal uses squared posteriors, so tiny posteriors from other domains' documents contribute almost nothing.
    is_present = overlaps.diagonal() >= 1
    offsets = np.cumsum([len(grouping.domains) for grouping in groupings])
    targets = np.concatenate(
        [
            *map(
                DomainGrouping.targets,
                groupings,
                np.split(token_counts, offsets),
                np.split(is_present, offsets),
            )
        ]
    )

    corpus_size = float(token_counts.sum() / len(groupings))
    rate = (
        total_tokens / corpus_size if corpus_size and total_tokens is not None else 1.0
    )
    mixture = Mixture(
        domains,
        tuple((rate * targets).tolist()),
        tuple((rate * token_counts).tolist()),
        rate * corpus_size,
        rate,
    )
    mixture = _run_gradient_descent(
        profiles,
        mixture,
        _scaled_pseudo_inverse(overlaps * np.outer(is_present, is_present)),
        tolerance,
        max_passes,
    )
    if mixture.gap > tolerance:
        logger.warning(
            "After %d passes the mix misses a target by %.2g of its size",
            len(mixture.steps),
            mixture.gap,
        )
    return mixture


def plan_mix(
    documents: DataFrame,
    groupings: Sequence[DomainGrouping],
    n_tokens: Column,
    total_tokens: float | None = None,
    seed: int = 0,
) -> tuple[DataFrame, Mixture]:
    """Return a per-row sampling plan and the fitted mixture.

    The plan has ``doc_id``, ``n_tokens``, ``posteriors`` (keyed by domain name), ``rate`` and ``copies``. ``n_tokens``
    is the token count of a document of any length, with null treated as 0. ``copies`` is the rate, rounded up or down
    using a hash of the id and ``seed``; rows with equal or null ids get the same random value. Other columns are
    ignored, and empty input returns no rows.
    """
    features = documents.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        memberships(groupings).alias("memberships"),
    )
    profiles = materialize(features.fillna({"n_tokens": 0}))
    mixture = fit_mixture(profiles, groupings, total_tokens)
    domain_names = F.transform(
        "memberships.domain", lambda domain: F.lit(list(mixture.domains))[domain]
    )
    plan = profiles.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(domain_names, "memberships.share").alias("posteriors"),
        mixture.rate(F.col("memberships")).alias("rate"),
    )
    return plan.withColumn("copies", _copies(F.col("rate"), seed)), mixture


def mix_documents(
    documents: DataFrame,
    groupings: Sequence[DomainGrouping],
    n_tokens: Column,
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the documents, emitting each row unchanged for the number of copies given by ``plan_mix``.

    A rate depends only on the row's posteriors, so documents are reclassified in place to avoid shuffling the text.
    """
    _, mixture = plan_mix(documents, groupings, n_tokens, total_tokens, seed)
    temp_col = unique_column_name(documents, "work")
    copies = _copies(mixture.rate(F.col(temp_col)), seed).cast("int")
    classified = documents.withColumn(temp_col, memberships(groupings))
    return classified.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), copies))
    ).drop(temp_col)


def _compute_overlap_matrix(profiles: DataFrame, n_domains: int) -> np.ndarray:
    """Sum the token counts for each pair of domains, weighted by the product of the two posteriors."""
    shares = profiles.select("n_tokens", "memberships", F.inline("memberships"))
    pairs = shares.withColumn("other", F.explode("memberships")).groupBy(
        "domain", F.expr("other.domain AS partner")
    )
    overlaps = np.zeros((n_domains, n_domains))
    for domain, other_domain, tokens in pairs.agg(
        F.expr("sum(n_tokens * share * other.share)")
    ).collect():
        overlaps[domain, other_domain] = tokens
    return overlaps


def _scaled_pseudo_inverse(overlaps: np.ndarray) -> np.ndarray:
    """Compute the pseudo-inverse, normalizing by domain size so that small domains are not discarded as noise."""
    scales = np.sqrt(np.maximum(overlaps.diagonal(), 1))
    return np.linalg.pinv(
        overlaps / np.outer(scales, scales), rcond=1e-9, hermitian=True
    ) / np.outer(scales, scales)


def _run_gradient_descent(
    profiles: DataFrame,
    mixture: Mixture,
    preconditioner: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> Mixture:
    """Run projected gradient descent, restarting momentum when the error stops improving.

    Preconditioning with the inverse overlap matrix makes a full step safe, and a step that clips no rate converges.
    """
    targets = np.array(mixture.targets)
    residuals = prev_residuals = mixture.expected - targets
    steps_since_restart = 0
    while mixture.gap > tolerance and len(mixture.steps) < max_passes:
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = preconditioner @ (
            residuals + momentum * (residuals - prev_residuals)
        )
        mixture = replace(
            mixture,
            steps=(
                *mixture.steps,
                GradientStep(momentum, tuple(gradient.round(10).tolist())),
            ),
        )
        mixture = replace(mixture, expected=_expected_totals(profiles, mixture))
        residuals, prev_residuals = mixture.expected - targets, residuals
        if residuals @ preconditioner @ residuals < (1 - _MIN_GAIN) * (
            prev_residuals @ preconditioner @ prev_residuals
        ):
            steps_since_restart += 1
        elif steps_since_restart:
            steps_since_restart = 0
        else:
            break
    return mixture


def _expected_totals(profiles: DataFrame, mixture: Mixture) -> tuple[float, ...]:
    weighted = profiles.withColumn(
        "tokens", mixture.rate(F.col("memberships")) * F.col("n_tokens")
    )
    shares = weighted.select("tokens", F.inline("memberships"))
    totals = dict(shares.groupBy("domain").agg(F.expr("sum(tokens * share)")).collect())
    return tuple(totals.get(domain, 0.0) for domain in range(len(mixture.domains)))


def _copies(rate: Column, seed: int) -> Column:
    return F.floor(rate + deterministic_uniform(F.lit("mix"), F.lit(seed), "doc_id"))
