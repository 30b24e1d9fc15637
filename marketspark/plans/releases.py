"""Model registration, activation and rollback. The registry and activation tables are append-only."""

from __future__ import annotations

import datetime
import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.times import utc_now
from marketspark.models import linear, markov
from marketspark.models.artifacts import Artifact
from marketspark.models.registry import latest_activation
from marketspark.operators.features import FEATURE_VERSION
from marketspark.operators.predictions import quality_metrics
from marketspark.operators.serving import BASELINE_VERSION
from marketspark.plans.train import load_parameters, load_weights, train_markov
from marketspark.sources.inputs import create_literal_df
from marketspark.sources.store import Store


def is_registered(store: Store, version: str) -> bool:
    """Return whether the registry contains an exact match for ``version``."""
    return (
        not store.model_registry.read()
        .filter(F.col("model_version") == version)
        .isEmpty()
    )


def active_version(store: Store) -> str | None:
    """Return the most recently activated version, or None if there is none."""
    latest = latest_activation(store.model_activations.read()).first()
    return latest.model_version if latest else None


def register_model(
    store: Store, artifact: Artifact, metrics: Mapping[str, float | None]
) -> None:
    """Register a stored artifact with its training window, data snapshot and ``metrics``, unless already registered."""
    if is_registered(store, artifact.version):
        return
    entry = {
        "model_version": artifact.version,
        "model_name": artifact.name,
        "registered_at": utc_now().isoformat(),
        "feature_version": FEATURE_VERSION,
        "metrics": json.dumps(dict(metrics)),
        **asdict(artifact.data),
        **(load_weights(store, artifact) if artifact.name == linear.MODEL_NAME else {}),
    }
    store.model_registry.append(
        create_literal_df(store.spark, [entry], store.model_registry.schema)
    )


def release_pooled_markov(
    store: Store, bars: DataFrame, version: str, cutoff: datetime.date
) -> None:
    """Train a pooled Markov model on bars before ``cutoff``, evaluate it on the remaining bars, and register it."""
    if is_registered(store, version):
        return
    artifact = train_markov(store, bars, version, cutoff, pooled=True)
    artifact.require_trained_before(cutoff)
    if not artifact.details["pooled"]:
        raise ValueError(f"Version {version} is already taken by a model per ticker")
    test_df = markov.transitions(bars).filter(F.col("from_date") >= cutoff)
    scored = markov.score(test_df, load_parameters(store, artifact), keys=())
    register_model(store, artifact, scored.agg(*quality_metrics()).first().asDict())


def activate(
    store: Store, version: str, note: str, at: datetime.datetime | None = None
) -> None:
    """Activate a registered version or the baseline as of ``at``, but at least one second after the last activation."""
    if version != BASELINE_VERSION and not is_registered(store, version):
        raise ValueError(f"Version {version} is not registered")
    requested_at, now = (
        F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
        for timestamp in (at, utc_now())
    )
    earliest_allowed = F.max("activated_at") + F.expr("INTERVAL 1 SECOND")
    activation = store.model_activations.read().agg(
        F.expr("coalesce(max(activation_id), 0) + 1 AS activation_id"),
        F.coalesce(F.greatest(requested_at, earliest_allowed), now).alias(
            "activated_at"
        ),
    )
    store.model_activations.append(
        activation.withColumns({"model_version": F.lit(version), "note": F.lit(note)})
    )


def roll_back_model(
    store: Store, only_from: str | None = None, at: datetime.datetime | None = None
) -> str | None:
    """Reactivate and return the most recently active registered version other than the current one, if any.

    If ``only_from`` is set, this is a no-op unless that version is active, so a retry cannot undo the rollback.
    """
    current_version = active_version(store)
    if current_version is None or only_from not in (None, current_version):
        return None
    other_activations = store.model_activations.read().filter(
        F.col("model_version") != current_version
    )
    target = latest_activation(
        other_activations.join(
            store.model_registry.read(), "model_version", "left_semi"
        )
    ).first()
    if target is None:
        return None
    activate(store, target.model_version, f"rollback from {current_version}", at)
    return target.model_version
