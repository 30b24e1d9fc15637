"""Model version lifecycle queries: registration, resolution, rollback and promotion."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.strict_json import decode_json
from marketspark.models.registry import (
    resolve_versions,
    traffic_by_activation,
    with_registry_entry,
)
from marketspark.plans import promotion, releases
from marketspark.plans.serve import score_history
from marketspark.queries.common import NEW_VERSION, TEST_START, create_scratch_store
from marketspark.sources.inputs import read_input

_METADATA_COLUMNS = ("model_name", "feature_version", "train_start", "train_end")


def register_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and register a pooled Markov model, then return the updated registry."""
    store = create_scratch_store(spark, folder, "model_registry")
    releases.release_pooled_markov(
        store, read_input(spark, folder, "raw_prices"), NEW_VERSION, TEST_START
    )
    registry = decode_json(
        store.model_registry.read(), F.col("metrics"), "log_loss DOUBLE"
    )
    return registry.select(
        "model_version", *_METADATA_COLUMNS, "log_loss", "data_snapshot"
    )


def resolve_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's model version, how it was resolved, and its registry metadata."""
    requests = read_input(spark, folder, "api_requests").dropDuplicates(["request_no"])
    resolved = resolve_versions(
        requests, read_input(spark, folder, "model_activations")
    )
    enriched = with_registry_entry(
        resolved, read_input(spark, folder, "model_registry")
    )
    return enriched.select(
        "request_no",
        "model_version",
        "resolved_by",
        "is_registered",
        *_METADATA_COLUMNS,
    )


def rollback_active_model(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the active model once, then return each activation's validity period and request count."""
    store = create_scratch_store(spark, folder, "model_registry", "model_activations")
    releases.roll_back_model(store)
    return traffic_by_activation(
        read_input(spark, folder, "api_requests"), store.model_activations.read()
    )


def batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every ticker's full history with the active model version and return the stored scores."""
    store = create_scratch_store(spark, folder)
    raw_prices = read_input(spark, folder, "raw_prices")
    activations = read_input(spark, folder, "model_activations")
    score_history(
        store, raw_prices, activations, read_input(spark, folder, "model_registry")
    )
    return store.scores.read()


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Run one retraining cycle and return the promotion decision with its validation and shadow metrics."""
    store = create_scratch_store(
        spark, folder, "raw_prices", "model_registry", "model_activations"
    )
    vendor_bars = read_input(spark, folder, "vendor_bars")
    predictions = read_input(spark, folder, "served_predictions")
    candidate_versions = itertools.chain(
        [NEW_VERSION], (f"{NEW_VERSION}-{suffix}" for suffix in itertools.count(2))
    )
    version = next(
        candidate
        for candidate in candidate_versions
        if not releases.is_registered(store, candidate)
    )
    return promotion.retrain_and_promote(store, vendor_bars, predictions, version)
