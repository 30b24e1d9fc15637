"""Jobs that maintain and audit the feature table."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.calendar import date_window
from marketspark.operators.features import (
    FEATURE_VERSION,
    MODEL_FEATURES,
    WARM_UP_BARS,
    lookahead_violations,
    with_features,
)
from marketspark.operators.incremental import affected_features
from marketspark.plans.derived import catch_up
from marketspark.sources.store import Store

CONTROL_FEATURE = "next_return_1d"


def build_features(
    store: Store, raw: DataFrame | None = None, version: str = FEATURE_VERSION
) -> None:
    """Upsert features for every bar in ``raw`` (default: the store's raw table), creating the table if needed."""
    if raw is None:
        raw_version = store.raw_prices.version()
        build_features(store, store.raw_prices.read(), version)
        store.features.record_source_version(raw_version)
    else:
        store.features.upsert_bulk(
            with_features(raw).withColumn("feature_version", F.lit(version))
        )


def refresh_features(store: Store, version: str = FEATURE_VERSION) -> None:
    """Upsert only the feature rows affected by raw changes since the last run. The result matches a full build."""

    def compute_updates(bars: DataFrame, changed: DataFrame) -> DataFrame:
        return affected_features(bars, changed).withColumn(
            "feature_version", F.lit(version)
        )

    catch_up(
        store,
        store.features,
        compute_updates,
        lambda: build_features(store, version=version),
        WARM_UP_BARS,
    )


def audit_lookahead(
    store: Store,
    bars: DataFrame,
    cutoff: datetime.date,
    add_features: Callable[[DataFrame], DataFrame] = with_features,
    feature_names: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Store the feature values that depend on bars after ``cutoff``, and return counts per feature and ticker.

    A feature that deliberately looks one bar ahead is included as a positive control for leakage detection.
    """

    def with_control_feature(df: DataFrame) -> DataFrame:
        next_close = F.lead("close").over(date_window()).cast("double")
        return add_features(df).withColumn(
            CONTROL_FEATURE, next_close / F.col("close") - 1
        )

    audited_features = [*feature_names, CONTROL_FEATURE]
    store.lookahead_violations.replace(
        lookahead_violations(bars, with_control_feature, audited_features, cutoff)
    )

    compared_counts = (
        bars.filter(F.col("date") <= cutoff)
        .groupBy("ticker")
        .agg(F.count("*").alias("rows_compared"))
    )
    violation_counts = (
        store.lookahead_violations.read()
        .groupBy("feature", "ticker")
        .agg(F.count("*").alias("rows_changed"), F.min("date").alias("first_changed"))
    )
    counts_per_feature = compared_counts.withColumn(
        "feature", F.explode(F.lit(audited_features))
    )
    return counts_per_feature.join(
        violation_counts, ["feature", "ticker"], "left"
    ).fillna({"rows_changed": 0})
