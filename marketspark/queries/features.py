"""Queries for rolling features, the feature table and look-ahead bias safeguards."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.features import (
    MODEL_FEATURES,
    split_by_time,
    with_features,
    with_point_in_time_features,
)
from marketspark.operators.serving import clean_requests
from marketspark.plans.features import audit_lookahead, build_features
from marketspark.plans.workflows import daily_update
from marketspark.queries.common import TEST_START, create_scratch_store
from marketspark.schemas import BAR_KEY
from marketspark.sources.inputs import read_input


def rolling_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 1-bar and 5-bar simple returns for each bar."""
    return with_features(read_input(spark, input_dir, "raw_prices")).select(
        *BAR_KEY, "return_1d", "return_5d"
    )


def rolling_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the sample standard deviation of 1-bar returns over a rolling 20-bar window."""
    return with_features(read_input(spark, input_dir, "raw_prices")).select(
        *BAR_KEY, "volatility_20d"
    )


def momentum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each bar's close minus the close 14 bars earlier."""
    return with_features(read_input(spark, input_dir, "raw_prices")).select(
        *BAR_KEY, "momentum_14d"
    )


def feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the feature table twice to exercise idempotency and return the stored rows."""
    store = create_scratch_store(spark, input_dir)
    raw_prices = read_input(spark, input_dir, "raw_prices")
    build_features(store, raw_prices)
    build_features(store, raw_prices)
    return store.features.read()


def incremental_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows upserted into an existing feature table when the vendor downloads are loaded."""
    store = create_scratch_store(spark, input_dir, "raw_prices")
    build_features(store)
    raw_version = store.raw_prices.version()
    features_version = store.features.version()
    daily_update(store, read_input(spark, input_dir, "vendor_bars"))
    new_keys = store.raw_prices.written_since(raw_version).select(
        *BAR_KEY, F.lit(True).alias("is_new")
    )
    upserted_features = store.features.written_since(features_version).join(
        new_keys, list(BAR_KEY), "left"
    )
    return upserted_features.fillna({"is_new": False}).select(
        *BAR_KEY, "is_new", *MODEL_FEATURES
    )


def lookahead_audit(
    spark: SparkSession, input_dir: str, cutoff: datetime.date = TEST_START
) -> DataFrame:
    """Count the values up to ``cutoff`` that change when later bars are removed, per feature and ticker."""
    return audit_lookahead(
        create_scratch_store(spark, input_dir),
        read_input(spark, input_dir, "raw_prices"),
        cutoff,
    )


def time_split(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime.date = TEST_START,
    horizon: int = 5,
) -> DataFrame:
    """Split bars into train and test sets, purging training rows whose label horizon overlaps the test period."""
    return split_by_time(
        read_input(spark, input_dir, "raw_prices").select(*BAR_KEY, "close"),
        cutoff,
        horizon,
    )


def point_in_time_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each request to the latest features available before the request date."""
    requests = clean_requests(
        read_input(spark, input_dir, "api_requests"), "received_at"
    )
    enriched_requests = with_point_in_time_features(
        requests,
        with_features(read_input(spark, input_dir, "raw_prices")),
        "received_at",
    )
    return enriched_requests.select(
        "request_no", "ticker", "feature_date", *MODEL_FEATURES
    )
