"""Queries for calendars, gap detection and the forward-filled clean prices table."""

from __future__ import annotations

import datetime
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import calendar, keyed
from marketspark.operators.features import MODEL_FEATURES
from marketspark.operators.ranking import split_into_ordered_batches
from marketspark.plans import market, workflows
from marketspark.plans.transform import transform
from marketspark.queries.common import NUM_BATCHES, create_scratch_store
from marketspark.schemas import BAR_COLUMNS, BAR_KEY
from marketspark.sources.inputs import read_input, create_literal_df

_RECEIPT_SCHEMA = "run_no INT, status STRING, rows_upserted BIGINT, rows_inserted BIGINT, rows_updated BIGINT, rows_stored BIGINT"


def transform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after forward-filling each raw ticker to a daily calendar and upserting the result."""
    store = create_scratch_store(spark, data_dir, "clean_prices")
    transform(store, read_input(spark, data_dir, "raw_prices"))
    return store.clean_prices.read()


def transform_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transform's inserted and updated row counts for an initial run and a rerun."""
    store = create_scratch_store(spark, data_dir, "clean_prices")
    raw_df = read_input(spark, data_dir, "raw_prices")
    return create_literal_df(
        spark,
        [{"run_no": run_no, **asdict(transform(store, raw_df))} for run_no in (1, 2)],
        _RECEIPT_SCHEMA,
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each raw ticker to a complete daily calendar without using the store."""
    return calendar.forward_fill(read_input(spark, data_dir, "raw_prices")).select(
        *BAR_COLUMNS
    )


def forward_fill_capped(
    spark: SparkSession, data_dir: str, max_gap_days: int = 30
) -> DataFrame:
    """Forward-fill only gaps of up to ``max_gap_days``, adding ``is_filled`` and ``source_date`` for analysis."""
    filled_df = calendar.forward_fill(
        read_input(spark, data_dir, "raw_prices"), max_gap_days=max_gap_days
    )
    return filled_df.select(
        *BAR_COLUMNS, calendar.is_filled().alias("is_filled"), "source_date"
    )


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each ticker's bars to a daily calendar, with nulls on missing days and numbered fill groups."""
    return calendar.expand_to_calendar(read_input(spark, data_dir, "raw_prices"))


def first_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each missing day in the daily calendar from the first row of its fill group."""
    return calendar.fill_groups(daily_calendar(spark, data_dir))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the raw bars into the clean table, without filling gaps or writing."""
    return keyed.upsert(
        read_input(spark, data_dir, "clean_prices"),
        read_input(spark, data_dir, "raw_prices"),
        BAR_KEY,
    )


def ticker_date_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's date range, coverage and lag, for planning updates and backfills."""
    return calendar.summarize_coverage(read_input(spark, data_dir, "raw_prices"))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that include at least one weekday: holidays, trading halts and missed loads."""
    return calendar.find_weekday_gaps(read_input(spark, data_dir, "raw_prices"))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trading calendar table from all tickers, to distinguish holidays from missed loads."""
    store = create_scratch_store(spark, data_dir)
    market.build_trading_calendar(store, read_input(spark, data_dir, "raw_prices"))
    return store.trading_calendar.read()


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of bars split-adjusted to each ticker's latest share basis."""
    store = create_scratch_store(spark, data_dir)
    market.build_adjusted_prices(store, read_input(spark, data_dir, "raw_prices"))
    return store.adjusted_prices.read()


def backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: datetime.date = datetime.date(2020, 7, 1),
    end_date: datetime.date = datetime.date(2025, 6, 30),
) -> DataFrame:
    """Backfill an empty store from the vendor bars and return the clean prices joined with their features."""
    store = create_scratch_store(spark, data_dir)
    workflows.backfill(
        store, read_input(spark, data_dir, "vendor_bars"), start_date, end_date
    )
    joined_df = store.clean_prices.read().join(
        store.features.read(), list(BAR_KEY), "left"
    )
    return joined_df.select(
        *BAR_KEY,
        "close",
        "volume",
        F.isnull("feature_version").alias("is_filled"),
        *MODEL_FEATURES,
    )


def incremental_update(
    spark: SparkSession, data_dir: str, num_batches: int = NUM_BATCHES
) -> DataFrame:
    """Run the daily update on batches of vendor bars and return the inserted or updated clean rows."""
    store = create_scratch_store(spark, data_dir, "raw_prices")
    transform(store)
    initial_df = store.clean_prices.read()
    initial_version = store.clean_prices.version()
    for batch_df in split_into_ordered_batches(
        read_input(spark, data_dir, "vendor_bars"), F.col("ingest_id"), num_batches
    ):
        workflows.daily_update(store, batch_df)
    return keyed.get_changed_rows(
        initial_df, store.clean_prices.written_since(initial_version), BAR_KEY
    )
