"""Workflows that run multiple jobs in sequence against a single store."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.plans.features import refresh_features
from marketspark.plans.ingest import process_ingest_requests, load_downloads
from marketspark.plans.serve import recommend
from marketspark.plans.transform import TransformReceipt, refresh_clean_table, transform
from marketspark.sources.store import Store


def ingest_transform_recommend(
    store: Store,
    ingest_requests: DataFrame,
    vendor_bars: DataFrame,
    api_requests: DataFrame,
) -> TransformReceipt:
    """Ingest the requested tickers, rebuild the clean table, then serve the recommendation requests."""
    process_ingest_requests(store, ingest_requests, vendor_bars)
    transform_result = transform(store)
    recommend(store, api_requests)
    return transform_result


def backfill(
    store: Store,
    vendor_bars: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> None:
    """Load vendor bars for an inclusive date range and refresh the clean and feature tables.

    Missing tables are built in full; for existing tables, only the affected rows are written.
    Downloads are validated using only the bars in the range. Bars with a null date are excluded.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    load_downloads(
        store, vendor_bars.filter(F.col("date").between(start_date, end_date))
    )
    refresh_clean_table(store)
    refresh_features(store)


def daily_update(store: Store, vendor_bars: DataFrame) -> None:
    """Load a batch of downloads and refresh only the rows affected by new or late-arriving bars.

    Safe to retry after a failure between writes: derived tables are refreshed even if the bars are already stored.
    """
    load_downloads(store, vendor_bars)
    refresh_derived_tables(store)


def refresh_derived_tables(store: Store) -> None:
    """Refresh the clean and feature tables from the raw table, skipping any that do not exist."""
    if store.clean_prices.exists():
        refresh_clean_table(store)
    if store.features.exists():
        refresh_features(store)
