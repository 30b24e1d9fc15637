"""Streaming jobs for vendor downloads and bars. Bars are never dropped for arriving late.

Invalid vendor downloads are quarantined. Streams of typed bars expect validation to have happened upstream, and
fail before writing any part of a batch that contains an invalid bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.models import markov
from marketspark.operators.features import WARM_UP_BARS, with_features
from marketspark.operators.keyed import last_per_key
from marketspark.operators.quality import require_valid
from marketspark.plans.transform import refresh_clean_table
from marketspark.plans.workflows import daily_update
from marketspark.schemas import BAR_KEY
from marketspark.sources.pruning import filter_by_values
from marketspark.sources.store import Store
from marketspark.streaming.runner import StreamJob


def ingest_job(store: Store) -> StreamJob:
    """Build a job that loads vendor downloads and quarantines invalid ones. Each download must land atomically."""
    return StreamJob(
        "ingest",
        store,
        "vendor_bars",
        lambda downloads, _: daily_update(store, downloads),
    )


def transform_job(store: Store) -> StreamJob:
    """Build a job that stores bars arriving in any order and recomputes the affected days of the clean table."""

    def process_batch(batch: DataFrame, _: int) -> None:
        _insert_new_bars(store, batch)
        refresh_clean_table(store)

    return StreamJob("transform", store, "raw_prices", process_batch, require_valid)


def latest_features_job(store: Store) -> StreamJob:
    """Build a job that upserts each ticker's latest features into the serving table.

    Each ticker's row stores the 21 closes its features need, so the price history is not read. To avoid double
    counting, a bar is counted in the first batch that contains its key, and the row records the last applied batch ID.
    """
    window_size = WARM_UP_BARS + 1

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        closes = batch.select(*BAR_KEY, "close", F.lit(batch_id).alias("batch_id"))
        store.counted_bars.insert_new(closes.dropDuplicates(list(BAR_KEY)))
        new_bars = store.counted_bars.read().filter(F.col("batch_id") == batch_id)
        new_bars_by_ticker = new_bars.groupBy("ticker").agg(
            F.count("*").alias("n_arrived"),
            F.collect_list(F.struct("date", "close")).alias("arrived"),
        )
        state = store.latest_features.read(with_origin=True).select(
            "ticker", "n_bars", "recent_bars", "batch_id"
        )
        merged = (
            new_bars_by_ticker.join(state, "ticker", "left")
            .filter(F.col("batch_id").isNull() | (F.col("batch_id") < batch_id))
            .withColumn(
                "candidates", F.concat("arrived", F.coalesce("recent_bars", F.array()))
            )
            .select(
                "ticker",
                F.expr("coalesce(n_bars, 0) + n_arrived AS n_bars"),
                F.slice(F.sort_array("candidates", asc=False), 1, window_size).alias(
                    "recent_bars"
                ),
                F.lit(batch_id).alias("batch_id"),
            )
        )
        features = with_features(merged.select("*", F.inline("recent_bars")))
        store.latest_features.upsert(features.filter("date = recent_bars[0].date"))

    return StreamJob(
        "latest_features", store, "raw_prices", process_batch, require_valid
    )


def retraining_job(store: Store) -> StreamJob:
    """Build a job that refits and publishes the Markov model of each ticker in a batch, versioned by batch ID.

    A late-arriving bar changes the regimes of subsequent bars, so each ticker is refitted on its full history.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            not store.ticker_models.read()
            .filter(F.col("version") == batch_id)
            .isEmpty()
        ):
            return
        _insert_new_bars(store, batch)
        history = filter_by_values(
            store.raw_prices.read(), batch.select("ticker").distinct(), "ticker"
        )
        store.ticker_models.append(
            markov.fit(markov.transitions(history)).withColumn(
                "version", F.lit(batch_id)
            )
        )

    return StreamJob("retraining", store, "raw_prices", process_batch, require_valid)


def get_latest_ticker_models(store: Store) -> DataFrame:
    """Return the latest model version that ``retraining_job`` published for each ticker."""
    return last_per_key(
        store.ticker_models.read(), ["ticker", "from_regime", "to_regime"], ["version"]
    )


def _insert_new_bars(store: Store, batch: DataFrame) -> None:
    store.raw_prices.insert_new(batch.dropDuplicates(list(BAR_KEY)))
