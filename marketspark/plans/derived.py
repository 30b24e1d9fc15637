"""Incremental refresh of tables derived from the raw prices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.calendar import get_date_bounds
from marketspark.operators.incremental import update_recent_bars
from marketspark.session import cached
from marketspark.sources.keyed_table import KeyedTable
from marketspark.sources.pruning import (
    build_in_filter,
    build_lower_bound_filter,
    filter_by_values,
)
from marketspark.sources.store import Store

# Covers the feature lookback window for a change up to two months of trading days old.
RECENT_BARS = 64
# Batches with at most this many changed bars skip the extra scan that measures filter selectivity.
SMALL_BATCH_THRESHOLD = 1000
# Almost all trading halts are shorter than this, so older bars are read only if this window has too few.
LONG_GAP_DAYS = 3 * 366


def catch_up(
    store: Store,
    derived_table: KeyedTable,
    compute_updates: Callable[[DataFrame, DataFrame], DataFrame],
    rebuild: Callable,
    margin: int,
) -> None:
    """Update ``derived_table`` with all raw price changes since its last refresh, whichever job wrote them.

    ``compute_updates`` takes the bars from ``surroundings`` and the changed bars, and returns the rows to upsert.
    ``rebuild`` is called instead if the table has never been built or the raw table has since been replaced. The
    source version is recorded last, so an interrupted run is simply reprocessed.
    """
    raw_table = store.raw_prices
    processed_version = derived_table.source_version()
    current_version = raw_table.version()
    if processed_version == current_version:
        return
    if processed_version == 0 or processed_version < raw_table.replaced_version():
        rebuild()
    else:
        changed = raw_table.written_since(processed_version)
        with surroundings(store, changed, margin) as bars:
            derived_table.upsert(compute_updates(bars, changed))
    derived_table.record_source_version(current_version)


@contextmanager
def surroundings(store: Store, changed: DataFrame, margin: int) -> Iterator[DataFrame]:
    """Yield a superset of each changed ticker's bars, starting ``margin`` bars before its earliest change.

    Filters are pushed down to the scan. A lookback of a few weeks covers most tickers. Older bars, of any age, are
    read only for tickers with too few in that window, such as new, halted or thinly traded ones. If the filter
    matches more than a quarter of the table, a full scan is cheaper than caching that subset and running the lookups.
    """
    raw = store.raw_prices.read()
    days_back = 2 * margin + 14
    in_window = build_lower_bound_filter(
        changed.withColumn("date", F.date_sub("date", days_back)), "date", "ticker"
    )
    if (
        changed.count() > SMALL_BATCH_THRESHOLD
        and 4 * raw.filter(in_window).count() > raw.count()
    ):
        yield raw
        return
    with (
        cached(raw.filter(in_window)) as window_bars,
        cached(
            _find_short_history_tickers(get_date_bounds(changed), window_bars, margin)
        ) as short_history_tickers,
        _read_lookback_bars(
            store, short_history_tickers, margin, days_back
        ) as lookback_bars,
    ):
        yield window_bars.unionByName(lookback_bars.filter(~in_window))


def recent_bars(store: Store) -> DataFrame:
    """Return each raw ticker's ``first_date`` and its latest ``RECENT_BARS`` ``bars``, newest first.

    The first call scans the full raw table, and later calls read only newly written bars. A daily batch
    touches most tickers, so rows are merged on write.
    """
    raw_table = store.raw_prices
    recent_table = store.recent_bars
    processed_version = recent_table.source_version()
    current_version = raw_table.version()
    if processed_version != current_version:
        if processed_version < raw_table.replaced_version():
            recent_table.replace(
                update_recent_bars(
                    recent_table.read().limit(0), raw_table.read(), RECENT_BARS
                )
            )
        else:
            recent_table.upsert_bulk(
                update_recent_bars(
                    recent_table.read(),
                    raw_table.written_since(processed_version),
                    RECENT_BARS,
                )
            )
        recent_table.record_source_version(current_version)
    return recent_table.read()


def get_known_tickers(store: Store) -> DataFrame:
    """Return the tickers in the raw table, each with the ``ingest_id`` of the download that added it, if any.

    Tickers are maintained in a separate table, so each call reads only the bars written since the previous one.
    """
    processed_version = store.tickers.source_version()
    current_version = store.raw_prices.version()
    if processed_version != current_version:
        first_ingest_id = F.expr(
            "IF(count(ingest_id) = count(*), min(ingest_id), NULL) AS ingest_id"
        )
        changed_tickers = (
            store.raw_prices.written_since(processed_version, with_origin=True)
            .groupBy("ticker")
            .agg(first_ingest_id)
        )
        write = (
            store.tickers.replace
            if processed_version < store.raw_prices.replaced_version()
            else store.tickers.insert_new
        )
        write(changed_tickers)
        store.tickers.record_source_version(current_version)
    return store.tickers.read(with_origin=True)


def _find_short_history_tickers(
    date_bounds: DataFrame, bars: DataFrame, margin: int
) -> DataFrame:
    """Return the tickers in ``date_bounds`` with fewer than ``margin`` rows in ``bars`` before their ``min_date``."""
    grouped = date_bounds.join(bars, "ticker", "left").groupBy("ticker", "min_date")
    short_history_tickers = grouped.agg(
        F.count_if(F.col("date") < F.col("min_date")).alias("n")
    ).filter(F.col("n") < margin)
    return short_history_tickers.repartition(
        bars.sparkSession.sparkContext.defaultParallelism
    )


@contextmanager
def _read_lookback_bars(
    store: Store, short: DataFrame, margin: int, days_back: int
) -> Iterator[DataFrame]:
    """Yield at least the lookback bars that fall outside the ``days_back`` window for each ticker in ``short``.

    A ticker's lookback is the ``margin`` bars before its ``min_date``. A small set of tickers is pushed down as a
    filter on the raw table, trying the last ``LONG_GAP_DAYS`` before falling back to the full history.
    """
    raw = store.raw_prices.read()
    ticker_filter = build_in_filter(short, "ticker")
    if ticker_filter is None:
        lookback_bars = _read_lookback_from_recent_bars(store, short, margin, days_back)
    elif short.isEmpty():
        yield raw.limit(0)
        return
    else:
        lower_bounds = short.select(
            "ticker", F.date_sub("min_date", LONG_GAP_DAYS).alias("date")
        )
        with cached(
            raw.filter(build_lower_bound_filter(lower_bounds, "date", "ticker"))
        ) as extended_window_bars:
            if _find_short_history_tickers(
                short, extended_window_bars, margin
            ).isEmpty():
                yield extended_window_bars
                return
        lookback_bars = raw.filter(ticker_filter)
    with cached(lookback_bars) as cached_bars:
        yield cached_bars


def _read_lookback_from_recent_bars(
    store: Store, short: DataFrame, margin: int, days_back: int
) -> DataFrame:
    """Read lookback bars for many tickers from ``recent_bars``, using the raw table for changes too old to be covered."""
    recent_history = short.join(recent_bars(store), "ticker").filter(
        F.col("first_date") < F.date_sub("min_date", days_back)
    )
    n_prior_bars = F.size(F.filter("bars.date", lambda date: date < F.col("min_date")))
    covers_lookback = (n_prior_bars >= margin) | F.array_contains(
        "bars.date", F.col("first_date")
    )
    covered_bars = recent_history.filter(covers_lookback).select(
        "ticker", F.inline("bars")
    )
    return covered_bars.unionByName(
        filter_by_values(
            store.raw_prices.read(), recent_history.filter(~covers_lookback), "ticker"
        )
    )
