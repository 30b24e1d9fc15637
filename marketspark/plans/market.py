"""Jobs that derive split-adjusted prices and the trading calendar without modifying the raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketspark.operators.calendar import market_days, find_missing_trading_days
from marketspark.operators.splits import adjust_for_splits, find_splits
from marketspark.sources.store import Store


def build_adjusted_prices(store: Store, raw: DataFrame) -> None:
    """Store the splits detected in ``raw`` and the split-adjusted bars. Each run recomputes from the raw bars."""
    store.applied_splits.replace(find_splits(raw))
    store.adjusted_prices.replace(adjust_for_splits(raw, store.applied_splits.read()))


def build_trading_calendar(store: Store, raw: DataFrame) -> None:
    """Store the trading calendar and the trading days on which a listed ticker has no bar."""
    store.trading_calendar.replace(market_days(raw))
    store.missing_bars.replace(
        find_missing_trading_days(raw, store.trading_calendar.read())
    )
