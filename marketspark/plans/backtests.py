"""Backtest jobs. Results are append-only, so a completed run is immutable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.models import markov
from marketspark.operators.backtest import (
    crossover,
    summarize_performance,
    compute_portfolio_returns,
)
from marketspark.sources.store import Store


def run_backtest(
    store: Store, bars: DataFrame, run_id: str, fast: int, slow: int
) -> bool:
    """Backtest a crossover strategy on every ticker. Return False without running if ``run_id`` already exists.

    Results are written atomically, so an interrupted run leaves no partial output and is safe to retry.
    """
    if not store.backtests.read().filter(F.col("run_id") == run_id).isEmpty():
        return False
    run_params = {"run_id": F.lit(run_id), "fast": F.lit(fast), "slow": F.lit(slow)}
    store.backtests.append(
        summarize_performance(crossover(bars, fast, slow)).withColumns(run_params)
    )
    return True


def run_portfolio_backtest(store: Store, bars: DataFrame, run_id: str) -> bool:
    """Backtest the Markov model as one portfolio. Return False without running if ``run_id`` already exists."""
    if not store.portfolio_backtests.read().filter(F.col("run_id") == run_id).isEmpty():
        return False
    store.portfolio_backtests.append(
        compute_portfolio_returns(markov.with_position(bars)).withColumn(
            "run_id", F.lit(run_id)
        )
    )
    return True
