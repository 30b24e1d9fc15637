"""Queries for the moving-average crossover signal and the crossover and Markov model backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.backtest import (
    crossover,
    summarize_performance,
    yearly_hit_rates,
)
from marketspark.plans.backtests import run_backtest, run_portfolio_backtest
from marketspark.queries.common import create_scratch_store
from marketspark.sources.inputs import read_input

# (run ID, fast window, slow window). The third run has a duplicate ID and is therefore ignored.
RUNS = (("a", 5, 20), ("b", 10, 50), ("a", 20, 100), ("c", 50, 200))


def ma_crossover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the baseline signal, with crossovers flagged: long while the 5-bar mean close exceeds the 20-bar mean."""
    return crossover(read_input(spark, input_dir, "raw_prices")).drop("close")


def hit_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fraction of long signals followed by a gain, per ticker and year."""
    return yearly_hit_rates(crossover(read_input(spark, input_dir, "raw_prices")))


def drawdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each ticker's maximum drawdown under the crossover and buy-and-hold strategies."""
    results = summarize_performance(
        crossover(read_input(spark, input_dir, "raw_prices"))
    )
    return results.select("ticker", "final_equity", "max_drawdown", "hold_max_drawdown")


def backtest_results(
    spark: SparkSession, input_dir: str, runs: Sequence[tuple[str, int, int]] = RUNS
) -> DataFrame:
    """Submit ``runs`` in order and return the backtest results table."""
    store = create_scratch_store(spark, input_dir)
    raw_prices = read_input(spark, input_dir, "raw_prices")
    for run_id, fast_window, slow_window in runs:
        run_backtest(store, raw_prices, run_id, fast_window, slow_window)
    return store.backtests.read()


def regime_portfolio_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the Markov model against holding all tickers and return the stored daily return, equity and drawdown."""
    store = create_scratch_store(spark, input_dir)
    run_portfolio_backtest(store, read_input(spark, input_dir, "raw_prices"), "markov")
    return store.portfolio_backtests.read().drop("run_id")
