"""The moving-average crossover signal, and per-ticker and portfolio backtests.

A position taken on a bar earns the next bar's return, which avoids look-ahead bias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.calendar import date_window
from marketspark.operators.features import simple_return
from marketspark.schemas import BAR_KEY

FAST_BARS, SLOW_BARS = 5, 20

_TICKS_PER_UNIT = 10_000


def crossover(
    bars: DataFrame, fast: int = FAST_BARS, slow: int = SLOW_BARS
) -> DataFrame:
    """Compute each bar's moving averages, its ``position`` (long or flat), and a ``crossing`` where that changes.

    Rolling sums are differences of one cumulative sum of closes in integer ticks. This makes the comparison
    exact and its cost independent of the window lengths.
    """
    if not 0 < fast < slow:
        raise ValueError(f"Expected 0 < fast < slow, got {fast} and {slow}")
    expanding_window = date_window().rowsBetween(Window.unboundedPreceding, 0)

    def trailing_sum(length: int) -> Column:
        return F.when(
            F.col("bar_no") >= length,
            F.col("total") - F.lag("total", length, 0).over(date_window()),
        )

    totals = bars.select(
        *BAR_KEY,
        "close",
        F.row_number().over(date_window()).alias("bar_no"),
        F.sum((F.col("close") * _TICKS_PER_UNIT).cast("bigint"))
        .over(expanding_window)
        .alias("total"),
    )
    signals = totals.withColumns(
        {"fast_sum": trailing_sum(fast), "slow_sum": trailing_sum(slow)}
    ).selectExpr(
        *BAR_KEY,
        "close",
        f"fast_sum / {fast * _TICKS_PER_UNIT} AS fast_mean",
        f"slow_sum / {slow * _TICKS_PER_UNIT} AS slow_mean",
        f"CASE fast_sum * {slow} > slow_sum * {fast} WHEN true THEN 'long' WHEN false THEN 'flat' END AS position",
    )
    position_changed = F.col("position") != F.lag("position").over(date_window())
    return signals.withColumn(
        "crossing",
        F.when(position_changed, F.expr("IF(position = 'long', 'up', 'down')")),
    )


def yearly_hit_rates(signals: DataFrame) -> DataFrame:
    """Compute the fraction of long positions followed by a higher close, per ticker and year."""
    return (
        _with_next_close(signals)
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(*_hit_counts())
    )


def summarize_performance(signals: DataFrame) -> DataFrame:
    """Compute each ticker's strategy hit rate, final equity and max drawdown, and its buy-and-hold max drawdown.

    Equity starts at 1 and compounds without transaction costs. It is accumulated in log space to avoid overflow.
    """
    expanding_window = date_window().rowsBetween(Window.unboundedPreceding, 0)
    log_return = F.expr("IF(is_held, ln(double(next_close) / double(close)), 0)")
    return (
        _with_next_close(signals)
        .withColumns(
            {
                "log_equity": F.sum(log_return).over(expanding_window),
                "peak_close": F.max("close").over(expanding_window),
            }
        )
        .withColumn("log_peak", F.max("log_equity").over(expanding_window))
        .groupBy("ticker")
        .agg(
            *_hit_counts(),
            F.expr("exp(max_by(log_equity, date)) AS final_equity"),
            F.expr("expm1(min(log_equity - greatest(log_peak, 0))) AS max_drawdown"),
            F.expr("min(double(close) / double(peak_close)) - 1 AS hold_max_drawdown"),
        )
    )


def compute_portfolio_returns(signals: DataFrame) -> DataFrame:
    """Compute the portfolio's daily return, equity and drawdown, alongside a benchmark that holds all tickers.

    Each ticker with a return that day gets an equal weight, which stays in cash unless its previous bar was long.
    The unpartitioned window only processes daily aggregates, so its size is bounded by the number of trading days.
    """
    is_held = F.lag("position").over(date_window()) == "long"
    returns = signals.select(
        "date", simple_return(1).alias("value"), is_held.alias("is_held")
    ).dropna(subset="value")
    daily_returns = returns.groupBy("date").agg(
        F.count("*").alias("n_returns"),
        F.count_if("is_held").alias("n_held"),
        F.expr("avg(IF(is_held, value, 0)) AS portfolio_return"),
        F.avg("value").alias("benchmark_return"),
    )
    expanding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    log_equity = F.col("log_equity")
    return daily_returns.withColumn(
        "log_equity", F.sum(F.log1p("portfolio_return")).over(expanding_window)
    ).select(
        *daily_returns.columns,
        F.exp(log_equity).alias("equity"),
        F.exp(F.sum(F.log1p("benchmark_return")).over(expanding_window)).alias(
            "benchmark_equity"
        ),
        F.expm1(
            log_equity - F.greatest(F.max(log_equity).over(expanding_window), F.lit(0))
        ).alias("drawdown"),
    )


def _with_next_close(signals: DataFrame) -> DataFrame:
    next_close_df = signals.withColumn(
        "next_close", F.lead("close").over(date_window())
    )
    return next_close_df.withColumn(
        "is_held", F.expr("position <=> 'long' AND next_close IS NOT NULL")
    )


def _hit_counts() -> list[Column]:
    n_long = F.count_if("is_held")
    n_hits = F.expr("count_if(is_held AND next_close > close)")
    return [
        n_long.alias("n_long"),
        n_hits.alias("n_hits"),
        F.try_divide(n_hits, n_long).alias("hit_rate"),
    ]
