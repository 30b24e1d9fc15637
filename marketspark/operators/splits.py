"""Detect unadjusted stock splits and back-adjust prices to each ticker's latest share basis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.calendar import date_window
from marketspark.schemas import BAR_KEY, PRICE_COLUMNS

SPLIT, REVERSE_SPLIT = "split", "reverse_split"

# Number of bars on each side of a price jump whose median close is used to confirm that the jump persists.
_SPLIT_WINDOW_BARS = 5


def with_splits(bars: DataFrame) -> DataFrame:
    """Add ``close_before`` and, on the first bar after each split, the split's ``kind`` and integer ``factor``.

    The open must differ from the previous close by at least 0.001, to exclude single ticks in penny stocks, and
    their ratio must be within 10% of the factor. The median closes of the five bars on each side must show the same
    jump within 25%, to exclude transient spikes. All comparisons are exact and bounds are inclusive.
    """

    def median_close(start_offset: int) -> Column:
        closes = F.array(
            *(
                F.lead("close", start_offset + i).over(date_window())
                for i in range(_SPLIT_WINDOW_BARS)
            )
        )
        return F.when(
            closes[0].isNotNull() & closes[_SPLIT_WINDOW_BARS - 1].isNotNull(),
            F.sort_array(closes)[_SPLIT_WINDOW_BARS // 2],
        )

    def ratio_matches_factor(larger: str, smaller: str, inverse_tolerance: int) -> str:
        expected = f"CAST(factor AS DECIMAL(13)) * {smaller}"
        return f"abs({larger} - {expected}) * {inverse_tolerance} <= {expected}"

    larger = "greatest(open, close_before)"
    smaller = "least(open, close_before)"
    medians = (
        "IF(open > close_before, _after, _before)",
        "IF(open > close_before, _before, _after)",
    )
    is_split = F.expr(
        f"abs(open - close_before) >= 0.001 AND factor >= 2 "
        f"AND {ratio_matches_factor(larger, smaller, 10)} AND {ratio_matches_factor(*medians, 4)}"
    )
    window_cols = {
        "close_before": F.lag("close").over(date_window()),
        "_before": median_close(-_SPLIT_WINDOW_BARS),
        "_after": median_close(0),
    }
    kind = F.when(F.col("open") > F.col("close_before"), REVERSE_SPLIT).otherwise(SPLIT)
    return (
        bars.withColumns(window_cols)
        .withColumn("factor", F.expr(f"(2 * {larger} + {smaller}) DIV (2 * {smaller})"))
        .withColumns(
            {
                "kind": F.when(is_split, kind),
                "factor": F.when(is_split, F.col("factor")),
            }
        )
        .drop("_before", "_after")
    )


def find_splits(bars: DataFrame) -> DataFrame:
    """Return one row per detected split. A price drop is a ``split`` and a price rise is a ``reverse_split``."""
    return (
        with_splits(bars)
        .dropna(subset="kind")
        .select(*BAR_KEY, "kind", "factor", "close_before", "close")
    )


def adjust_for_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust bars for splits: multiply prices by ``adjustment`` and divide volume by it, without rounding.

    The bar on a split date already reflects that split. Splits are aggregated to one row per ticker before the join.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))

    def cumulative_factor(kind: str) -> Column:
        return F.product(
            F.when(F.col("kind") == kind, F.col("factor")).otherwise(1)
        ).over(newest_first)

    factors = splits.select(
        *BAR_KEY,
        (cumulative_factor(REVERSE_SPLIT) / cumulative_factor(SPLIT)).alias("before"),
    )
    per_ticker = factors.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "before"))).alias("steps")
    )
    next_split = F.get(
        F.filter("steps", lambda split: split["date"] > F.col("date")), 0
    )
    adjusted = bars.join(per_ticker, "ticker", "left").withColumn(
        "adjustment", F.nvl(next_split["before"], F.lit(1.0))
    )
    price_exprs = (f"{name} * adjustment AS {name}" for name in PRICE_COLUMNS)
    return adjusted.selectExpr(
        *BAR_KEY, "adjustment", *price_exprs, "volume / adjustment AS volume"
    )
