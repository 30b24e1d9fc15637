"""Daily calendars, forward fill and gap detection.

A series has one row per key and date. Each window partition therefore holds at most one row per
calendar day, so its size is bounded regardless of the size of the table.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketspark.functions.text import WHITE_SPACE, normalize_ticker
from marketspark.operators.keyed import MAX_BROADCAST_KEYS
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS

LOOKBACK_YEARS = 5


def date_window(keys: Sequence[str] = ("ticker",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Windows built on it share one shuffle and sort."""
    return Window.partitionBy(*keys).orderBy("date")


def within_lookback(
    as_of: Column | datetime.date, years: int = LOOKBACK_YEARS
) -> Column:
    """Check whether ``date`` falls in the ``years`` calendar years up to ``as_of``, both bounds inclusive."""
    return F.col("date").between(F.add_months(F.lit(as_of), -12 * years), as_of)


def ticker_history(
    bars: DataFrame,
    ticker: str | None,
    as_of: datetime.date,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Return recent bars for ``ticker``, ignoring its case and padding. Both filters are pushed down to the scan."""
    if not (ticker or "").strip(WHITE_SPACE):
        raise ValueError("A ticker is required")
    return bars.filter(
        (F.col("ticker") == normalize_ticker(F.lit(ticker)))
        & within_lookback(as_of, years)
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 DAY")))


def get_date_bounds(series: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Return ``min_date``, ``max_date`` and ``n_bars`` for each key."""
    return series.groupBy(*keys).agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count("*").alias("n_bars"),
    )


def summarize_coverage(bars: DataFrame) -> DataFrame:
    """Return each ticker's date bounds, the number of days missing between them, and its lag behind the latest bar."""
    bounds = get_date_bounds(bars)
    latest_date = bars.agg(F.max("date")).scalar()
    calendar_days = (F.datediff("max_date", "min_date") + 1).cast("bigint")
    return bounds.withColumns(
        {
            "calendar_days": calendar_days,
            "missing_days": calendar_days - F.col("n_bars"),
            "days_behind": F.datediff(latest_date, "max_date").cast("bigint"),
        }
    )


def forward_fill(
    series: DataFrame,
    keys: Sequence[str] = ("ticker",),
    max_gap_days: int | None = None,
) -> DataFrame:
    """Forward-fill each key to one row per calendar day between its first and last dates.

    ``source_date`` is the date of the copied row. A gap longer than ``max_gap_days`` is left entirely unfilled.
    Each row is exploded into the days up to the next row, so only the sparse input is shuffled, once, and
    no calendar join is needed.
    """
    gap_days = F.coalesce(
        F.datediff(F.lead("date").over(date_window(keys)), "date") - 1, F.lit(0)
    )
    if max_gap_days is not None:
        gap_days = F.when(gap_days <= max_gap_days, gap_days).otherwise(0)
    return (
        series.withColumns({"source_date": F.col("date"), "_gap_days": gap_days})
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_gap_days", F.lit(1))))
        .withColumn("date", F.date_add("date", "_offset"))
        .drop("_gap_days", "_offset")
    )


def is_filled() -> Column:
    """Check whether a ``forward_fill`` row was copied from an earlier day."""
    return F.col("source_date") != F.col("date")


def expand_to_calendar(bars: DataFrame) -> DataFrame:
    """Expand each ticker to a daily calendar with nulls on missing days. ``grp`` is the running count of bars."""
    numbered = bars.withColumn("grp", F.row_number().over(date_window()).cast("bigint"))
    observed_values = {
        name: F.when(~is_filled(), F.col(name)) for name in BAR_VALUE_COLUMNS
    }
    return (
        forward_fill(numbered).withColumns(observed_values).select(*BAR_COLUMNS, "grp")
    )


def fill_groups(calendar_bars: DataFrame) -> DataFrame:
    """Forward-fill the output of ``expand_to_calendar`` with the values from each group's first day."""
    group_window = date_window(("ticker", "grp"))
    return calendar_bars.select(
        *BAR_KEY,
        *(F.first(name).over(group_window).alias(name) for name in BAR_VALUE_COLUMNS),
    )


def filter_outside_date_bounds(ticker_dates: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the rows of ``ticker_dates`` that fall outside their ticker's ``bounds``, or whose ticker has none."""
    in_bounds = F.col("date").between(F.col("min_date"), F.col("max_date"))
    return (
        ticker_dates.join(bounds, "ticker", "left")
        .filter(~in_bounds.eqNullSafe(True))
        .select(*ticker_dates.columns)
    )


def find_weekday_gaps(bars: DataFrame) -> DataFrame:
    """Return each gap that includes a weekday, with the closes before and after it."""

    def count_weekdays_before(day: Column) -> Column:
        days_since_monday = F.unix_date(day) + 3
        return F.floor(days_since_monday / 7) * 5 + F.least(F.weekday(day), F.lit(5))

    gaps = bars.select(
        "ticker",
        F.date_add("date", 1).alias("gap_start"),
        F.lead("date").over(date_window()).alias("resumed"),
        F.col("close").alias("close_before"),
        F.lead("close").over(date_window()).alias("close_after"),
    )
    missing_weekdays = count_weekdays_before(F.col("resumed")) - count_weekdays_before(
        F.col("gap_start")
    )
    return gaps.select(
        "ticker",
        "gap_start",
        F.date_sub("resumed", 1).alias("gap_end"),
        F.datediff("resumed", "gap_start").alias("missing_days"),
        missing_weekdays.cast("int").alias("missing_weekdays"),
        "close_before",
        "close_after",
    ).filter("missing_weekdays > 0")


def market_days(bars: DataFrame) -> DataFrame:
    """Build a daily calendar spanning ``bars``, with ``day_kind`` and counts of listed, present and missing tickers.

    A ticker is listed from its first bar to its last. A weekday is ``trading`` if at least half the listed tickers
    have a bar, ``unknown`` if none is listed, and otherwise a ``holiday``. The listed count is a running sum of starts
    and ends, so no ticker is exploded into days, and the unpartitioned window holds only one row per date.
    """
    listing_expr = "stack(2, min_date, 1, 0, max_date, 0, 1) AS (date, starts, ends)"
    events = bars.selectExpr("date", "1 AS bars").unionByName(
        get_date_bounds(bars).selectExpr(listing_expr), True
    )
    daily = (
        events.groupBy("date")
        .agg(*(F.sum(name).alias(name) for name in ("bars", "starts", "ends")))
        .fillna(0)
    )
    still_listed = F.sum(F.col("starts") - F.col("ends")).over(date_window(()))
    calendar = forward_fill(
        daily.withColumn("still_listed", still_listed), keys=()
    ).select(
        "date",
        (F.col("still_listed") + F.when(is_filled(), 0).otherwise(F.col("ends"))).alias(
            "n_listed"
        ),
        F.when(is_filled(), 0).otherwise(F.col("bars")).alias("n_bars"),
    )
    day_kind = F.expr(
        "CASE WHEN weekday(date) >= 5 THEN 'weekend' WHEN n_listed = 0 THEN 'unknown' "
        "WHEN 2 * n_bars >= n_listed THEN 'trading' ELSE 'holiday' END"
    )
    n_missing = "IF(day_kind = 'trading', n_listed - n_bars, 0) AS n_missing"
    return calendar.withColumn("day_kind", day_kind).selectExpr(
        "date", "day_kind", "n_listed", "n_bars", n_missing
    )


def find_missing_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the trading days from ``market_days`` on which a listed ticker has no bar (halts and missed loads)."""
    gaps = forward_fill(bars.select(*BAR_KEY)).filter(
        is_filled() & (F.weekday("date") < 5)
    )
    return gaps.join(
        calendar.filter(F.col("day_kind") == "trading"), "date", "left_semi"
    ).select(*BAR_KEY)


def get_surrounding_bars(
    bars: DataFrame, dates: DataFrame, margin: int, broadcast: bool = False
) -> DataFrame:
    """Return the bars within each ticker's date range in ``dates``, plus ``margin`` bars on each side.

    Spark also applies the rank limit before the shuffle. With few enough tickers to ``broadcast``, the rest of each
    ticker's history is therefore never shuffled.
    """
    bounds = get_date_bounds(dates).drop("n_bars")
    offset_from_bounds = F.expr(
        "datediff(date, greatest(min_date, least(date, max_date)))"
    )
    distance_window = Window.partitionBy("ticker", "_side").orderBy("_distance")
    return (
        bars.join(F.broadcast(bounds) if broadcast else bounds, "ticker")
        .withColumns(
            {
                "_side": F.signum(offset_from_bounds).cast("int"),
                "_distance": F.abs(offset_from_bounds),
            }
        )
        .withColumn("_rank", F.rank().over(distance_window))
        .filter(F.col("_rank") <= margin)
        .select(*bars.columns)
    )


def prune_to_surrounding_bars(
    bars: DataFrame,
    dates: DataFrame,
    margin: int,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Select the same bars as ``get_surrounding_bars`` for non-null ``dates``, for inputs that are cheap to rescan.

    With at most ``max_broadcast_keys`` tickers, the date bounds are computed from the key columns alone and
    broadcast, so the bars are filtered without a shuffle.
    """
    dates = dates.select(*BAR_KEY).dropna()
    if dates.select("ticker").distinct().count() > max_broadcast_keys:
        return get_surrounding_bars(bars, dates, margin)
    out_of_bounds = filter_outside_date_bounds(
        bars.select(*BAR_KEY), F.broadcast(get_date_bounds(dates))
    )
    bounds = get_date_bounds(
        get_surrounding_bars(out_of_bounds, dates, margin, broadcast=True).unionByName(
            dates
        )
    )
    in_bounds = F.coalesce(
        F.col("date").between(F.col("min_date"), F.col("max_date")), F.lit(True)
    )
    return (
        bars.join(F.broadcast(bounds), "ticker").filter(in_bounds).select(*bars.columns)
    )
