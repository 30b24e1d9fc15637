"""Incrementally recompute the clean rows and feature rows affected by new or late-arriving bars.

The ``affected_*`` operators take all ``bars``, including the new ones, and the unique keys of the ``new`` ones.
Marking an existing bar as new is harmless, so retries are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.calendar import (
    date_window,
    get_date_bounds,
    forward_fill,
    is_filled,
    prune_to_surrounding_bars,
)
from marketspark.operators.features import WARM_UP_BARS, with_features
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS


def affected_fill(bars: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows to upsert into the existing forward-filled table so that it matches a full recompute.

    These are the days that each new bar now covers, and the days after a ticker's previous last bar if
    a new one extends its calendar.
    """
    is_new = F.col("is_new")
    unbounded_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    was_last = F.col("date") == F.max(F.when(~is_new, F.col("date"))).over(
        unbounded_window
    )
    surrounding = _get_affected_bars(bars, new, margin=1).withColumn(
        "was_last", was_last
    )
    return (
        forward_fill(surrounding)
        .filter(is_new | (F.col("was_last") & is_filled()))
        .select(*BAR_COLUMNS)
    )


def affected_features(bars: DataFrame, new: DataFrame) -> DataFrame:
    """Compute features for each bar that is new (flagged by ``is_new``) or has a new bar in its trailing window."""
    surrounding = _get_affected_bars(
        bars.select(*BAR_KEY, "close"), new, margin=WARM_UP_BARS
    )
    is_affected = F.max("is_new").over(date_window().rowsBetween(-WARM_UP_BARS, 0))
    return (
        with_features(surrounding)
        .withColumn("_affected", is_affected)
        .filter("_affected")
        .drop("_affected")
    )


def update_recent_bars(
    recent_bars: DataFrame, batch: DataFrame, max_bars: int
) -> DataFrame:
    """Return the updated ``recent_bars`` row for each ticker in ``batch``, with its ``first_date`` and latest ``bars``.

    ``bars`` holds up to ``max_bars`` bars, newest first. An incoming bar replaces an existing one with the same date.
    """
    recency_rank = F.rank().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
    latest = batch.withColumn("age", recency_rank).filter(F.col("age") <= max_bars)
    additions = latest.groupBy("ticker").agg(
        F.collect_list(F.struct("date", *BAR_VALUE_COLUMNS)).alias("added")
    )
    unchanged = F.filter(
        F.coalesce("bars", F.array()),
        lambda bar: ~F.array_contains("added.date", bar["date"]),
    )
    return (
        additions.join(get_date_bounds(batch), "ticker")
        .join(recent_bars, "ticker", "left")
        .select(
            "ticker",
            F.least("first_date", "min_date").alias("first_date"),
            F.slice(
                F.sort_array(F.concat("added", unchanged), asc=False), 1, max_bars
            ).alias("bars"),
        )
    )


def _get_affected_bars(bars: DataFrame, new: DataFrame, margin: int) -> DataFrame:
    """Return the bars that ``prune_to_surrounding_bars`` selects for the new keys, with an ``is_new`` flag.

    The new keys are unioned with the bars as marker rows instead of joined, so that they share one shuffle by ticker
    with the downstream windows.
    """
    new_keys = new.select(*BAR_KEY).dropna()
    surrounding = prune_to_surrounding_bars(bars, new_keys, margin).withColumn(
        "_is_mark", F.lit(False)
    )
    combined = surrounding.unionByName(
        new_keys.withColumn("_is_mark", F.lit(True)), allowMissingColumns=True
    )
    day_window = date_window().rangeBetween(Window.currentRow, Window.currentRow)
    return (
        combined.withColumn("is_new", F.max("_is_mark").over(day_window))
        .filter("NOT _is_mark")
        .drop("_is_mark")
    )
