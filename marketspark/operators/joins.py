"""Lookup and time-based joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketspark.functions.times import MICROS_PER_SECOND, epoch_micros
from marketspark.operators.ranking import with_range_partition_id

# Multiplying event times by a side's sign makes the closest event on that side the minimum.
_DIRECTIONS = {"_before": -1, "_after": 1}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table of any size with one row per key.

    Adaptive query execution broadcasts the lookup table if it is small enough, and otherwise splits skewed
    partitions across tasks. It cannot split a join that reuses the partitioning of an aggregate, which is
    how most lookup tables are built, so the rebalance hint forces a separate shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def asof_join_backward(
    df: DataFrame, series: DataFrame, as_of: Column, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Left-join the last ``series`` row whose ``date`` is strictly before ``as_of``."""
    return _asof_join_by_day(
        df, series, as_of, keys, [F.asc("_day"), F.asc("_in_series")]
    )


def asof_join_forward(
    df: DataFrame, series: DataFrame, as_of: Column, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Left-join the first ``series`` row whose ``date`` is on or after ``as_of``."""
    return _asof_join_by_day(
        df, series, as_of, keys, [F.desc("_day"), F.desc("_in_series")]
    )


def _asof_join_by_day(
    df: DataFrame,
    series: DataFrame,
    as_of: Column,
    keys: Sequence[str],
    order_by: list[Column],
) -> DataFrame:
    """Union the distinct lookup dates with the series, match each once, and join the matches back to ``df``.

    The window thus holds at most two rows per key and calendar day, however skewed ``df`` is. The lookup dates
    are repartitioned by key first, so a series already partitioned by a window on the key is not shuffled again.
    """
    df = df.withColumn("_day", as_of)
    lookup_dates = (
        df.select(*keys, "_day")
        .distinct()
        .repartition(*keys)
        .withColumn("_in_series", F.lit(False))
    )
    candidates = series.select(
        *keys,
        F.col("date").alias("_day"),
        F.lit(True).alias("_in_series"),
        _non_key_struct(series, keys).alias("_match"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        candidates.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_match", F.last("_match", ignorenulls=True).over(running_window))
        .filter(~F.col("_in_series"))
    )
    return (
        lookup_join(df, matches, [*keys, "_day"])
        .select(*df.columns, "_match.*")
        .drop("_day")
    )


def join_latest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Left-join the latest event at or before each row's time, with no limit on its age.

    Ties go to the highest event id, and null keys never match.
    """
    timeline = _build_timeline(
        df,
        events,
        keys,
        row_time_col,
        event_time_col,
        tie_break=F.bitwise_not(event_id_col),
    )
    return _with_closest_events(timeline, keys, ["_before"]).select(
        *keys, "_row.*", "_before.event.payload.*"
    )


def join_nearest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    event_id_col: str,
    within_seconds: int,
) -> DataFrame:
    """Left-join the event nearest in time to each row, at most ``within_seconds`` away.

    Ties go to the lowest event id, and null keys never match.
    """

    def get_candidate(side: str) -> Column:
        distance = F.col(f"{side}.position") - F.col("_time") * _DIRECTIONS[side]
        within_tolerance = distance <= within_seconds * MICROS_PER_SECOND
        return F.when(
            within_tolerance,
            F.struct(distance.alias("distance"), F.col(f"{side}.event")),
        )

    timeline = _build_timeline(
        df, events, keys, row_time_col, event_time_col, tie_break=F.col(event_id_col)
    )
    matched = _with_closest_events(timeline, keys, list(_DIRECTIONS)).withColumn(
        "_nearest", F.least(*map(get_candidate, _DIRECTIONS))
    )
    return matched.select(*keys, "_row.*", "_nearest.event.payload.*")


def _build_timeline(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    tie_break: Column,
) -> DataFrame:
    """Union both sides of the join, with ``_time`` in microseconds and either ``_row`` or ``_event`` set."""
    event = F.struct(
        tie_break.alias("tie_break"), _non_key_struct(events, keys).alias("payload")
    )
    left = df.select(
        *keys,
        epoch_micros(F.col(row_time_col)).alias("_time"),
        _non_key_struct(df, keys).alias("_row"),
    )
    right = events.select(
        *keys, epoch_micros(F.col(event_time_col)).alias("_time"), event.alias("_event")
    )
    return left.unionByName(right.dropna(subset=list(keys)), allowMissingColumns=True)


def _with_closest_events(
    timeline: DataFrame, keys: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Return each non-event row with its key's closest event on each of ``sides``, without a many-to-many join.

    The timeline is range-partitioned evenly, which splits a hot key even if all its rows share one timestamp.
    Each range is searched independently, and events in other ranges come from one summary row per key and range.
    """
    partitioned = with_range_partition_id(
        timeline, *keys, "_time", F.isnull("_event"), F.xxhash64("_row", "_event")
    )
    range_keys = [*keys, "_range"]

    def closest_event(side: str) -> Column:
        position = (F.col("_time") * _DIRECTIONS[side]).alias("position")
        return F.min(
            F.when(
                F.isnotnull("_event"),
                F.struct(position, F.col("_event").alias("event")),
            )
        )

    def side_window(
        side: str, partition_by: Sequence[str], order_by: str
    ) -> WindowSpec:
        return Window.partitionBy(*partition_by).orderBy(
            F.desc(order_by) if _DIRECTIONS[side] > 0 else F.asc(order_by)
        )

    def closest_in_other_ranges(side: str) -> Column:
        return F.min(side).over(
            side_window(side, keys, "_range").rowsBetween(Window.unboundedPreceding, -1)
        )

    summaries = partitioned.groupBy(*range_keys).agg(
        *(closest_event(side).alias(side) for side in sides)
    )
    return (
        partitioned.join(
            summaries.withColumns(
                {side: closest_in_other_ranges(side) for side in sides}
            ),
            range_keys,
            "left",
        )
        .withColumns(
            {
                side: F.least(
                    side,
                    closest_event(side).over(side_window(side, range_keys, "_time")),
                )
                for side in sides
            }
        )
        .filter(F.isnotnull("_row"))
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))
