"""Tests for time-based joins and distributed ranking against brute-force implementations."""

import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketspark.operators.joins import (
    asof_join_forward,
    asof_join_backward,
    join_latest_event,
    join_nearest_event,
)
from marketspark.operators.ranking import exact_quantiles, split_into_ordered_batches
from tests.support import parse_timestamp, rows, session_settings, table

EPOCH = parse_timestamp("1970-01-01")
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Use few keys and a narrow time range on both sides of the epoch so that ties are common.
POINTS = st.lists(
    st.tuples(st.sampled_from(["a", "a", "b"]), st.integers(-45, 45)),
    min_size=25,
    max_size=50,
)


def make_timestamped_df(spark, points, prefix):
    records = [
        (key, i, EPOCH + datetime.timedelta(seconds=ts))
        for i, (key, ts) in enumerate(points)
    ]
    return table(
        spark, f"key STRING, {prefix}_id INT, {prefix}_time TIMESTAMP_NTZ", records
    )


@given(POINTS, POINTS)
def test_daily_asof_joins(spark, left_points, right_points):
    def make_dated_df(points, name):
        input_df = table(spark, "ticker STRING, offset INT", points)
        return input_df.select(
            "ticker",
            F.date_from_unix_date("offset").alias("date"),
            F.col("offset").alias(name),
        )

    left_df = make_dated_df(left_points, "asked").withColumnRenamed("date", "day")
    right_df = make_dated_df(set(right_points), "found")
    days = {
        key: [day for right_key, day in right_points if right_key == key]
        for key in "ab"
    }
    expected_backward = [
        (key, day, max((d for d in days[key] if d < day), default=None))
        for key, day in sorted(left_points)
    ]
    expected_forward = [
        (key, day, min((d for d in days[key] if d >= day), default=None))
        for key, day in sorted(left_points)
    ]
    assert (
        rows(
            asof_join_backward(left_df, right_df, F.col("day")),
            "ticker",
            "asked",
            "found",
        )
        == expected_backward
    )
    assert (
        rows(
            asof_join_forward(left_df, right_df, F.col("day")),
            "ticker",
            "asked",
            "found",
        )
        == expected_forward
    )


@given(POINTS, POINTS)
def test_join_latest_event_across_range_partitions(spark, points, events):
    def find_latest_event(key, ts):
        candidates = [
            (event_ts, i)
            for i, (event_key, event_ts) in enumerate(events)
            if event_key == key and event_ts <= ts
        ]
        return max(candidates)[1] if candidates else None

    input_dfs = make_timestamped_df(spark, points, "row"), make_timestamped_df(
        spark, events, "event"
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        joined_df = join_latest_event(
            *input_dfs, ["key"], "row_time", "event_time", "event_id"
        )
    assert rows(joined_df, "row_id", "event_id") == [
        (i, find_latest_event(*point)) for i, point in enumerate(points)
    ]


@given(POINTS, POINTS)
def test_join_nearest_event_across_range_partitions(spark, points, events):
    def find_nearest_event(key, ts):
        distances = [
            (abs(event_ts - ts), i)
            for i, (event_key, event_ts) in enumerate(events)
            if event_key == key
        ]
        return (
            min(distances)[1] if key and distances and min(distances)[0] <= 2 else None
        )

    points, events = [*points, (None, 0), ("a", 19), ("b", -20)], [
        *events,
        (None, 0),
        ("a", 21),
        ("b", -22),
    ]
    input_dfs = make_timestamped_df(spark, points, "row"), make_timestamped_df(
        spark, events, "event"
    )
    with session_settings(spark, NO_PARTITION_COALESCING):
        joined_df = join_nearest_event(
            *input_dfs, ["key"], "row_time", "event_time", "event_id", within_seconds=2
        )
    assert rows(joined_df, "row_id", "event_id") == [
        (i, find_nearest_event(*point)) for i, point in enumerate(points)
    ]


@given(POINTS)
def test_exact_quantiles_when_group_spans_multiple_partitions(spark, points):
    with session_settings(spark, NO_PARTITION_COALESCING):
        input_df = table(spark, "key STRING, value INT", points)
        actual = rows(
            exact_quantiles(
                input_df, ["key"], "value", {"least": 0, "median": 0.5, "high": 0.95}
            )
        )
    for key, *stats in actual:
        group_values = [value for point_key, value in points if point_key == key]
        assert stats == pytest.approx(
            [
                len(group_values),
                *np.quantile(group_values, [0, 0.5, 0.95]),
                max(group_values),
            ]
        )
    assert len(actual) == len({key for key, _ in points})


@pytest.mark.parametrize(
    "positions", [[], [4] * 9, [5, 1, 1, 9, 1, 1, 7, 2**62 + 1, 3, 3]]
)
def test_batches_contain_every_row_exactly_once_in_order(spark, positions):
    input_df = table(spark, "position BIGINT", [(position,) for position in positions])
    batches = [
        [position for (position,) in rows(batch)]
        for batch in split_into_ordered_batches(input_df, F.col("position"), 3)
    ]
    assert [position for batch in batches for position in batch] == sorted(positions)
    assert sum(len(set(batch)) for batch in batches) == len(set(positions))
