"""Incremental updates and upserts that affect much of a table shuffle its rows only once."""

import re

import pytest

from marketspark.operators import calendar, incremental
from marketspark.sources.inputs import read_input
from tests.support import (
    assert_results_equal,
    bar,
    bars,
    collect_closes,
    series,
    session_settings,
)
from tests.test_query_plans import NO_BROADCASTS, extract_operators, get_query_plan


@pytest.mark.parametrize(
    "repair", [incremental.affected_fill, incremental.affected_features]
)
def test_incremental_update_shuffles_prices_once(spark, folders, repair):
    stored_bars, new_bars = (
        read_input(spark, folders["awkward"], name)
        for name in ("raw_prices", "clean_prices")
    )
    with session_settings(spark, NO_BROADCASTS):
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)",
            get_query_plan(repair(stored_bars, new_bars)),
            re.MULTILINE,
        )
    assert sum("close#" in columns for columns in exchange_inputs) == 1


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_pruning_keeps_only_bars_surrounding_target_dates(spark, max_broadcast):
    stored_bars = bars(
        spark,
        [bar("A", "2001-01-01", 1), *series("A", range(2, 12)), *series("B", [1, 2])],
    )
    target_dates = bars(
        spark,
        [
            bar("A", "2024-01-02", 1),
            bar("A", "2024-01-04", 1),
            bar("C", "2024-01-01", 1),
        ],
    )
    actual = calendar.prune_to_surrounding_bars(
        stored_bars, target_dates, 2, max_broadcast
    )
    assert [close for _, _, close in collect_closes(actual)] == [1, 2, 3, 4, 5, 6, 7]
    assert_results_equal(
        actual, calendar.get_surrounding_bars(stored_bars, target_dates, 2)
    )


def test_large_upserts_merge_in_one_shuffle_and_keep_latest_record(spark, store):
    store.clean_prices.replace(
        bars(spark, [*series("A", [1, 1, 1]), bar(None, "2024-01-01", 1)])
    )
    store.clean_prices.upsert(
        bars(spark, [*series("A", [2, 2, 2], "2024-01-02"), bar(None, "2024-01-01", 2)])
    )
    store.clean_prices.upsert(
        bars(spark, [bar("A", "2024-01-03", 3), bar("B", "2024-01-03", 3)])
    )
    with session_settings(spark, NO_BROADCASTS):
        merged = store.clean_prices.read()
        assert extract_operators(get_query_plan(merged)).count("Exchange") == 1
    actual = [(ticker, close) for ticker, _, close in collect_closes(merged)]
    assert actual == [
        (None, 1),
        (None, 2),
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("A", 2),
        ("B", 3),
    ]
