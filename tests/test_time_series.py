"""Forward fill, features, signals and their incremental updates."""

import datetime
import statistics

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.operators import (
    backtest,
    calendar,
    features,
    incremental,
    keyed,
    quality,
    splits,
)
from marketspark.plans.backtests import run_backtest
from marketspark.plans.features import audit_lookahead
from marketspark.schemas import BAR_COLUMNS, BAR_KEY
from tests.support import (
    assert_results_equal,
    bar,
    bars,
    collect_closes,
    day,
    rows,
    series,
    table,
)

BARS_WITH_GAPS = [
    bar("A", "2025-01-03", 2, 42),
    bar("A", "2025-01-06", 3),
    bar("B", "2024-02-28", 4),
    bar("B", "2024-03-01", 5),
]

# Maps (ticker, day offset) to (close, whether the bar arrives late).
HISTORIES = st.dictionaries(
    st.tuples(st.sampled_from("AAAB"), st.integers(0, 200)),
    st.tuples(st.integers(1, 99), st.sampled_from([False] * 20 + [True])),
    min_size=90,
    max_size=130,
)


def split_history(spark, history):
    """Return all, initial and late bars. The late bars always extend ticker C at both ends and add a new ticker D."""
    records = [
        (bar(ticker, day("2024-01-01") + datetime.timedelta(offset), price), is_late)
        for (ticker, offset), (price, is_late) in history.items()
    ]
    records += [
        (bar("C", f"2024-0{month}-01", month), month != 2) for month in (1, 2, 3)
    ]
    records.append((bar("D", "2024-01-01", 1), True))
    late_flag_groups = ((True, False), (False,), (True,))
    return [
        bars(spark, [record for record, is_late in records if is_late in flags])
        for flags in late_flag_groups
    ]


def test_forward_fill_copies_entire_previous_bar_per_ticker(spark):
    filled = calendar.forward_fill(bars(spark, BARS_WITH_GAPS)).select(*BAR_COLUMNS)
    expected_fills = [
        bar("A", "2025-01-04", 2, 42),
        bar("A", "2025-01-05", 2, 42),
        bar("B", "2024-02-29", 4),
    ]
    assert rows(filled) == sorted(BARS_WITH_GAPS + expected_fills)
    assert_results_equal(calendar.forward_fill(filled).select(*BAR_COLUMNS), filled)


def test_forward_fill_skips_gaps_longer_than_max_gap_days(spark):
    filled = calendar.forward_fill(bars(spark, BARS_WITH_GAPS), max_gap_days=1)
    assert collect_closes(filled.filter(calendar.is_filled())) == [
        ("B", "2024-02-29", 4)
    ]


def test_forward_fill_supports_custom_keys(spark):
    records = [
        ("x", 1, day("2025-01-01"), "on"),
        ("x", 1, day("2025-01-03"), None),
        ("x", 2, day("2025-01-09"), "off"),
    ]
    readings = table(spark, "site STRING, sensor INT, date DATE, state STRING", records)
    filled = calendar.forward_fill(readings, keys=["site", "sensor"])
    assert rows(filled, "sensor", "state") == [
        (1, None),
        (1, "on"),
        (1, "on"),
        (2, "off"),
    ]


def test_ticker_history_prevents_sql_injection_and_rejects_blank_ticker(spark):
    prices = bars(spark, BARS_WITH_GAPS)
    as_of = day("2025-01-05")
    assert collect_closes(calendar.ticker_history(prices, "\ta ", as_of)) == [
        ("A", "2025-01-03", 2)
    ]
    assert calendar.ticker_history(prices, "A' OR '1'='1", as_of).isEmpty()
    for blank in (None, "", "\N{NO-BREAK SPACE}"):
        with pytest.raises(ValueError, match="ticker is required"):
            calendar.ticker_history(prices, blank, as_of)


def test_features_are_null_until_window_is_full(spark):
    rising_prices = bars(spark, series("A", range(100, 130)))
    actual = (
        features.with_features(backtest.crossover(rising_prices))
        .orderBy("date")
        .collect()
    )
    expected = {
        "return_5d": (5, 0.05),
        "momentum_14d": (14, 14),
        "slow_mean": (19, 109.5),
    }
    for name, (first_index, value) in (
        expected | {"volatility_20d": (20, 0.000496)}
    ).items():
        assert [row[name] is not None for row in actual] == [
            index >= first_index for index in range(30)
        ]
        assert float(actual[first_index][name]) == pytest.approx(value, abs=5e-7)


@pytest.mark.parametrize("length", [2, 7, 20, 60])
def test_rolling_stats_are_numerically_stable_with_outliers_and_large_values(
    spark, length
):
    values = [
        1e12,
        *(1e7 + 0.1 * (index % 9) for index in range(70)),
        *[12_345_678.9] * 60,
    ]
    records = [
        ("A", day("2024-01-01") + datetime.timedelta(index), value)
        for index, value in enumerate(values)
    ]
    source = table(spark, "ticker STRING, date DATE, x DOUBLE", records)
    actual = (
        features.with_rolling_stats(source, ["x"], length).orderBy("date").collect()
    )
    assert actual[length - 2].x_stddev is None
    assert actual[-1].x_stddev == 0
    for end, row in enumerate(actual[length - 1 :], start=length):
        assert row.x_mean == pytest.approx(
            statistics.mean(values[end - length : end]), rel=1e-12
        )
        assert row.x_stddev == pytest.approx(
            statistics.stdev(values[end - length : end]), rel=1e-7
        )


def test_lookahead_audit_detects_feature_scaled_over_full_history(spark, store):
    def with_leaky_feature(prices):
        return prices.withColumn(
            "scaled", F.col("close") / F.max("close").over(Window.partitionBy("ticker"))
        )

    report = audit_lookahead(
        store,
        bars(spark, series("A", [1, 2, 4])),
        day("2024-01-02"),
        with_leaky_feature,
        ["scaled"],
    )
    assert rows(report, "feature", "rows_compared", "rows_changed") == [
        ("next_return_1d", 2, 1),
        ("scaled", 2, 2),
    ]
    violations = rows(
        store.lookahead_violations.read(), "feature", "full_value", "truncated_value"
    )
    assert violations == [
        ("next_return_1d", 1.0, None),
        ("scaled", 0.25, 0.5),
        ("scaled", 0.5, 1.0),
    ]


@given(HISTORIES)
def test_incremental_forward_fill_matches_full_recompute(spark, history):
    all_bars, initial_bars, late_bars = split_history(spark, history)
    before, after = (
        calendar.forward_fill(prices).select(*BAR_COLUMNS)
        for prices in (initial_bars, all_bars)
    )
    assert_results_equal(
        keyed.upsert(before, incremental.affected_fill(all_bars, late_bars), BAR_KEY),
        after,
    )


@given(HISTORIES)
def test_incremental_features_match_full_recompute(spark, history):
    all_bars, initial_bars, late_bars = (
        prices.select(*BAR_KEY, "close") for prices in split_history(spark, history)
    )
    updates = incremental.affected_features(all_bars, late_bars)
    assert_results_equal(
        keyed.upsert(features.with_features(initial_bars), updates, BAR_KEY),
        features.with_features(all_bars),
    )


def test_incremental_forward_fill_returns_only_dates_affected_by_late_bar(spark):
    late_bars = [bar("A", "2025-01-05", 9)]
    updates = incremental.affected_fill(
        bars(spark, BARS_WITH_GAPS + late_bars), bars(spark, late_bars)
    )
    assert collect_closes(updates) == [("A", "2025-01-05", 9)]


def test_position_earns_next_bar_return(spark):
    signals = backtest.crossover(
        bars(spark, series("A", [10, 10, 20, 30, 15, 5])), fast=1, slow=2
    )
    assert [row.crossing for row in signals.orderBy("date").collect()] == [
        None,
        None,
        "up",
        None,
        "down",
        None,
    ]
    [(_, *metrics)] = rows(backtest.summarize_performance(signals))
    assert metrics == pytest.approx([2, 1, 0.5, 0.75, -0.5, 5 / 30 - 1])


def test_stored_backtest_is_immutable(spark, store):
    assert run_backtest(store, bars(spark, series("A", [1, 2, 3])), "run", 1, 2)
    assert not run_backtest(store, bars(spark, series("B", [1, 2, 3])), "run", 2, 3)
    assert rows(store.backtests.read(), "run_id", "ticker", "fast", "slow") == [
        ("run", "A", 1, 2)
    ]


def test_find_splits_detects_sustained_integer_ratios_and_ignores_spikes_and_single_ticks(
    spark,
):
    prices = [
        *series("SPLIT", [90] * 4 + [91, 30] + [31] * 4),
        *series("MERGE", [1] * 5 + [10] * 5),
        *series("SPIKE", [5] * 6 + [10] + [5] * 6),
        *series("BLIP", [5] * 6 + [10, 10] + [5] * 6),
        *series("TICK", ["0.0001"] * 5 + ["0.0002"] * 5),
    ]
    actual = rows(splits.find_splits(bars(spark, prices)), "ticker", "kind", "factor")
    assert actual == [("MERGE", "reverse_split", 10), ("SPLIT", "split", 3)]


def test_detects_swapped_open_and_close(spark):
    valid = bars(spark, series("SOUND", range(100, 130))).withColumn(
        "open", F.col("close") - 1
    )
    swapped = valid.withColumns(
        {"ticker": F.lit("SWAPPED"), "open": F.col("close"), "close": F.col("open")}
    )
    assert rows(quality.swapped_open_close(valid.unionByName(swapped)), "ticker") == [
        ("SWAPPED",)
    ]
