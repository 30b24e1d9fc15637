"""Hand-computed examples, each covering a tie or a boundary case. The log lines and documents are synthetic."""

import json
from decimal import Decimal
from math import log

import pytest

from marketspark.plans import backtests, market, snapshots, train
from marketspark.queries.index import QUERIES
from marketspark.schemas import INPUT_TABLES
from tests.support import (
    bar,
    bars,
    day,
    parse_timestamp,
    rows,
    series,
    make_vendor_bar,
    write_tables,
)

THIRD = 1 / 3
# From 2024-03-30 on the regimes are sideways (up by exactly 2%), bull, sideways (down by exactly 2%) and bull.
ALTERNATING_BARS = series("A", [100] * 5 + [102, 103, 98, 103], "2024-03-25")
REGISTRY = [
    (
        "v1",
        "linear",
        parse_timestamp("2024-01-01"),
        "f1",
        day("2023-01-01"),
        day("2024-03-30"),
        "s",
        None,
        None,
        None,
    )
]


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result on the given tables, optionally for selected ``columns``. Dates and times compare as strings."""

    def assert_query_result(query_name, expected, columns="", **tables):
        input_dir = write_tables(tmp_path, dict.fromkeys(INPUT_TABLES, ()) | tables)
        actual = rows(QUERIES[query_name](spark, input_dir), *columns.split())
        assert [tuple(map(plain, row)) for row in actual] == [
            pytest.approx(row) for row in expected
        ]

    return assert_query_result


def plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if hasattr(value, "isoformat") else value


def make_served_prediction(decision_id, at, probabilities, slot="active", version="v1"):
    return (decision_id, slot, parse_timestamp(at), "A", version, probabilities)


def line(line_id, service, text=None, at="2025-05-01 10:00:00", **fields):
    prefix = f"{at.replace('-', '/')} " if service == "api" else ""
    return (
        line_id,
        parse_timestamp(at),
        service,
        prefix + json.dumps(fields) if fields else text,
    )


def psi(current, baseline):
    p, q = (
        [(count + 1) / (sum(counts) + len(counts)) for count in counts]
        for counts in (current, baseline)
    )
    return sum((p_i - q_i) * log(p_i / q_i) for p_i, q_i in zip(p, q, strict=True))


def test_markov_regimes(check):
    expected = [
        ("A", "2024-03-30", "sideways", 0, THIRD, THIRD, THIRD),
        ("A", "2024-03-31", "bull", 0, THIRD, THIRD, THIRD),
        ("A", "2024-04-01", "sideways", 1, 0.5, 0.25, 0.25),
        ("A", "2024-04-02", "bull", 1, 0.25, 0.25, 0.5),
    ]
    check("markov_regimes", expected, raw_prices=ALTERNATING_BARS)


def test_markov_forecast(check):
    # With one sideways-to-sideways transition, the sideways probability s follows s' = 1/3 + s/6, from 1 towards 0.4.
    p_sideways_step_5 = 0.4 + 0.6 / 6**5
    bull_or_bear = ("sideways", 0.25, (1 - p_sideways_step_5) / 2, 0.3, 0.3)
    expected = [
        ("A", "bear", *bull_or_bear),
        ("A", "bull", *bull_or_bear),
        ("A", "sideways", "sideways", 0.5, p_sideways_step_5, 0.4, 0.4),
    ]
    check(
        "markov_forecast",
        expected,
        raw_prices=series("A", [100] * 5 + [102, 98]) + series("SHORT", [1] * 5),
    )


def test_walk_forward_excludes_label_dated_on_fold_start(check):
    expected = [
        ("2024-03-30", "2024-01-01", 0, THIRD, "bull", "bull"),
        ("2024-03-31", "2024-01-01", 0, THIRD, "bull", "sideways"),
        ("2024-04-01", "2024-04-01", 1, 0.5, "bull", "bull"),
        ("2024-04-02", "2024-04-01", 0, THIRD, "bull", "bear"),
    ]
    prices = [*ALTERNATING_BARS, bar("A", "2024-04-03", 90)]
    check(
        "walk_forward",
        expected,
        "date fold_start n_train p_bull predicted actual",
        raw_prices=prices,
    )


def test_walk_forward_metrics(check):
    expected = [
        ("2024-01-01", 2, 0.5, 2 / 3, log(3)),
        ("2024-04-01", 1, 1, 0.375, log(2)),
    ]
    check("walk_forward_metrics", expected, raw_prices=ALTERNATING_BARS)


def test_time_split(check):
    expected = [("2024-06-25", "2024-06-30", "train"), ("2024-07-01", None, "test")]
    check(
        "time_split",
        expected,
        "date label_date split",
        raw_prices=series("A", [1] * 7, "2024-06-25"),
    )


def test_resolve_model_version(check):
    noon = parse_timestamp("2025-01-06 12:00")
    requests = [
        (parse_timestamp("2025-01-06 11:59:59.999999"), None),
        (noon, None),
        (noon, ""),
    ]
    check(
        "resolve_model_version",
        [
            (0, "v0.1.0", "default", False),
            (1, "v1", "active", True),
            (2, "", "explicit", False),
        ],
        "request_no model_version resolved_by is_registered",
        api_requests=[
            (request_no, at, None, None, "A", version, "GET")
            for request_no, (at, version) in enumerate(requests)
        ],
        model_activations=[(2, noon, "v1", None), (1, noon, "v9", None)],
        model_registry=REGISTRY,
    )


def test_decision_outputs(check):
    predictions = [
        make_served_prediction(1, "2024-03-20", (0.45, 0.15, 0.4)),
        make_served_prediction(2, "2024-03-21", (0.3, 0.4, 0.3)),
        make_served_prediction(3, "2024-03-21", (1.0, 0.0, 0.0)),
    ]
    tied_features = "return_5d,volatility_20d,momentum_14d"
    expected = [
        (1, "A", 0.45, "moderate", None),
        (2, "A", 0.4, "high", tied_features),
        (3, "A", 1, "low", tied_features),
    ]
    check(
        "decision_outputs",
        expected,
        raw_prices=series("A", [5] * 80),
        served_predictions=predictions,
    )


def test_calibration(check):
    predictions = [
        make_served_prediction(1, "2024-03-31", (1.0, 0.0, 0.0)),
        make_served_prediction(2, "2024-03-30", (0.9, 0.0, 0.1), "shadow"),
    ]
    expected = [
        ("v1", "bear", 0, 2, 0, 0, 0),
        ("v1", "bull", 9, 2, 0.95, 0.5, 0.405),
        ("v1", "sideways", 0, 1, 0, 0, 0),
        ("v1", "sideways", 1, 1, 0.1, 1, 0.81),
    ]
    check(
        "calibration",
        expected,
        raw_prices=ALTERNATING_BARS,
        served_predictions=predictions,
    )


def test_regime_accuracy(check):
    bull_tie = (0.4, 0.4, 0.2)
    bear_tie = (0.2, 0.4, 0.4)
    unlabeled = make_served_prediction(3, "2024-04-03", bull_tie)
    predictions = [
        make_served_prediction(1, "2024-03-31", bull_tie),
        make_served_prediction(2, "2024-04-01", bear_tie),
        unlabeled,
    ]
    expected = [("v1", "bull", "bull", 1, 0.5), ("v1", "sideways", "bear", 1, 0.5)]
    check(
        "regime_accuracy",
        expected,
        raw_prices=ALTERNATING_BARS,
        served_predictions=predictions * 2,
    )


def test_regime_drift(check):
    bull, bear = (1.0, 0.0, 0.0), (0.0, 1.0, 0.0)
    predictions = [
        make_served_prediction(1, "2025-03-02 23:59", bull),
        make_served_prediction(2, "2025-03-03", bear),
        make_served_prediction(3, "2025-03-10", bull),
    ]
    check(
        "regime_drift",
        [("2025-03-03", 1, 1, log(2) / 2), ("2025-03-10", 1, 1, 0)],
        served_predictions=predictions,
    )


def test_feature_drift(check):
    # All features are 0 in the single June row. July's close rises 1%: return stays in its bin, momentum is on a bin edge.
    momentum_psi = psi([0, 0, 0, 0, 1, 0], [0, 0, 0, 1, 0, 0])
    expected = [
        ("momentum_14d", 1, 1, momentum_psi),
        ("return_5d", 1, 1, 0),
        ("volatility_20d", 1, 1, 0),
    ]
    prices = series("A", [100] * 21 + [101], "2024-06-10")
    check(
        "feature_drift", expected, "feature n_baseline n_current psi", raw_prices=prices
    )


def test_shadow_comparison(check):
    active = [
        make_served_prediction(decision_id, "2025-01-01", (0.4, 0.4, 0.2))
        for decision_id in (1, 2, 3)
    ]
    shadow_probs = {1: (0.7, 0.1, 0.2), 2: (0.25, 0.55, 0.2)}
    shadow = [
        make_served_prediction(decision_id, "2025-01-01", probs, "shadow", "v2")
        for decision_id, probs in shadow_probs.items()
    ]
    check(
        "shadow_comparison",
        [("v1", "v2", 2, 0.5, 0.15, 0.2)],
        served_predictions=active + shadow,
    )


def test_prediction_distribution(check):
    regime_probs = [
        (0.4, 0.4, 0.2),
        (1.0, 0.0, 0.0),
        (0.0, 0.5, 0.5),
        (61.0, 19.0, 20.0),
    ]
    predictions = [
        make_served_prediction(decision_id, "2025-01-01 23:59", probs)
        for decision_id, probs in enumerate(regime_probs)
    ]
    expected = [
        ("2025-01-01", "v1", "bear", 1, THIRD, 0.5),
        ("2025-01-01", "v1", "bull", 2, 2 / 3, 0.7),
    ]
    check("prediction_distribution", expected, served_predictions=predictions)


def test_training_overlap_audit(check):
    predictions = [
        make_served_prediction(1, "2024-03-30 23:59", None),
        make_served_prediction(2, "2024-03-31", None, "shadow"),
        make_served_prediction(3, "2024-01-01", None, version="v9"),
    ]
    expected = [
        ("v1", "active", 1, "overlap"),
        ("v1", "shadow", 0, "separate"),
        ("v9", "active", None, "unknown"),
    ]
    columns = "model_version slot n_overlapping verdict"
    check(
        "training_overlap_audit",
        expected,
        columns,
        served_predictions=predictions,
        model_registry=REGISTRY,
    )


def test_clean_table_audit(check):
    raw = [bar("A", "2025-01-01", 1), bar("A", "2025-01-04", 2)]
    clean = [
        *series("A", [1, 1], "2025-01-01"),
        bar("A", "2025-01-04", 2, volume=7),
        bar("A", "2025-01-05", 2),
    ]
    expected = [("A", 2, 1, 1, 1, "2025-01-03"), ("GONE", 0, 0, 0, 1, None)]
    check(
        "clean_table_audit",
        expected,
        raw_prices=raw,
        clean_prices=clean + series("GONE", [1]),
    )


def test_gap_report_ignores_weekend_only_gaps(check):
    prices = [bar("A", f"2025-01-{date:02d}", date) for date in (3, 6, 13)]
    check(
        "gap_report",
        [("A", "2025-01-07", "2025-01-12", 6, 4, 6, 13)],
        raw_prices=prices,
    )


def test_check_unique_key_compares_rounded_values(check):
    duplicates = [
        make_vendor_bar(1, 1, "A", "2025-01-02", 1.00005),
        make_vendor_bar(2, 1, "A", "2025-01-02", 1.0001),
    ]
    distinct_bars = [
        make_vendor_bar(2, 2, "A", "2025-01-02", 1.00004),
        make_vendor_bar(2, 3, "A", "2025-01-03", 1),
    ]
    check(
        "check_unique_key",
        [("A", "2025-01-02", 4, 2, 2)],
        vendor_bars=[duplicates[0], *duplicates, *distinct_bars],
    )


def test_check_monotonic_time_skips_null_dates(check):
    dates = ["2025-01-02", None, "2025-01-02", "2025-01-01"]
    download = [
        make_vendor_bar(1, row_no, "A", date, 1) for row_no, date in enumerate(dates)
    ]
    expected = [(1, 4, 1, 1, 1, 2, False), (2, 1, 1, 0, 0, None, True)]
    check(
        "check_monotonic_time",
        expected,
        vendor_bars=[*download * 2, make_vendor_bar(2, 0, "A", None, 1)],
    )


def test_check_monotonic_time_handles_sparse_row_numbers(check):
    day_by_row_no = {
        -(2**63): 5,
        -1: 4,
        0: 6,
        2**16: 6,
        2**32: None,
        2**33: 5,
        2**48: 7,
        2**63 - 1: 7,
    }
    download = [
        make_vendor_bar(1, row_no, "A", date and f"2025-01-0{date}", 1)
        for row_no, date in day_by_row_no.items()
    ]
    check("check_monotonic_time", [(1, 8, 1, 2, 2, -1, False)], vendor_bars=download)


def test_check_ohlc_range_bounds_are_inclusive(check):
    ohlc_by_ticker = {
        "FINE": ("9", "11", "9", "11"),
        "BOTH": ("8.9999", "11", "9", "12"),
    }
    prices = [
        (ticker, day("2025-01-02"), *map(Decimal, values), 1)
        for ticker, values in ohlc_by_ticker.items()
    ]
    expected = [("BOTH", "close", 1), ("BOTH", "open", -0.0001)]
    check("check_ohlc_range", expected, "ticker field excess", raw_prices=prices)


def test_ignored_corrections(check):
    stored_bars = [
        *series("A", [1, 1, 1], "2025-01-01"),
        ("B", day("2025-01-01"), *map(Decimal, "1212"), 100),
    ]
    incoming_bars = [
        make_vendor_bar(1, 1, "A", "2025-01-01", 1.00004),
        make_vendor_bar(1, 2, "A", "2025-01-02", 7),
        make_vendor_bar(1, 3, "A", "2025-01-02", 1, volume=100.5),
        make_vendor_bar(1, 4, "A", "2025-01-03", 1.00005),
        make_vendor_bar(2, 1, "A", "2025-01-03", -1),
        (3, 1, "B", day("2025-01-01"), 1.0, 2.0, 1.0, 2.0, 100.0),
    ]
    expected = [
        ("A", "price", 1, 1.0001, 100),
        ("A", "volume_only", 1, 1, 101),
        ("B", "open_close_swapped", 3, 1, 100),
    ]
    columns = "ticker kind ingest_id vendor_close vendor_volume"
    check(
        "ignored_corrections",
        expected,
        columns,
        raw_prices=stored_bars,
        vendor_bars=incoming_bars,
    )


def test_vendor_disagreements(check):
    def make_ohlcv(price):
        return dict.fromkeys(["1. open", "2. high", "3. low", "4. close"], price) | {
            "5. volume": "100"
        }

    daily_series = {
        "2025-01-01": make_ohlcv("1.00004"),
        "2025-01-02": make_ohlcv("1.00005"),
    }
    body = json.dumps(
        {"Meta Data": {"2. Symbol": "A"}, "Time Series (Daily)": daily_series}
    )
    primary_bars = [
        make_vendor_bar(1, row_no, "A", date, 1)
        for row_no, date in enumerate(daily_series)
    ]
    expected = [("A", "2025-01-02", "price", 1, 7, 1, 1.0001)]
    check(
        "vendor_disagreements",
        expected,
        vendor_bars=primary_bars,
        vendor_documents=[(7, parse_timestamp("2025-01-03"), "A", body)],
    )


def make_trace_log_lines():
    request_fields = {
        "ticker": "A",
        "path": "/recommendation",
        "status_code": 200,
        "model_version": "v1",
    }
    api_lines = [
        line(line_id, "api", request_id=request_id, **request_fields)
        for line_id, request_id in enumerate(["once", "reused", None])
    ]
    request_id_by_latency = {10: "once", 20: "reused", 30: "reused", 40: None}
    return (
        api_lines
        + [
            line(ms, "model", request_id=request_id, ticker="A", latency_ms=ms)
            for ms, request_id in request_id_by_latency.items()
        ]
        * 2
    )


def test_correlate_requests(check):
    expected = [(0, 1, 10), (1, 2, 30), (2, 0, None)]
    check(
        "correlate_requests",
        expected,
        "line_id model_calls model_latency_ms",
        service_logs=make_trace_log_lines(),
    )


def test_decision_lineage(check):
    expected = [(0, "2024-03-30", 10), (1, "2024-03-30", None), (2, "2024-03-30", None)]
    columns = "line_id train_end inference_latency_ms"
    check(
        "decision_lineage",
        expected,
        columns,
        service_logs=make_trace_log_lines(),
        model_registry=REGISTRY,
    )


def test_error_rate(check):
    codes = [399, 400, 499, 500, 600, "500"]
    lines = [
        line(line_id, "api", path="/p", status_code=code)
        for line_id, code in enumerate(codes)
    ]
    check("error_rate", [("/p", "2025-05-01", 5, 2, 1, 0.4, 0.2)], service_logs=lines)


def test_ingestion_log_report(check):
    lines = [
        *(
            line(line_id, "ingestion", ticker="A", rows_ingested=count)
            for line_id, count in enumerate([5, 7, "9"])
        ),
        line(4, "ingestion", "Ingestion failed for A: late: again"),
        line(3, "ingestion", "Ingestion failed for A: same instant, lower id"),
    ]
    check(
        "ingestion_log_report", [("A", 2, 2, 12, "late: again")], service_logs=lines * 2
    )


def test_streaming_log_health(check):
    messages = ['{"ticker": "A"}', "starting", '{"cut', None]
    lines = [
        line(line_id, "model", text, "2025-05-01 10:59:59")
        for line_id, text in enumerate(messages)
    ]
    expected = [
        ("model", "2025-05-01 10:00:00", 4, 1, 1, 2),
        ("model", "2025-05-01 11:00:00", 1, 0, 0, 1),
    ]
    check(
        "streaming_log_health",
        expected,
        service_logs=[*lines * 2, line(9, "model", "", "2025-05-01 11:00:00")],
    )


def test_log_outages_detects_injected_gaps_and_ignores_overnight_inactivity(check):
    def is_outage(service, date, hour):
        return (
            date == 6 and hour in (10, 11)
            if service == "api"
            else date == 9 and hour > 10
        )

    calls = [
        (name, date, hour)
        for name in ("api", "model")
        for date in range(5, 10)
        for hour in range(9, 13)
    ] * 10
    lines = [
        line(line_id, service, "ok", f"2025-05-0{date} {hour:02d}:30:00")
        for line_id, (service, date, hour) in enumerate(calls)
        if not is_outage(service, date, hour)
    ]
    expected = [
        ("api", "2025-05-06 10:00:00", "2025-05-06 12:00:00", 16, False),
        ("model", "2025-05-09 11:00:00", "2025-05-09 13:00:00", 16, True),
    ]
    check("log_outages", expected, branch_logs=lines)


def test_decode_model_replies_defaults_nested_nulls_and_rejects_overflow(check):
    bodies = [
        '{"regime_probabilities": {"bull": null}, "top_features": [null, "x"]}',
        '{"confidence": 1e999}',
    ]
    replies = [
        (reply_id, parse_timestamp("2025-01-01"), 200, body)
        for reply_id, body in enumerate(bodies)
    ]
    expected = [(0, 200, 0, None, ",x"), (1, 502, None, None, None)]
    check(
        "decode_model_replies",
        expected,
        "reply_id status_code p_bull p_bear top_features",
        model_replies=replies,
    )


def test_portfolio_backtest_holds_only_after_long_signal_and_is_idempotent(
    spark, store
):
    prices = bars(
        spark,
        [
            *ALTERNATING_BARS[:-1],
            bar("A", "2024-04-02", 49),
            *series("B", [10, 11], "2024-04-01"),
        ],
    )
    assert [
        backtests.run_portfolio_backtest(store, prices, "run") for _ in range(2)
    ] == [True, False]
    *earlier_rows, last_row = rows(store.portfolio_backtests.read().drop("run_id"))
    assert {(row[2], row[5], row[7]) for row in earlier_rows} == {(0, 1, 0)}
    assert last_row[1:] == pytest.approx((2, 1, -0.25, -0.2, 0.75, 0.98 * 0.8, -0.25))


def test_trading_day_requires_bars_for_at_least_half_of_listed_tickers(spark, store):
    days_by_ticker = {
        "A": (3, 6, 7, 8),
        "B": (3, 8),
        "C": (6, 8),
        "D": (3, 8),
        "E": (10,),
    }
    prices = [
        bar(ticker, f"2025-01-{date:02d}", 1)
        for ticker in days_by_ticker
        for date in days_by_ticker[ticker]
    ]
    market.build_trading_calendar(store, bars(spark, prices))
    assert [row[1:] for row in rows(store.trading_calendar.read())] == [
        ("trading", 3, 3, 0),
        ("weekend", 3, 0, 0),
        ("weekend", 3, 0, 0),
        ("trading", 4, 2, 2),
        ("holiday", 4, 1, 0),
        ("trading", 4, 4, 0),
        ("unknown", 0, 0, 0),
        ("trading", 1, 1, 0),
    ]
    assert rows(store.missing_bars.read()) == [
        ("B", day("2025-01-06")),
        ("D", day("2025-01-06")),
    ]


def test_split_adjustment_compounds_backwards_with_inclusive_tolerance_and_is_idempotent(
    spark, store
):
    prices = bars(
        spark,
        series("A", [110] * 5 + [50] * 5 + [150] * 5)
        + series("NEAR", ["110.0001"] * 5 + [50] * 5),
    )
    for _ in range(2):
        market.build_adjusted_prices(store, prices)
    adjusted = rows(
        store.adjusted_prices.read().drop("date").distinct(),
        "ticker",
        "adjustment",
        "close",
        "volume",
    )
    expected = [
        ("A", 1, 150, 100),
        ("A", 1.5, 165, 200 / 3),
        ("A", 3, 150, 100 / 3),
        ("NEAR", 1, 50, 100),
    ]
    assert adjusted == [
        pytest.approx(row) for row in [*expected, ("NEAR", 1, 110.0001, 100)]
    ]


def test_snapshot_is_immutable_and_isolates_training_from_later_writes(spark, store):
    store.raw_prices.replace(bars(spark, ALTERNATING_BARS))
    assert snapshots.take_snapshot(store, "first")
    store.raw_prices.upsert(bars(spark, series("A", [100] * 9, "2024-03-25")))
    assert not snapshots.take_snapshot(store, "first")
    artifact = snapshots.train_from_snapshot(store, "first", "v")
    observed_transitions = train.load_parameters(store, artifact).filter(
        "n_transitions > 0"
    )
    actual = rows(observed_transitions, "from_regime", "to_regime", "probability")
    assert actual == [("bull", "sideways", 0.5), ("sideways", "bull", 0.6)]
    assert artifact.data.data_snapshot == "first"
    with pytest.raises(ValueError, match="no snapshot"):
        snapshots.train_from_snapshot(store, "second", "w")
