"""Tests for serving responses, scorers and stored decisions."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from marketspark.models import markov
from marketspark.operators.serving import build_responses_as_of, format_prediction
from marketspark.operators.traffic import daily_error_rates
from marketspark.plans import serve
from marketspark.plans.bootstrap import bootstrap, create_default_seed
from marketspark.schemas import API_REQUESTS_SCHEMA, MODEL_ACTIVATIONS_SCHEMA
from marketspark.sources.inputs import read_input
from marketspark.sources.request_logs import parse_service_records, read_log_lines
from tests.support import (
    make_api_request,
    bars,
    day,
    parse_timestamp,
    rows,
    series,
    table,
)


def make_api_requests(spark, *tickers):
    return table(
        spark,
        API_REQUESTS_SCHEMA,
        [
            make_api_request(request_no, ticker)
            for request_no, ticker in enumerate(tickers)
        ],
    )


def make_model_activation(spark, version):
    return table(
        spark,
        MODEL_ACTIVATIONS_SCHEMA,
        [(1, parse_timestamp("2025-01-01"), version, None)],
    )


def test_writes_one_json_response_per_request(spark, store):
    bootstrap(store, create_default_seed(spark))
    for _ in range(2):
        serve.recommend(
            store,
            make_api_requests(spark, "\t aapl\n", "APPL", "  ", None),
            version="v7",
        )

    files = Path(store.json_responses_path).glob("*/part-*")
    responses = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    success_response, *error_responses = sorted(
        responses, key=lambda response: response["request_no"]
    )
    assert success_response == {
        "request_no": 0,
        "request_id": "id",
        "ticker": "AAPL",
        "status_code": 200,
        "model_version": "v7",
        "regime_probabilities": {"bull": 0.61, "bear": 0.19, "sideways": 0.2},
        "confidence": 0.61,
        "risk_signal": "moderate",
        "top_features": ["return_5d", "volatility_20d", "momentum_14d"],
    }
    assert [
        (response["status_code"], response["error"]) for response in error_responses
    ] == [
        (404, "ticker not found in seeded dataset"),
        (400, "ticker is required"),
        (400, "ticker is required"),
    ]


def test_supports_custom_scorer_and_returns_502_for_missing_score(spark, store):
    def score_msft_as_bear(tickers_df):
        probabilities = {
            "p_bull": F.lit(0.1),
            "p_bear": F.lit(0.7),
            "p_sideways": F.lit(0.2),
        }
        return format_prediction(
            tickers_df.filter("ticker = 'MSFT'").withColumns(probabilities)
        )

    serve.recommend(
        store,
        make_api_requests(spark, "aapl", "msft"),
        scorer=score_msft_as_bear,
        raw=create_default_seed(spark),
    )
    assert rows(
        store.responses.read(),
        "ticker",
        "status_code",
        "error",
        "model_version",
        "risk_signal",
    ) == [
        ("AAPL", 502, "model request failed", None, None),
        ("MSFT", 200, None, "v0.1.0", "high"),
    ]
    logs_df = parse_service_records(
        read_log_lines(spark, store.logs_path), "api", "model"
    )
    expected_logs = [("api", "AAPL", 502), ("api", "MSFT", 200), ("model", "MSFT", 200)]
    assert rows(logs_df, "service", "ticker", "status_code") == expected_logs
    assert rows(
        daily_error_rates(logs_df.filter("service = 'api'")), "n_requests", "rate_5xx"
    ) == [(2, 0.5)]


def test_markov_response_ignores_bars_on_or_after_request_date(spark):
    past_prices = series("A", [10] * 8, "2024-12-29")

    def get_confidence(prices):
        history_df = bars(spark, prices)
        return rows(
            build_responses_as_of(
                make_api_requests(spark, "a"),
                history_df,
                markov.running_scorer(history_df),
            ),
            "confidence",
        )

    assert (
        get_confidence(past_prices)
        == get_confidence(past_prices + series("A", [50, 5, 70], "2025-01-06"))
        == [(0.6,)]
    )


def test_decisions_record_status_version_and_feature_date(spark, store, folders):
    prices_df = bars(
        spark,
        [
            *series("LONG", range(10, 50), "2024-12-01"),
            *series("SHORT", [1], "2025-01-01"),
        ],
    )
    registry_df = read_input(spark, folders["awkward"], "model_registry")
    serve.score_and_store_decisions(
        store,
        make_api_requests(spark, "long", "short", "nope", ""),
        prices_df,
        make_model_activation(spark, "v1"),
        registry_df,
    )
    assert rows(
        store.decisions.read(),
        "ticker",
        "status_code",
        "model_version",
        "feature_date",
        "degraded",
    ) == [
        ("", 400, None, None, None),
        ("LONG", 200, "v1", day("2025-01-05"), False),
        ("NOPE", 404, None, None, None),
        ("SHORT", 200, "v1", day("2025-01-01"), True),
    ]


def test_score_history_requires_valid_weights_and_is_idempotent(spark, store, folders):
    prices_df = bars(spark, series("A", range(10, 32)))
    registry_df = read_input(spark, folders["awkward"], "model_registry")
    for version in ("ghost", "v0.1.0", "short", "nan", "hole"):
        assert (
            serve.score_history(
                store, prices_df, make_model_activation(spark, version), registry_df
            )
            is None
        )
    for _ in range(2):
        assert (
            serve.score_history(
                store, prices_df, make_model_activation(spark, "v1"), registry_df
            )
            == "v1"
        )
    assert rows(store.scores.read(), "model_version", "date") == [
        ("v1", day("2024-01-21")),
        ("v1", day("2024-01-22")),
    ]
