"""Serving queries for recommendation requests and model service calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS
from marketspark.functions.times import elapsed_ms
from marketspark.models import markov
from marketspark.operators import serving
from marketspark.operators.predictions import ACTIVE, get_valid_predictions
from marketspark.operators.traffic import reconcile_logs
from marketspark.plans import serve, workflows
from marketspark.queries.common import create_scratch_store
from marketspark.sources.inputs import read_input
from marketspark.sources.request_logs import (
    API,
    MODEL,
    parse_service_records,
    read_log_lines,
)


def recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return a response for each request, containing the baseline prediction or an error."""
    store = create_scratch_store(spark, folder)
    serve.recommend(
        store,
        read_input(spark, folder, "api_requests"),
        raw=read_input(spark, folder, "raw_prices"),
    )
    return serving.flatten_prediction(store.responses.read())


def markov_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Build each request's response from its ticker's Markov forecast, using only bars before the request date."""
    raw_prices = read_input(spark, folder, "raw_prices")
    responses = serving.build_responses_as_of(
        read_input(spark, folder, "api_requests"),
        raw_prices,
        markov.running_scorer(raw_prices),
    )
    return serving.flatten_prediction(responses.drop(*serving.CALL_FIELDS))


def serve_and_log(spark: SparkSession, folder: str) -> DataFrame:
    """Respond with the latest served score or a 502, then reconcile responses with logs by ticker and status."""
    store = create_scratch_store(spark, folder)
    scorer = serving.latest_served_scorer(
        get_valid_predictions(read_input(spark, folder, "served_predictions"), ACTIVE)
    )
    requests = read_input(spark, folder, "api_requests")
    raw_prices = read_input(spark, folder, "raw_prices")
    serve.recommend_as_of(store, requests, scorer, raw_prices)
    return reconcile_logs(
        store.responses.read(),
        parse_service_records(read_log_lines(spark, store.logs_path), API, MODEL),
    )


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status code and JSON response body for each request."""
    scores = serving.score_tickers(read_input(spark, folder, "raw_prices"))
    responses = serving.build_responses(
        read_input(spark, folder, "api_requests"), scores
    )
    return responses.select(
        "request_no", "status_code", serving.response_body().alias("body")
    )


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize request tickers, fill in missing request IDs and model versions, and compute latency."""
    columns = ("request_id", "model_version", "received_at", "finished_at")
    return serving.clean_requests(
        read_input(spark, folder, "api_requests"), *columns
    ).select(
        "request_no",
        "request_id",
        "ticker",
        (F.col("ticker") != "").alias("has_ticker"),
        serving.model_version_or_default().alias("model_version"),
        elapsed_ms(F.col("received_at"), F.col("finished_at")).alias("latency_ms"),
    )


def predict_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model service's response to each direct call, including the model name and version."""
    return serving.flatten_prediction(
        serving.build_predict_responses(read_input(spark, folder, "predict_calls"))
    )


def decode_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the model service's JSON responses into typed predictions, flagging failed and malformed responses."""
    return serving.flatten_prediction(
        serving.decode_replies(read_input(spark, folder, "model_replies"))
    )


def known_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests whose ticker has at least one raw bar."""
    requests = serving.clean_requests(
        read_input(spark, folder, "api_requests"), "received_at"
    )
    return serving.filter_known_ticker_requests(
        requests, read_input(spark, folder, "raw_prices")
    )


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the requests for each ticker that is missing from the raw table."""
    requests = serving.clean_requests(
        read_input(spark, folder, "api_requests"), "received_at"
    )
    return serving.summarize_unknown_tickers(
        requests, read_input(spark, folder, "raw_prices")
    )


def fallback_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join known-ticker requests to served scores, falling back to the baseline with ``degraded`` set."""
    scores = get_valid_predictions(
        read_input(spark, folder, "served_predictions"), ACTIVE
    )
    return serving.with_latest_score(known_tickers(spark, folder), scores)


def versioned_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Score known-ticker requests with their resolved model version, using features from before the request date."""
    store = create_scratch_store(spark, folder)
    input_tables = ("api_requests", "raw_prices", "model_activations", "model_registry")
    serve.score_and_store_decisions(
        store, *(read_input(spark, folder, name) for name in input_tables)
    )
    successful_decisions = store.decisions.read().filter(F.col("status_code") == 200)
    return successful_decisions.select(
        "request_no", "model_version", "degraded", *PROBABILITY_COLUMNS
    )


def ingest_transform_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest, transform and recommend in order, then count stored rows and successful requests per ticker."""
    store = create_scratch_store(spark, folder, "raw_prices", "clean_prices")
    input_tables = ("ingest_requests", "vendor_bars", "api_requests")
    workflows.ingest_transform_recommend(
        store, *(read_input(spark, folder, name) for name in input_tables)
    )

    clean_by_ticker, raw_by_ticker, responses_by_ticker = (
        table.read().groupBy("ticker")
        for table in (store.clean_prices, store.raw_prices, store.responses)
    )
    return (
        clean_by_ticker.agg(
            F.count("*").alias("clean_rows"), F.max("date").alias("last_date")
        )
        .join(raw_by_ticker.agg(F.count("*").alias("raw_rows")), "ticker", "left")
        .join(
            responses_by_ticker.agg(F.expr("count_if(status_code = 200) AS answered")),
            "ticker",
            "left",
        )
        .fillna(0)
        .select("ticker", "raw_rows", "clean_rows", "last_date", "answered")
    )
