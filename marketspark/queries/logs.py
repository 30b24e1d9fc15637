"""Queries for request logs and traffic metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import log_health, traffic
from marketspark.plans import serve
from marketspark.queries.common import create_scratch_store
from marketspark.sources.inputs import read_input
from marketspark.sources.request_logs import (
    API,
    INGESTION,
    MODEL,
    parse_log_lines,
    read_log_lines,
    get_deduplicated_records,
)

_OUTCOME_COLUMNS = (
    "service",
    "request_id",
    "ticker",
    "model_version",
    "latency_ms",
    "status_code",
)


def request_log_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serve the requests, then read the API and model service records back from their log files."""
    store = create_scratch_store(spark, input_dir)
    serve.recommend(
        store,
        read_input(spark, input_dir, "api_requests"),
        raw=read_input(spark, input_dir, "raw_prices"),
    )
    return parse_log_lines(read_log_lines(spark, store.logs_path)).select(
        *_OUTCOME_COLUMNS, "path", "method", "logged_at"
    )


def request_log_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse all three services' logs into one typed table, keeping plain-text and malformed lines as messages."""
    parsed = parse_log_lines(
        read_input(spark, input_dir, "service_logs").dropDuplicates(["line_id"])
    )
    return parsed.select(
        "line_id",
        *_OUTCOME_COLUMNS,
        "rows_ingested",
        "path",
        "method",
        "logged_at",
        "message",
    )


def correlate_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each API request to a summary of the model calls with the same request ID."""
    return traffic.correlate_model_calls(
        _read_service_records(spark, input_dir, API),
        _read_service_records(spark, input_dir, MODEL),
    )


def decision_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the model, its training metadata and the inference latency for each served decision."""
    registry = read_input(spark, input_dir, "model_registry")
    return traffic.build_decision_lineage(
        _read_service_records(spark, input_dir, API),
        _read_service_records(spark, input_dir, MODEL),
        registry,
    )


def latency_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact p50 and p95 latency per service and path."""
    return traffic.exact_latencies(_read_service_records(spark, input_dir, API, MODEL))


def latency_percentiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate p50 and p95 latency per service, path and day."""
    return traffic.approximate_daily_latencies(
        _read_service_records(spark, input_dir, API, MODEL)
    )


def error_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily 4xx and 5xx error rates per API path."""
    return traffic.daily_error_rates(_read_service_records(spark, input_dir, API))


def log_outages(
    spark: SparkSession, input_dir: str, table_name: str = "branch_logs"
) -> DataFrame:
    """Detect consecutive hours in which a service logged nothing although its traffic baseline predicts activity."""
    return log_health.detect_log_outages(
        log_health.count_hourly_lines(read_input(spark, input_dir, table_name))
    )


def ingestion_log_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize successes and failures per ticker from the ingestion log."""
    lines = read_input(spark, input_dir, "service_logs").filter(
        F.col("log_name") == INGESTION
    )
    return traffic.ingestion_outcomes(parse_log_lines(lines))


def distinct_counts_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of requested tickers and request IDs, per day and overall."""
    return traffic.approximate_distinct_keys(
        read_input(spark, input_dir, "api_requests")
    )


def frequent_request_keys_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tickers and request IDs that appear in more than 1% of requests."""
    return traffic.frequent_keys(read_input(spark, input_dir, "api_requests"))


def _read_service_records(
    spark: SparkSession, input_dir: str, *services: str
) -> DataFrame:
    return get_deduplicated_records(
        read_input(spark, input_dir, "service_logs"), *services
    )
