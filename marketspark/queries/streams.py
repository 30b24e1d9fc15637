"""Queries that replay a table's full history through a streaming job and return the job's output table.

For jobs that tolerate out-of-order input, rows are replayed in hash order so that most of them arrive late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.times import epoch_micros
from marketspark.operators.ranking import split_into_ordered_batches
from marketspark.operators.serving import flatten_prediction
from marketspark.queries.common import NUM_BATCHES, create_scratch_store
from marketspark.schemas import BAR_KEY
from marketspark.sources.inputs import read_input
from marketspark.streaming import bars, serving, traffic
from marketspark.streaming.runner import StreamJob, pack_tables


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest vendor downloads in sequential micro-batches and return the raw table."""
    store = create_scratch_store(spark, folder, "raw_prices")
    _replay(bars.ingest_job(store), folder, F.col("ingest_id"))
    return store.raw_prices.read()


def streaming_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Replay raw bars out of order, recomputing the affected dates, and return the clean table."""
    store = create_scratch_store(spark, folder, "clean_prices")
    _replay(bars.transform_job(store), folder, F.xxhash64(*BAR_KEY))
    return store.clean_prices.read()


def streaming_latest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replay raw bars out of order and return the serving table of each ticker's latest features."""
    store = create_scratch_store(spark, folder)
    _replay(bars.latest_features_job(store), folder, F.xxhash64(*BAR_KEY))
    return store.latest_features.read()


def online_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the Markov models for the tickers in each micro-batch and return the latest model per ticker."""
    store = create_scratch_store(spark, folder)
    _replay(bars.retraining_job(store), folder, F.xxhash64(*BAR_KEY))
    return bars.get_latest_ticker_models(store).drop("version")


def streaming_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Serve a stream of requests and return one stored response per request."""
    store = create_scratch_store(spark, folder, "raw_prices")
    _replay(serving.inference_job(store), folder, F.xxhash64("request_no"))
    return flatten_prediction(store.responses.read().drop("request_id"))


def streaming_ingest_and_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and serve from one shared store, returning each request's status and its ticker's last ingest time."""
    store = create_scratch_store(spark, folder, "raw_prices")
    job = serving.ingest_and_serve_job(
        store, lambda: read_input(spark, folder, "vendor_bars")
    )
    events = pack_tables({name: read_input(spark, folder, name) for name in job.table})
    event_time = F.coalesce("ingest_requests.requested_at", "api_requests.received_at")
    job.replay(
        split_into_ordered_batches(events, epoch_micros(event_time), NUM_BATCHES)
    )
    return store.responses.read(with_origin=True).select(
        "request_no", "ticker", "status_code", "last_ingest_at"
    )


def streaming_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the log stream into hourly traffic, error rate and latency per API path."""
    store = create_scratch_store(spark, folder)
    _replay(
        traffic.request_metrics_job(store), folder, epoch_micros(F.col("collected_at"))
    )
    return store.request_metrics.read()


def streaming_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count structured records, plain messages and malformed log lines per service and hour."""
    store = create_scratch_store(spark, folder)
    _replay(traffic.log_health_job(store), folder, F.xxhash64("line_id"))
    return store.log_health.read()


def streaming_request_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Match each recommendation in the log stream to the nearest model call by collection time."""
    store = create_scratch_store(spark, folder)
    _replay(
        traffic.request_traces_job(store), folder, epoch_micros(F.col("collected_at"))
    )
    traffic.flush_open_traces(store)
    return store.request_traces.read()


def streaming_regime_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Replay predictions out of order and return each ticker's rolling seven-day predicted regime distribution."""
    store = create_scratch_store(spark, folder)
    _replay(traffic.regime_mix_job(store), folder, F.xxhash64("decision_id"))
    return store.regime_mix.read()


def _replay(job: StreamJob, folder: str, arrival_order: Column) -> None:
    job.replay(
        split_into_ordered_batches(
            read_input(job.store.spark, folder, job.table), arrival_order, NUM_BATCHES
        )
    )
