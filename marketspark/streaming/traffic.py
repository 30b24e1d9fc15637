"""Streaming jobs for service logs and served predictions.

Jobs that aggregate by event time store deduplicated records and recompute the windows affected by each batch.
Late records are therefore counted in the correct window and duplicates are counted once, however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from marketspark.operators.calendar import explode_date_range
from marketspark.operators.joins import lookup_join
from marketspark.operators.log_health import classified_lines, hourly_line_counts
from marketspark.operators.predictions import (
    ACTIVE,
    REGIME_MIX_DAYS,
    rolling_regime_mix,
    explode_period_starts,
    get_valid_predictions,
)
from marketspark.operators.traffic import (
    TRACE_TOLERANCE_SECONDS,
    hourly_metrics,
    build_request_traces,
)
from marketspark.session import cached
from marketspark.sources.keyed_table import KeyedTable
from marketspark.sources.pruning import build_lower_bound_filter
from marketspark.sources.request_logs import (
    API,
    MODEL,
    RECOMMEND_PATH,
    parse_service_records,
)
from marketspark.sources.store import Store
from marketspark.streaming.runner import StreamJob


def request_metrics_job(store: Store) -> StreamJob:
    """Build a job that maintains hourly traffic, error rate and latency metrics for each API path."""

    def parse_api_calls(lines: DataFrame) -> DataFrame:
        records = parse_service_records(lines, API).withColumn(
            "hour_start", hour_start(F.col("logged_at"))
        )
        calls = records.select(
            "line_id", "path", "hour_start", "status_code", "latency_ms"
        )
        return calls.dropna(subset=["path", "status_code"])

    def process_batch(batch: DataFrame, _: int) -> None:
        _update_hourly_summaries(
            batch, store.api_calls, hourly_metrics, store.request_metrics
        )

    return StreamJob(
        "request_metrics", store, "service_logs", process_batch, parse_api_calls
    )


def log_health_job(store: Store) -> StreamJob:
    """Build a job that counts log lines per service and hour, broken down into records, messages and malformed lines.

    Lines may arrive in any order, for example one service's log after another's.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        _update_hourly_summaries(
            batch, store.collected_lines, hourly_line_counts, store.log_health
        )

    return StreamJob(
        "log_health", store, "service_logs", process_batch, classified_lines
    )


def regime_mix_job(store: Store, period_days: int = REGIME_MIX_DAYS) -> StreamJob:
    """Build a job that maintains each ticker's rolling distribution of regimes predicted by the active model."""

    def process_batch(batch: DataFrame, _: int) -> None:
        valid = get_valid_predictions(batch, ACTIVE)
        with cached(
            valid.selectExpr(
                "decision_id", "ticker", "day", "predicted AS regime", "confidence"
            )
        ) as incoming:
            store.predicted_regimes.insert_new(incoming)
            ticker_days = incoming.select("ticker", "day").distinct()
            date_range = explode_date_range(
                F.date_sub("day", period_days - 1), F.date_add("day", period_days - 1)
            )
            window_days = (
                incoming.select("day").distinct().select(date_range.alias("day"))
            )
            stored = store.predicted_regimes.read().filter(
                build_lower_bound_filter(window_days, "day", "day")
            )
            history = lookup_join(
                stored, ticker_days.select("ticker").distinct(), ["ticker"], "left_semi"
            )
            affected_periods = ticker_days.select(
                "ticker",
                explode_period_starts("day", period_days).alias("period_start"),
            )
            store.regime_mix.upsert(
                rolling_regime_mix(history, period_days).join(
                    affected_periods, affected_periods.columns, "left_semi"
                )
            )

    return StreamJob("regime_mix", store, "served_predictions", process_batch)


def request_traces_job(
    store: Store, within_seconds: int = TRACE_TOLERANCE_SECONDS
) -> StreamJob:
    """Build a job that joins recommendation records to model records. The stream must be ordered by collection time.

    A trace is finalized once the stream has advanced more than ``within_seconds`` past its API record. Only the
    records that an open trace may still need are kept as state between batches.
    """
    tolerance_micros = within_seconds * MICROS_PER_SECOND
    is_api = F.col("service") == API

    def parse_trace_records(lines: DataFrame) -> DataFrame:
        records = parse_service_records(lines, API, MODEL).filter(
            ~is_api | (F.col("path") == RECOMMEND_PATH)
        )
        return records.select(
            "line_id",
            "service",
            "collected_at",
            "request_id",
            "ticker",
            "status_code",
            "latency_ms",
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            batch.unionByName(store.open_trace_records.read()).dropDuplicates(
                ["line_id"]
            )
        ) as records:
            collected_micros = epoch_micros(F.col("collected_at"))
            age = (
                F.lit(records.agg(F.max(collected_micros)).first()[0])
                - collected_micros
            )
            _append_traces(
                store,
                records.filter(~is_api | (age > tolerance_micros)),
                within_seconds,
            )
            store.open_trace_records.replace(
                records.filter(
                    age
                    <= F.when(is_api, tolerance_micros).otherwise(tolerance_micros * 2)
                )
            )

    return StreamJob(
        "request_traces", store, "service_logs", process_batch, parse_trace_records
    )


def flush_open_traces(
    store: Store, within_seconds: int = TRACE_TOLERANCE_SECONDS
) -> None:
    """Write the traces that are still open. Call this once the log stream has permanently ended."""
    _append_traces(store, store.open_trace_records.read(), within_seconds)


def _update_hourly_summaries(
    batch: DataFrame,
    lines_table: KeyedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    summary_table: KeyedTable,
) -> None:
    """Insert the batch's new log lines and upsert recomputed summaries for the affected hours only."""
    with cached(batch.dropDuplicates(["line_id"])) as incoming:
        lines_table.insert_new(incoming)
        history = lines_table.read().filter(
            build_lower_bound_filter(incoming, "hour_start", "hour_start")
        )
        summary_table.upsert(
            aggregate(history).join(
                incoming.select(*summary_table.keys).distinct(),
                list(summary_table.keys),
                "left_semi",
            )
        )


def _append_traces(store: Store, records: DataFrame, within_seconds: int) -> None:
    api_records, model_records = (
        records.filter(F.col("service") == service) for service in (API, MODEL)
    )
    store.request_traces.insert_new(
        build_request_traces(api_records, model_records, within_seconds)
    )
