"""Traces, latency and error reports from parsed log records, and sketch-based request traffic statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import normalize_ticker, strip
from marketspark.operators.joins import lookup_join, join_nearest_event
from marketspark.operators.ranking import exact_quantiles
from marketspark.sources.request_logs import (
    API,
    INGEST_FAILURE_PREFIX,
    MODEL,
    RECOMMEND_PATH,
)

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95}
TRACE_TOLERANCE_SECONDS = 60


def correlate_model_calls(api: DataFrame, model: DataFrame) -> DataFrame:
    """Enrich each API record with the count and maximum latency of model calls with the same request ID.

    Callers may reuse an ID, so model records are aggregated first to avoid join fan-out.
    """
    calls = model.groupBy("request_id").agg(
        F.count("*").alias("calls"), F.max("latency_ms").alias("model_latency_ms")
    )
    return lookup_join(api, calls, ["request_id"]).selectExpr(
        "line_id",
        "logged_at",
        "request_id",
        "path",
        "status_code",
        "latency_ms AS api_latency_ms",
        "coalesce(calls, 0) AS model_calls",
        "model_latency_ms",
    )


def build_request_traces(
    api: DataFrame, model: DataFrame, within_seconds: int = TRACE_TOLERANCE_SECONDS
) -> DataFrame:
    """Join each API record to the model record with the same request ID and ticker and the nearest collection time."""
    keys = ["request_id", "ticker"]
    requests = api.selectExpr(
        *keys, "line_id", "collected_at", "status_code", "latency_ms AS api_latency_ms"
    )
    calls = model.selectExpr(
        *keys,
        "line_id AS model_line_id",
        "collected_at AS called_at",
        "latency_ms AS model_latency_ms",
    )
    joined = join_nearest_event(
        requests,
        calls,
        keys,
        "collected_at",
        "called_at",
        "model_line_id",
        within_seconds,
    )
    return joined.select(
        "line_id",
        "request_id",
        "status_code",
        "api_latency_ms",
        "model_line_id",
        "model_latency_ms",
    )


def build_decision_lineage(
    api: DataFrame, model: DataFrame, registry: DataFrame
) -> DataFrame:
    """Enrich each served recommendation with its model, training metadata and inference latency.

    The latency is null unless exactly one model record matches the request ID and ticker.
    """
    keys = ["request_id", "ticker"]
    metadata_cols = [
        "model_name",
        "feature_version",
        "train_start",
        "train_end",
        "data_snapshot",
    ]
    decisions = api.filter(
        (F.col("path") == RECOMMEND_PATH) & (F.col("status_code") == 200)
    )
    latencies = model.groupBy(*keys).agg(
        F.expr("IF(count(*) = 1, max(latency_ms), NULL) AS inference_latency_ms")
    )
    return (
        lookup_join(decisions, latencies, keys)
        .join(registry.select("model_version", *metadata_cols), "model_version", "left")
        .select(
            "line_id",
            "logged_at",
            *keys,
            "model_version",
            *metadata_cols,
            "inference_latency_ms",
        )
    )


def reconcile_logs(responses: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute response, API record and model record counts and mean confidence per ticker and status code."""
    keys = ["ticker", "status_code"]
    unioned = responses.select(*keys, "confidence").unionByName(
        logs.select(*keys, "service"), allowMissingColumns=True
    )
    return unioned.groupBy(*keys).agg(
        F.count_if(F.col("service").isNull()).alias("n_responses"),
        F.count_if(F.col("service") == API).alias("n_api_records"),
        F.count_if(F.col("service") == MODEL).alias("n_model_records"),
        F.avg("confidence").alias("mean_confidence"),
    )


def exact_latencies(logs: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum latency per service and path."""
    latencies = logs.dropna(subset=["path", "latency_ms"])
    quantiles = exact_quantiles(
        latencies, ["service", "path"], "latency_ms", LATENCY_QUANTILES
    )
    return quantiles.withColumnRenamed("maximum", "max_ms")


def approximate_daily_latencies(
    logs: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50 and p95 latency per service, path and collection day using a mergeable sketch."""
    estimates = F.percentile_approx(
        "latency_ms", list(LATENCY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        logs.dropna(subset=["path", "latency_ms"])
        .groupBy("service", "path", F.col("collected_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def daily_error_rates(api: DataFrame) -> DataFrame:
    """Compute 4xx and 5xx error rates per path and day. Only the API logs its failures as structured records."""
    return (
        api.dropna(subset=["path", "status_code"])
        .groupBy("path", F.col("logged_at").cast("date").alias("day"))
        .agg(*_error_counts())
        .selectExpr(
            "*", "n_4xx / n_requests AS rate_4xx", "n_5xx / n_requests AS rate_5xx"
        )
    )


def hourly_metrics(calls: DataFrame) -> DataFrame:
    """Compute request counts, error rate and latency per ``path`` and ``hour_start``."""
    latency_aggs = F.avg("latency_ms").alias("mean_latency_ms"), F.max(
        "latency_ms"
    ).alias("max_latency_ms")
    hourly = calls.groupBy("path", "hour_start").agg(*_error_counts(), *latency_aggs)
    return hourly.withColumn("error_rate", F.expr("(n_4xx + n_5xx) / n_requests"))


def ingestion_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Summarize logged ingestion successes and failures per ticker, including the latest failure reason."""
    failure_pattern = rf"(?s)\A{INGEST_FAILURE_PREFIX}(.*?): (.*)\z"
    is_failure = F.col("message").rlike(failure_pattern)
    outcomes = parsed_lines.filter(F.col("logged_at").isNull()).select(
        "line_id",
        "collected_at",
        "rows_ingested",
        F.when(is_failure, F.regexp_extract("message", failure_pattern, 1))
        .when(F.col("rows_ingested").isNotNull(), F.col("ticker"))
        .alias("ticker"),
        F.when(is_failure, F.regexp_extract("message", failure_pattern, 2)).alias(
            "reason"
        ),
    )
    return (
        outcomes.dropna(subset="ticker")
        .dropDuplicates(["line_id"])
        .groupBy("ticker")
        .agg(
            F.count("rows_ingested").alias("n_successes"),
            F.count("reason").alias("n_failures"),
            F.expr("try_sum(coalesce(rows_ingested, 0)) AS rows_ingested"),
            F.expr(
                "max_by(reason, IF(reason IS NULL, NULL, (collected_at, line_id))) AS last_reason"
            ),
        )
    )


def approximate_distinct_keys(
    requests: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Estimate distinct ticker and request ID counts per day and overall (period ``all``).

    Theta sketches are exact up to their size and within about 1% beyond it, and are unaffected by row order
    or duplicates. The overall counts merge the daily sketches, so the table is scanned only once.
    """
    daily = (
        requests.select(
            F.col("received_at").cast("date").alias("day"), *_normalized_request_keys()
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("ticker", log2_sketch_size).alias("tickers"),
            F.theta_sketch_agg("request_id", log2_sketch_size).alias("request_ids"),
        )
    )
    overall = daily.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.theta_union_agg("tickers", log2_sketch_size).alias("tickers"),
        F.theta_union_agg("request_ids", log2_sketch_size).alias("request_ids"),
    )
    return daily.unionByName(overall, allowMissingColumns=True).selectExpr(
        "coalesce(string(day), 'all') AS period",
        "n_rows",
        "theta_sketch_estimate(tickers) AS approx_tickers",
        "theta_sketch_estimate(request_ids) AS approx_request_ids",
    )


def frequent_keys(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tickers and request IDs that appear in more than ``min_share`` of all rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per field, with no false negatives.
    A second pass counts only those candidates to remove false positives.
    """
    request_keys = requests.select(*_normalized_request_keys())
    fields = request_keys.columns
    sketch = request_keys.freqItems(fields, support=min_share / 2).toDF(*fields)
    candidates = sketch.unpivot([], fields, "field", "values").select(
        "field", F.explode("values").alias("value")
    )
    return (
        request_keys.unpivot([], fields, "field", "value")
        .join(F.broadcast(candidates), ["field", "value"], "left_semi")
        .groupBy("field", "value")
        .agg(F.count("*").alias("approx_count"))
        .withColumn("n_rows", requests.agg(F.count("*")).scalar())
        .filter(F.col("approx_count") > F.col("n_rows") * min_share)
    )


def _normalized_request_keys() -> list[Column]:
    empty_string = F.lit("")
    return [
        F.nullif(normalize_ticker(F.col("ticker")), empty_string).alias("ticker"),
        F.nullif(strip(F.col("request_id")), empty_string).alias("request_id"),
    ]


def _error_counts() -> list[Column]:
    return [
        F.count("*").alias("n_requests"),
        F.expr("count_if(status_code BETWEEN 400 AND 499) AS n_4xx"),
        F.expr("count_if(status_code BETWEEN 500 AND 599) AS n_5xx"),
    ]
