"""Jobs that maintain the clean table as a forward-filled daily copy of the raw table."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from marketspark.functions.text import default_request_id
from marketspark.functions.times import utc_now
from marketspark.operators.calendar import (
    get_date_bounds,
    forward_fill,
    filter_outside_date_bounds,
)
from marketspark.operators.incremental import affected_fill
from marketspark.operators.serving import BASELINE_VERSION
from marketspark.plans.derived import catch_up
from marketspark.sources import request_logs
from marketspark.sources.inputs import create_literal_df
from marketspark.sources.request_logs import (
    API,
    TRANSFORM_FAILURE_PREFIX,
    TRANSFORM_PATH,
)
from marketspark.sources.store import Store

# Error message returned to the caller.
TRANSFORM_FAILED = "failed to transform data"

_STORAGE_ERRORS = (PySparkException, Py4JJavaError)
_CALL_SCHEMA = (
    "request_id STRING, logged_at TIMESTAMP_NTZ, latency_ms BIGINT, cause STRING"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReceipt:
    """Status and row counts of a transform. A row counts as updated if its key existed, even if no value changed."""

    status: str
    rows_upserted: int
    rows_inserted: int
    rows_updated: int
    rows_stored: int


def transform(
    store: Store, raw: DataFrame | None = None, request_id: str | None = None
) -> TransformReceipt:
    """Forward-fill each ticker in ``raw`` (default: the store's raw table) and upsert into the clean table.

    Every call writes an API log record. A failed call logs the error before that record, changes no rows and re-raises.
    """
    start_time = time.monotonic()
    try:
        raw_version = store.raw_prices.version()
        receipt = _fill_clean_table(
            store, store.raw_prices.read() if raw is None else raw
        )
    except _STORAGE_ERRORS as exc:
        _log_call(store, request_id, start_time, _get_error_message(exc))
        raise
    if raw is None:
        store.clean_prices.record_source_version(raw_version)
    _log_call(store, request_id, start_time, None)
    return receipt


def handle_transform_request(store: Store, request_id: str | None = None) -> dict:
    """Transform the store's raw table and return the upserted row count, or an error response on storage failure."""
    try:
        receipt = transform(store, request_id=request_id)
    except _STORAGE_ERRORS:
        return {"error": TRANSFORM_FAILED}
    return {"status": receipt.status, "rows_upserted": receipt.rows_upserted}


def read_transform_logs(store: Store) -> DataFrame:
    """Return the log record for each transform, including the error ``message`` for failed calls."""
    lines = request_logs.read_log_lines(
        store.spark, request_logs.get_log_dir(store.logs_path, API), with_file=True
    )
    transform_logs = request_logs.parse_log_lines(lines).filter(
        (F.col("path") == TRANSFORM_PATH)
        | F.col("message").startswith(TRANSFORM_FAILURE_PREFIX)
    )
    return (
        transform_logs.withColumn(
            "message", F.max("message").over(Window.partitionBy("file"))
        )
        .filter("is_record")
        .drop("file")
    )


def refresh_clean_table(store: Store) -> None:
    """Upsert only the clean rows affected by raw changes since the last run. The result matches a full transform."""
    catch_up(
        store, store.clean_prices, affected_fill, lambda: transform(store), margin=1
    )


def _fill_clean_table(store: Store, raw: DataFrame) -> TransformReceipt:
    """Merge forward-filled bars into the clean table atomically, so an interrupted write leaves it unchanged.

    The fill covers exactly each ticker's date range. The existing rows to retain can therefore be found
    from one row of date bounds per ticker, and the filled rows are written without a shuffle.
    """
    existing = store.clean_prices.read()
    merged = forward_fill(raw).unionByName(
        filter_outside_date_bounds(existing, get_date_bounds(raw)),
        allowMissingColumns=True,
    )
    observation = Observation()
    observed_df = merged.observe(
        observation,
        F.count("source_date").alias("upserted"),
        F.count("*").alias("stored"),
    )
    store.clean_prices.replace(observed_df)

    rows_upserted = observation.get["upserted"]
    rows_stored = observation.get["stored"]
    rows_inserted = rows_stored - existing.count()
    receipt = TransformReceipt(
        "success",
        rows_upserted,
        rows_inserted,
        rows_upserted - rows_inserted,
        rows_stored,
    )
    logger.info("%s", receipt)
    return receipt


def _get_error_message(exc: Exception) -> str:
    text = exc.java_exception.toString() if isinstance(exc, Py4JJavaError) else str(exc)
    return next(iter(text.strip().splitlines()), type(exc).__name__)


def _log_call(
    store: Store, request_id: str | None, start_time: float, cause: str | None
) -> None:
    latency_ms = int((time.monotonic() - start_time) * 1000)
    call = {
        "request_id": request_id,
        "logged_at": utc_now().isoformat(),
        "latency_ms": latency_ms,
        "cause": cause,
    }
    record = request_logs.format_record_line(
        API,
        request_id=default_request_id(F.col("request_id"), F.col("logged_at")),
        ticker=F.lit(""),
        model_version=F.lit(BASELINE_VERSION),
        status_code=F.lit(200 if cause is None else 500),
        path=F.lit(TRANSFORM_PATH),
        method=F.lit("GET"),
    )
    message = request_logs.format_timestamped_line(
        F.concat(F.lit(TRANSFORM_FAILURE_PREFIX), "cause")
    )
    log_columns = {"log_name": F.lit(API), "line": F.concat_ws("\n", message, record)}
    request_logs.append_log_lines(
        create_literal_df(store.spark, [call], _CALL_SCHEMA).withColumns(log_columns),
        store.logs_path,
    )
