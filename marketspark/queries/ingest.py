"""Queries for ingesting vendor data into the raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.bars import is_valid_vendor_bar
from marketspark.operators import downloads, keyed, quality
from marketspark.plans import ingest
from marketspark.plans.bootstrap import bootstrap
from marketspark.queries.common import create_scratch_store
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, VENDOR_ROW_KEY
from marketspark.session import materialize
from marketspark.sources.inputs import read_input


def bootstrap_price_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bootstrap a store twice from the raw prices to exercise idempotency and return its raw table."""
    store = create_scratch_store(spark, input_dir)
    seed = read_input(spark, input_dir, "raw_prices")
    bootstrap(store, seed)
    bootstrap(store, seed)
    return store.raw_prices.read()


def ingest_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the last five years of vendor bars for each request and return the raw table."""
    store = create_scratch_store(spark, input_dir, "raw_prices")
    requests = read_input(spark, input_dir, "ingest_requests")
    ingest.process_ingest_requests(
        store, requests, read_input(spark, input_dir, "vendor_bars")
    )
    return store.raw_prices.read()


def ingest_receipts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the response to each ingest request as a dry run, without writing any data."""
    requests, incoming_bars = _read_requests_and_bars(spark, input_dir)
    validation_results = materialize(downloads.validate_downloads(incoming_bars))
    accepted_bars = downloads.get_accepted_bars(
        incoming_bars, validation_results.dropna(subset="reason")
    )
    new_bars = accepted_bars.join(
        read_input(spark, input_dir, "raw_prices"), list(BAR_KEY), "left_anti"
    )
    return downloads.build_ingest_responses(
        requests, validation_results, new_bars
    ).drop("requested_at", "request_id", "reason")


def reject_invalid_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the requested downloads that would be rejected for invalid bars, with the failed validation rules."""
    _, incoming_bars = _read_requests_and_bars(spark, input_dir)
    return downloads.rejected_downloads(incoming_bars)


def flag_empty_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ingest requests with no vendor bars in the five-year lookback window."""
    return downloads.requests_without_bars(
        *_read_requests_and_bars(spark, input_dir)
    ).select("ingest_id", "ticker")


def insert_ignore(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw table plus the first valid vendor bar for each new key, without writing any data."""
    incoming_bars = quality.coerce_types(
        read_input(spark, input_dir, "vendor_bars").filter(is_valid_vendor_bar())
    )
    return keyed.insert_ignore(
        read_input(spark, input_dir, "raw_prices"),
        incoming_bars,
        BAR_KEY,
        VENDOR_ROW_KEY,
    )


def ingest_with_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest with row-level validation, quarantining invalid bars, and return the inserted bars with their lineage."""
    store = create_scratch_store(spark, input_dir, "raw_prices")
    start_version = store.raw_prices.version()
    ingest.ingest_valid_bars(store, read_input(spark, input_dir, "vendor_bars"))
    return store.raw_prices.written_since(start_version, with_origin=True).select(
        *BAR_COLUMNS, *VENDOR_ROW_KEY
    )


def upsert_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Upsert the latest valid vendor bar for each key and return the raw table."""
    store = create_scratch_store(spark, input_dir, "raw_prices")
    ingest.apply_corrections(store, read_input(spark, input_dir, "vendor_bars"))
    return store.raw_prices.read()


def source_vendor_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the second vendor's JSON into typed bars. Documents without bars are quarantined with a reason."""
    return ingest.extract_document_bars(
        create_scratch_store(spark, input_dir),
        read_input(spark, input_dir, "vendor_documents"),
    )


def ingest_vendor_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ingest the second vendor's documents, accepting or rejecting each in full, and return the raw table."""
    store = create_scratch_store(spark, input_dir, "raw_prices")
    ingest.ingest_documents(store, read_input(spark, input_dir, "vendor_documents"))
    return store.raw_prices.read()


def _read_requests_and_bars(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = downloads.clean_ingest_requests(
        read_input(spark, input_dir, "ingest_requests")
    )
    return requests, downloads.filter_requested_bars(
        read_input(spark, input_dir, "vendor_bars"), requests
    )
