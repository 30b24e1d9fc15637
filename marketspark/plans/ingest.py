"""Jobs that ingest vendor data into the raw price table.

Each stored bar records its source download or document. This lineage lets a retried job distinguish
the bars it wrote from those that already existed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.bars import broken_rules, is_valid_vendor_bar
from marketspark.operators import downloads
from marketspark.operators.calendar import LOOKBACK_YEARS
from marketspark.operators.keyed import first_per_key
from marketspark.operators.quality import (
    coerce_types,
    get_invalid_bars,
    get_latest_valid_bars,
    summarize_violated_rules,
)
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, VENDOR_ROW_KEY
from marketspark.session import cached, materialize
from marketspark.sources.feed import extend_feed
from marketspark.sources.request_logs import (
    INGEST_FAILURE_PREFIX,
    INGEST_PATH,
    INGESTION,
    get_log_dir,
    format_record_line,
)
from marketspark.sources.store import Store
from marketspark.sources.vendor_documents import flatten_documents


def process_ingest_requests(
    store: Store,
    requests: DataFrame,
    vendor_bars: DataFrame,
    years: int = LOOKBACK_YEARS,
) -> None:
    """Process the ingest requests that have no receipt yet.

    Each download is filtered to the last ``years`` and loaded only if all its bars are valid. Only new keys are
    inserted. Vendor bars are scanned twice: once to validate and count each download, and once to select the
    accepted bars. Receipts mark the requests as complete and are logged one per line.
    """
    unprocessed = requests.join(store.ingest_receipts.read(), "ingest_id", "left_anti")
    with cached(downloads.clean_ingest_requests(unprocessed)) as pending:
        in_pending_range = F.col("ingest_id").between(
            *pending.agg(F.min("ingest_id"), F.max("ingest_id")).first()
        )
        requested_bars = downloads.filter_requested_bars(
            vendor_bars.filter(in_pending_range), pending, years
        )
        validation_results = materialize(downloads.validate_downloads(requested_bars))
        _store_downloads(
            store, requested_bars, validation_results.dropna(subset="reason")
        )
        inserted_bars = store.raw_prices.read(with_origin=True).filter(in_pending_range)
        store.ingest_receipts.append(
            downloads.build_ingest_responses(pending, validation_results, inserted_bars)
        )
    extend_feed(
        store.ingest_receipts, get_log_dir(store.logs_path, INGESTION), _build_log_lines
    )


def load_downloads(store: Store, vendor_bars: DataFrame) -> None:
    """Insert new keys from fully valid downloads, regardless of date, and record rejected downloads with a reason."""
    _store_downloads(store, vendor_bars, downloads.rejected_downloads(vendor_bars))


def ingest_valid_bars(store: Store, vendor_bars: DataFrame) -> None:
    """Quarantine invalid bars and insert new keys from the rest, so one bad row does not reject a whole download."""
    store.quarantine.insert_new(
        get_invalid_bars(vendor_bars).dropDuplicates(list(VENDOR_ROW_KEY))
    )
    valid_bars = vendor_bars.filter(is_valid_vendor_bar())
    store.raw_prices.insert_new(
        coerce_types(first_per_key(valid_bars, BAR_KEY, VENDOR_ROW_KEY))
    )


def apply_corrections(store: Store, vendor_bars: DataFrame) -> None:
    """Upsert the latest valid vendor bar for each key."""
    store.raw_prices.upsert(get_latest_valid_bars(vendor_bars))


def extract_document_bars(store: Store, documents: DataFrame) -> DataFrame:
    """Return unvalidated bars from history documents. Documents that yield none are recorded as rejected, with a reason."""
    flattened = materialize(flatten_documents(documents))
    store.rejected_documents.upsert(
        flattened.selectExpr("document_id", "problem AS reason").dropna()
    )
    return flattened.filter(F.col("problem").isNull()).drop("problem")


def ingest_documents(store: Store, documents: DataFrame) -> None:
    """Insert new keys from fully valid history documents, and record rejected documents with a reason."""
    violations = F.when(F.col("problem").isNull(), broken_rules()).otherwise(
        F.array("problem")
    )
    with cached(
        flatten_documents(documents).select("document_id", "problem", *BAR_COLUMNS)
    ) as bars:
        invalid_rows = bars.select("document_id", violations.alias("faults")).filter(
            F.size("faults") > 0
        )
        rejections = invalid_rows.groupBy("document_id").agg(
            summarize_violated_rules("faults").alias("reason")
        )
        accepted_bars = bars.drop("problem").join(
            store.rejected_documents.upsert(rejections), "document_id", "left_anti"
        )
        store.raw_prices.insert_new(
            first_per_key(accepted_bars, BAR_KEY, ["document_id"])
        )


def _store_downloads(
    store: Store, vendor_bars: DataFrame, rejections: DataFrame
) -> None:
    """Record the rejected downloads and insert new keys from the accepted ones."""
    store.raw_prices.insert_new(
        downloads.get_accepted_bars(
            vendor_bars, store.rejected_downloads.upsert(rejections)
        )
    )


def _build_log_lines(receipts: DataFrame) -> DataFrame:
    """Build a log record for each success and a plain message for each failed download, skipping blank tickers."""
    record = format_record_line(
        INGESTION, path=F.lit(INGEST_PATH), method=F.lit("POST")
    )
    reason = F.coalesce(
        F.concat(F.lit("invalid bars: "), "reason"), F.lit("no data found for ticker")
    )
    message = F.concat(F.lit(INGEST_FAILURE_PREFIX), "ticker", F.lit(": "), reason)
    # Tickers are untrusted input, so replace line breaks to prevent log injection.
    line = F.when(F.col("status") == "success", record).otherwise(
        F.translate(message, "\r\n", "  ")
    )
    return receipts.filter(F.col("ticker") != "").select(line)
