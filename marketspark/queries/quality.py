"""Data quality checks for vendor bars and the stored price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.bars import broken_rules
from marketspark.operators import quality
from marketspark.operators.keyed import last_per_key
from marketspark.operators.splits import find_splits
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, VENDOR_ROW_KEY
from marketspark.session import materialize
from marketspark.sources.inputs import read_input
from marketspark.sources.vendor_documents import flatten_documents


def coerce_price_types(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate vendor bars and cast them to the price table schema, setting values that do not fit to null."""
    deduplicated_bars = read_input(spark, folder, "vendor_bars").dropDuplicates(
        list(VENDOR_ROW_KEY)
    )
    return quality.coerce_types(deduplicated_bars).select(*VENDOR_ROW_KEY, *BAR_COLUMNS)


def validate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Validate vendor bars against the price table constraints and return one row per violation."""
    return quality.rule_violations(read_input(spark, folder, "vendor_bars"))


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (ticker, date) keys in the vendor bars and report whether their values conflict."""
    return quality.find_duplicate_keys(read_input(spark, folder, "vendor_bars"))


def check_monotonic_time(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether dates are strictly increasing within each vendor download."""
    return quality.check_date_order(read_input(spark, folder, "vendor_bars"))


def check_ohlc_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored open and close prices outside the daily low-high range, which no constraint enforces."""
    return quality.find_out_of_range_prices(read_input(spark, folder, "raw_prices"))


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars that differ from the latest valid vendor bar; insert-only ingestion never updates them."""
    latest_bars = quality.get_latest_valid_bars(
        read_input(spark, folder, "vendor_bars")
    )
    return quality.find_conflicting_bars(
        read_input(spark, folder, "raw_prices"), latest_bars
    ).selectExpr(
        *BAR_KEY,
        "kind",
        "offered.ingest_id",
        "stored.close AS stored_close",
        "offered.close AS vendor_close",
        "stored.volume AS stored_volume",
        "offered.volume AS vendor_volume",
    )


def vendor_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the two vendors' latest valid bars, with the source ingest and document IDs."""
    first_vendor_bars = quality.get_latest_valid_bars(
        read_input(spark, folder, "vendor_bars")
    )
    document_bars = materialize(
        flatten_documents(read_input(spark, folder, "vendor_documents"))
    )
    second_vendor_bars = last_per_key(
        document_bars.filter(F.size(broken_rules()) == 0), BAR_KEY, ["document_id"]
    )
    return quality.find_conflicting_bars(
        first_vendor_bars, second_vendor_bars
    ).selectExpr(
        *BAR_KEY,
        "kind",
        "stored.ingest_id",
        "offered.document_id",
        "stored.close AS first_close",
        "offered.close AS second_close",
    )


def swapped_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored tickers whose open and close columns appear to have been swapped on load."""
    return quality.swapped_open_close(read_input(spark, folder, "raw_prices"))


def suspected_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely unadjusted stock splits in the stored bars, which distort the features of nearby bars."""
    return find_splits(read_input(spark, folder, "raw_prices"))


def clean_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the clean table against the forward-filled raw table for each ticker."""
    return quality.reconcile_clean_table(
        read_input(spark, folder, "raw_prices"),
        read_input(spark, folder, "clean_prices"),
    )
