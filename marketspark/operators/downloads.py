"""Validate vendor downloads, deduplicate their bars and build the response to each ingest request.

A download is the set of vendor bars that share an ``ingest_id``. It is accepted or rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.bars import VALIDATION_RULES, is_valid_vendor_bar
from marketspark.functions.text import default_request_id, normalize_ticker
from marketspark.operators.calendar import LOOKBACK_YEARS, within_lookback
from marketspark.operators.joins import lookup_join
from marketspark.operators.keyed import first_per_key
from marketspark.operators.quality import coerce_types
from marketspark.schemas import BAR_KEY, BAR_VALUE_COLUMNS, VENDOR_ROW_KEY


def clean_ingest_requests(requests: DataFrame) -> DataFrame:
    """Normalise each request's ticker and give it a request id if it has none."""
    return requests.withColumns(
        {
            "ticker": normalize_ticker(F.col("ticker")),
            "request_id": default_request_id(
                F.col("request_id"), F.col("requested_at")
            ),
        }
    )


def tag_with_requests(vendor_bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``ticker`` and ``requested_at`` from each bar's cleaned request; drop bars whose request has no ticker."""
    valid_requests = requests.filter(F.col("ticker") != "").select(
        "ingest_id", "ticker", "requested_at"
    )
    return lookup_join(
        vendor_bars.drop("ticker"), valid_requests, ["ingest_id"], "inner"
    )


def filter_requested_bars(
    vendor_bars: DataFrame, requests: DataFrame, years: int = LOOKBACK_YEARS
) -> DataFrame:
    """Keep the bars within a lookback of ``years`` from the date of their cleaned request.

    Bars with a null date are kept so that they reach validation.
    """
    in_period = within_lookback(F.col("requested_at").cast("date"), years)
    return (
        tag_with_requests(vendor_bars, requests)
        .filter(F.col("date").isNull() | in_period)
        .drop("requested_at")
    )


def requests_without_bars(requests: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Return the cleaned requests that have a ticker but received no bars from the vendor."""
    valid_requests = requests.filter(F.col("ticker") != "")
    return valid_requests.join(
        vendor_bars.select("ingest_id").distinct(), "ingest_id", "left_anti"
    )


def validate_downloads(vendor_bars: DataFrame) -> DataFrame:
    """Return each download's distinct bar count (``n_offered``) and violated rules (``reason``) in a single pass."""
    # Rounding is slow, so null out the values of valid bars first.
    flagged = vendor_bars.withColumn("is_invalid", ~is_valid_vendor_bar()).withColumns(
        {name: F.when(F.col("is_invalid"), F.col(name)) for name in BAR_VALUE_COLUMNS}
    )
    violations = (
        F.when(F.expr(f"bool_or(is_invalid AND ({VALIDATION_RULES[rule]}))"), rule)
        for rule in sorted(VALIDATION_RULES)
    )
    reason = F.nullif(F.concat_ws(",", *violations), F.lit("")).alias("reason")
    return (
        coerce_types(flagged)
        .groupBy("ingest_id")
        .agg(F.count_distinct("row_no").alias("n_offered"), reason)
    )


def rejected_downloads(vendor_bars: DataFrame) -> DataFrame:
    """Return one row per download with an invalid bar; ``reason`` lists the violated rules."""
    return validate_downloads(vendor_bars.filter(~is_valid_vendor_bar())).drop(
        "n_offered"
    )


def get_accepted_bars(vendor_bars: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate and round the bars of downloads that were not rejected, keeping the earliest delivery per key.

    ``rejected`` should be a materialized table, so that Spark knows its size before it decides to shuffle the bars.
    """
    accepted = vendor_bars.join(rejected, "ingest_id", "left_anti")
    return coerce_types(first_per_key(accepted, BAR_KEY, VENDOR_ROW_KEY))


def build_ingest_responses(
    requests: DataFrame, validation_results: DataFrame, inserted_bars: DataFrame
) -> DataFrame:
    """Build the response to each cleaned request from the ``validate_downloads`` results and the inserted bars.

    ``rows_ingested`` counts all bars in a successful download, including those already stored, and
    ``rows_inserted`` counts only the new ones.
    """
    insert_counts = inserted_bars.groupBy("ingest_id").agg(
        F.count("*").alias("n_inserted")
    )
    status = F.expr(
        "CASE WHEN ticker = '' THEN 'ticker_required' WHEN n_offered IS NULL THEN 'no_data' "
        "WHEN reason IS NOT NULL THEN 'invalid' ELSE 'success' END"
    )
    return (
        requests.join(validation_results, "ingest_id", "left")
        .join(insert_counts, "ingest_id", "left")
        .withColumn("status", status)
        .selectExpr(
            "ingest_id",
            "requested_at",
            "request_id",
            "ticker",
            "status",
            "CASE status WHEN 'success' THEN 200 WHEN 'ticker_required' THEN 400 ELSE 500 END AS status_code",
            "IF(status = 'success', n_offered, 0) AS rows_ingested",
            "coalesce(n_inserted, 0) AS rows_inserted",
            "reason",
        )
    )
