"""Read and flatten vendor JSON documents, each containing one symbol's daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.bars import parse_price, parse_volume
from marketspark.functions.strict_json import JsonValue, with_json_object
from marketspark.functions.text import normalize_ticker
from marketspark.functions.times import parse_iso_date
from marketspark.schemas import PRICE_COLUMNS

# Field names in the vendor's JSON format.
METADATA_FIELD = "Meta Data"
SYMBOL_FIELD = "2. Symbol"
SERIES_FIELD = "Time Series (Daily)"
VALUE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}


def read_document_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each ``<document_id>.json`` file in a directory as one row, including multiline files."""
    file_name = F.col("_metadata.file_name")
    document_id = F.regexp_extract(file_name, r"^(\d+)\.json$", 1).try_cast("bigint")
    file_name_error = F.raise_error(
        F.concat(F.lit("Expected a file named <document_id>.json, found "), file_name)
    )
    documents = spark.read.text(directory, wholetext=True, pathGlobFilter="*.json")
    return documents.select(
        F.coalesce(document_id, file_name_error).alias("document_id"),
        F.col("value").alias("body"),
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Return one typed bar per distinct document and day. Unparseable dates and values become null.

    A document with no bars produces a single row with the reason in ``problem``, so that both the bars and
    the rejected documents come from a single parse.
    """
    parsed, document = with_json_object(
        documents.dropDuplicates(["document_id"]), F.col("body"), "document"
    )
    histories = parsed.select(
        "document_id",
        F.col("document").isNotNull().alias("is_object"),
        normalize_ticker(document[METADATA_FIELD][SYMBOL_FIELD].string()).alias(
            "ticker"
        ),
        document[SERIES_FIELD].members().alias("series"),
    )
    exploded = histories.select(
        "*",
        F.explode_outer(F.expr("IF(ticker = '', NULL, series)")).alias(
            "day_text", "day"
        ),
    )

    day_json = JsonValue(F.col("day"))
    raw_values = {
        column: day_json[field].string() for column, field in VALUE_FIELDS.items()
    }
    rejection_reason = F.expr(
        "CASE WHEN NOT is_object THEN 'not_a_json_object' WHEN ticker = '' THEN 'no_symbol' "
        "WHEN day_text IS NULL THEN 'no_days' END"
    )
    return exploded.withColumns(raw_values).select(
        "document_id",
        "day_text",
        "ticker",
        parse_iso_date(F.col("day_text")).alias("date"),
        *(parse_price(name).alias(name) for name in PRICE_COLUMNS),
        parse_volume("volume").alias("volume"),
        rejection_reason.alias("problem"),
    )
