"""Read vendor download files from landing directories."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.downloads import clean_ingest_requests, tag_with_requests
from marketspark.operators.quality import coerce_types
from marketspark.schemas import BAR_COLUMNS, VENDOR_ROW_KEY

LAYOUTS = ("csv", "json", "parquet", "headerless_csv")

# The vendor's column names and types, in the column order of headerless files.
VENDOR_COLUMNS = {
    "ingest_id": "BIGINT",
    "row_no": "BIGINT",
    "Date": "DATE",
    "Open": "DOUBLE",
    "High": "DOUBLE",
    "Low": "DOUBLE",
    "Close": "DOUBLE",
    "Volume": "DOUBLE",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in VENDOR_COLUMNS.items())


def read_vendor_files(
    spark: SparkSession, sources: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read ``sources``, given as ``(layout, path)`` pairs, into vendor bars without a ticker column.

    Columns are matched by name whenever the file has column names, because vendors order open and close
    differently and no constraint would detect a swap. Unparseable values become null. A row without a valid
    ``ingest_id`` and ``row_no`` fails the job, since there is no way to tell which download is incomplete.
    """
    return reduce(
        DataFrame.unionByName,
        (_read_layout(spark, layout, path) for layout, path in sources),
    )


def to_daily_bars(vendor_bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Deduplicate downloaded rows and cast them to typed bars, taking the ticker from each row's ingest request."""
    tagged = tag_with_requests(vendor_bars, clean_ingest_requests(requests))
    return coerce_types(tagged.dropDuplicates(list(VENDOR_ROW_KEY))).select(
        *VENDOR_ROW_KEY, *BAR_COLUMNS
    )


def _read_layout(spark: SparkSession, layout: str, path: str) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; expected one of {', '.join(LAYOUTS)}"
        )
    if layout == "csv":
        df = _read_csv_by_name(spark, path)
    else:
        df = (
            spark.read.schema(_SCHEMA)
            .format(layout.removeprefix("headerless_"))
            .load(path)
        )
    missing_key_error = F.raise_error(
        F.lit(f"A line in {path} has no readable ingest_id and row_no")
    )
    renamed = df.select(*(F.col(name).alias(name.lower()) for name in VENDOR_COLUMNS))
    return renamed.withColumns(
        {name: F.coalesce(name, missing_key_error) for name in VENDOR_ROW_KEY}
    )


def _read_csv_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the declared column types, ordering the schema to match the header.

    Spark applies a CSV schema by position even if there is a header. With ``enforceSchema=False`` it validates
    every file's header, so a file with a different column order fails the job instead of swapping columns.
    """
    header = spark.read.csv(path, header=True).columns or list(VENDOR_COLUMNS)
    column_types = {
        name.lower(): data_type for name, data_type in VENDOR_COLUMNS.items()
    }
    schema = ", ".join(
        f"`{name}` {column_types.get(name.lower(), 'STRING')}" for name in header
    )
    return spark.read.csv(path, schema, header=True, enforceSchema=False)
