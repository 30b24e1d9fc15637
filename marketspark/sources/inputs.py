"""Read the input tables with their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.schemas import INPUT_TABLES


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory. Columns are matched by name."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_input_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` using the schema of ``table_name``."""
    return spark.readStream.schema(INPUT_TABLES[table_name]).parquet(landing_dir)


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as a run summary or model weights. Omitted fields are null.

    Unlike ``createDataFrame``, this starts no Python workers and lets the planner see that the table is small.
    """
    records_col = F.from_json(
        F.lit(json.dumps(list(records), default=str)),
        f"ARRAY<STRUCT<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(records_col))
