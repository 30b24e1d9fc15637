"""Publish tables to the Spark catalog and inspect their contents."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marketspark.operators.ranking import with_running_total
from marketspark.schemas import BAR_KEY


def publish_tables(
    spark: SparkSession,
    schema_name: str,
    location: str,
    tables: Mapping[str, DataFrame],
    buckets: int | None = None,
) -> None:
    """Create a new catalog schema at ``location`` and save ``tables`` in it for SQL access.

    If ``buckets`` is set, daily series are bucketed by ticker. Forward fills, features, signals and Markov models
    then run on the published tables without a shuffle.
    """
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA {_quote_identifier(schema_name)} LOCATION '{escaped_location}'"
    )
    for name, df in tables.items():
        writer = df.write
        if buckets and set(BAR_KEY) <= set(df.columns):
            writer = (
                df.repartition(buckets, "ticker")
                .write.bucketBy(buckets, "ticker")
                .sortBy(*BAR_KEY)
            )
        writer.format("parquet").saveAsTable(
            f"{_quote_identifier(schema_name)}.{_quote_identifier(name)}"
        )


def load_schema_tables(spark: SparkSession, schema_name: str) -> dict[str, DataFrame]:
    """Return the tables in a catalog schema, keyed by lowercase name. Temporary views are excluded."""
    table_rows = (
        spark.sql(f"SHOW TABLES IN {_quote_identifier(schema_name)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return {
        row.tableName.lower(): spark.table(
            f"{_quote_identifier(schema_name)}.{_quote_identifier(row.tableName)}"
        )
        for row in table_rows
    }


def count_table_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, an ``is_empty`` flag and the total number of tables."""
    if tables:
        counts_df = _union_per_table(
            tables, lambda df: df.agg(F.count("*").alias("n_rows"))
        )
    else:
        counts_df = spark.createDataFrame([], "table_name STRING, n_rows BIGINT")
    return counts_df.withColumns(
        {"is_empty": F.col("n_rows") == 0, "n_tables": F.lit(len(tables))}
    )


def preview_tables(tables: Mapping[str, DataFrame], num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from each table, numbered from 1 in ``preview_no``."""

    def preview_table(df: DataFrame) -> DataFrame:
        # Collecting stops as soon as enough rows are read, whereas a limit inside a larger plan would open every file.
        arrow_table = df.limit(num_rows).toArrow()
        row_numbers = pa.array(range(1, arrow_table.num_rows + 1), pa.int32())
        schema = StructType([StructField("preview_no", IntegerType()), *df.schema])
        return df.sparkSession.createDataFrame(
            arrow_table.add_column(0, "preview_no", row_numbers), schema
        )

    return _union_per_table(tables, preview_table)


def get_distinct_tickers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct tickers in each table."""
    return _union_per_table(tables, lambda df: df.select("ticker")).distinct()


def count_distinct_tickers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact number of distinct tickers in each table."""
    return _union_per_table(
        tables, lambda df: df.agg(F.count_distinct("ticker").alias("n_tickers"))
    )


def rank_tickers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's distinct tickers with their ``sort_position`` in binary sort order and the ticker count."""
    ranked_df = with_running_total(
        get_distinct_tickers(tables), ["table_name"], "ticker", F.lit(1)
    )
    return ranked_df.withColumnsRenamed(
        {"running_total": "sort_position", "group_total": "n_tickers"}
    )


def _union_per_table(
    tables: Mapping[str, DataFrame], transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    result_dfs = (
        transform_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
