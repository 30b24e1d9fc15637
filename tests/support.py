"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import importlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark.schemas import BARS_SCHEMA, INPUT_TABLES, VENDOR_BARS_SCHEMA

day = datetime.date.fromisoformat
parse_timestamp = datetime.datetime.fromisoformat


def make_arrow_table(schema: str, records: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, record, strict=True)) for record in records], fields
    )


def table(spark: SparkSession, schema: str, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], records), folder / f"{name}.parquet"
        )
    return str(folder)


def bar(
    ticker: str, date: str | datetime.date, price: object, volume: int = 100
) -> tuple:
    """Build a ``BARS_SCHEMA`` record with all OHLC prices set to ``price``."""
    return (ticker, day(str(date)), *[Decimal(str(price))] * 4, volume)


def make_vendor_bar(
    ingest_id: int,
    row_no: int,
    ticker: str,
    date: str | None,
    price: float,
    volume: float = 100,
) -> tuple:
    """Build a ``VENDOR_BARS_SCHEMA`` record with all OHLC prices set to ``price``."""
    return (
        ingest_id,
        row_no,
        ticker,
        date and day(str(date)),
        *[float(price)] * 4,
        float(volume),
    )


def series(
    ticker: str, prices: Iterable[object], start: str = "2024-01-01"
) -> list[tuple]:
    """Build one bar per price on consecutive days from ``start``."""
    return [
        bar(ticker, day(start) + datetime.timedelta(offset), price)
        for offset, price in enumerate(prices)
    ]


def bars(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return table(spark, BARS_SCHEMA, records)


def vendor_bars(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return table(spark, VENDOR_BARS_SCHEMA, records)


def make_api_request(
    request_no: int, ticker: str | None, request_id: str | None = "id"
) -> tuple:
    return (
        request_no,
        parse_timestamp("2025-01-06 10:00:00"),
        parse_timestamp("2025-01-06 10:00:00.0129"),
        request_id,
        ticker,
        None,
        "GET",
    )


def collect_closes(prices_df: DataFrame) -> list[tuple[str, str, float]]:
    """Collect sorted (ticker, date, close) tuples, using strings and floats to keep assertions short."""
    return [
        (ticker, str(date), float(close))
        for ticker, date, close in rows(prices_df, "ticker", "date", "close")
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples. Float columns are compared last so rounding errors do not affect the order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [result[name].to_pylist() for name in columns or result.column_names]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(is_float, range(len(row)), row, strict=True))
        return [(value is not None, value) for _, _, value in cells]

    is_float = [any(isinstance(value, float) for value in column) for column in values]
    return sorted(zip(*values, strict=True), key=sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, comparing floats to nine significant digits."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in side.schema]
        for side in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(rows(actual), rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override config values on the shared Spark session."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def run_cases_together(
    request: pytest.FixtureRequest, case: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Run ``case`` concurrently for the module's selected test parameters, and yield a function that awaits one result.

    Spark jobs on small tables leave most cores idle, so running them concurrently speeds up the suite.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    futures = {
        frozenset(params.items()): pool.submit(case, **params)
        for params in selected_params
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for a built-in query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
