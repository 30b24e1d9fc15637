"""Tests for vendor files, logs, databases, the catalog and the checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from marketspark.plans.serve import recommend
from marketspark.schemas import API_REQUESTS_SCHEMA, BAR_COLUMNS, INGEST_REQUESTS_SCHEMA
from marketspark.session import cached, materialize, get_checkpoint_dir
from marketspark.sources import catalog
from marketspark.sources.request_logs import parse_log_lines, read_log_lines
from marketspark.sources.vendor_documents import flatten_documents, read_document_files
from marketspark.sources.vendor_files import to_daily_bars, read_vendor_files
from tests.support import (
    make_api_request,
    bars,
    day,
    parse_timestamp,
    rows,
    series,
    table,
)


def land(folder, **files):
    folder.mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_text(content)
    return str(folder)


def test_all_file_formats_parse_to_same_bar(spark, tmp_path):
    json_record = {
        "Date": "2025-01-02",
        "Close": 11,
        "High": 12,
        "Low": 9,
        "Open": 10,
        "Volume": 500,
    }
    header = "Date,Close,Note,High,Low,Open,Volume,row_no,ingest_id\n"
    schema = "Close DOUBLE, High DOUBLE, Low DOUBLE, Open DOUBLE, Volume DOUBLE, Date DATE, ingest_id LONG, row_no LONG"
    table(spark, schema, [(11, 12, 9, 10, 500, day("2025-01-02"), 4, 1)]).write.parquet(
        str(tmp_path / "d")
    )
    sources = [
        (
            "csv",
            land(
                tmp_path / "a",
                one=header + '2025-01-02,11,"late, revised",12,9,10,500,1,1\n',
            ),
        ),
        (
            "headerless_csv",
            land(
                tmp_path / "b",
                one="2,1,2025-01-02,10,12,9,11,500\n5,1,2025-01-02,1,1,1,1,1\n",
            ),
        ),
        (
            "json",
            land(
                tmp_path / "c",
                one=json.dumps(json_record | {"ingest_id": 3, "row_no": 1}),
            ),
        ),
        ("parquet", str(tmp_path / "d")),
    ]
    requests_df = table(
        spark,
        INGEST_REQUESTS_SCHEMA,
        [
            (ingest_id, parse_timestamp("2025-06-20"), None, " demo")
            for ingest_id in range(1, 5)
        ],
    )
    expected = [
        (ingest_id, 1, "DEMO", day("2025-01-02"), 10, 12, 9, 11, 500)
        for ingest_id in range(1, 5)
    ]
    assert (
        rows(to_daily_bars(read_vendor_files(spark, sources), requests_df)) == expected
    )


def test_inconsistent_csv_column_order_raises(spark, tmp_path):
    line = "\n1,1,2025-01-02,10,12,9,11,500\n"
    folder = land(
        tmp_path / "mixed",
        one="ingest_id,row_no,Date,Open,High,Low,Close,Volume" + line,
        two="ingest_id,row_no,Date,Close,High,Low,Open,Volume" + line,
    )
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_vendor_files(spark, [("csv", folder)]).collect()


def test_record_without_ingest_id_raises(spark, tmp_path):
    # The second line is intentionally truncated.
    folder = land(
        tmp_path / "cut", one='{"ingest_id": 1, "row_no": 1}\n{"Date": "2025-01-0'
    )
    requests_df = table(
        spark, INGEST_REQUESTS_SCHEMA, [(1, parse_timestamp("2025-06-20"), None, "A")]
    )
    with pytest.raises(PySparkException, match="no readable ingest_id"):
        to_daily_bars(
            read_vendor_files(spark, [("json", folder)]), requests_df
        ).collect()


def test_reads_single_line_and_multiline_json_documents(spark, tmp_path):
    values = {
        "1. open": "10",
        "2. high": "12",
        "3. low": "9",
        "4. close": "11",
        "5. volume": "500",
    }
    document = {
        "Meta Data": {"2. Symbol": "demo"},
        "Time Series (Daily)": {"2025-01-02": values},
    }
    folder = land(
        tmp_path / "documents",
        **{"7.json": json.dumps(document), "8.json": json.dumps(document, indent=2)},
    )
    actual = rows(
        flatten_documents(read_document_files(spark, folder)),
        "document_id",
        *BAR_COLUMNS,
    )
    assert actual == [
        (document_id, "DEMO", day("2025-01-02"), 10, 12, 9, 11, 500)
        for document_id in (7, 8)
    ]
    with pytest.raises(PySparkException, match="found demo.json"):
        read_document_files(
            spark, land(tmp_path / "misnamed", **{"demo.json": "{}"})
        ).collect()


def test_parses_native_service_logs(spark, tmp_path):
    # These log lines are synthetic test data.
    land(
        tmp_path / "logs" / "api",
        log='2025/01/06 09:59:59 started\n2025/01/06 10:00:00 {"request_id":"r1"}\n',
    )
    land(tmp_path / "logs" / "model", log='{"request_id": "r1"}\n{"request_id": "r\n')
    parsed_df = parse_log_lines(read_log_lines(spark, str(tmp_path / "logs")))
    assert rows(parsed_df, "service", "logged_at", "request_id", "message") == [
        ("api", parse_timestamp("2025-01-06 09:59:59"), None, "started"),
        ("api", parse_timestamp("2025-01-06 10:00:00"), "r1", None),
        ("model", None, None, '{"request_id": "r'),
        ("model", None, "r1", None),
    ]


def test_logs_are_appended_in_service_specific_format(spark, store, tmp_path):
    for request_no in (1, 2, 2):
        requests_df = table(
            spark,
            API_REQUESTS_SCHEMA,
            [make_api_request(request_no, "a", 'say "hi"\\')],
        )
        recommend(store, requests_df, raw=bars(spark, series("A", [1])))

    def read_service_logs(service):
        return [
            line
            for file in tmp_path.rglob(f"*={service}/*/part-*")
            for line in file.read_text().splitlines()
        ]

    common_fields = {
        "request_id": 'say "hi"\\',
        "ticker": "A",
        "model_version": "v0.1.0",
        "status_code": 200,
    }
    api_record = common_fields | {
        "latency_ms": 12,
        "path": "/recommendation",
        "method": "GET",
        "service": "api",
    }
    model_record = common_fields | {
        "path": "/predict",
        "method": "POST",
        "service": "model",
    }
    assert [
        (line[:20], json.loads(line[20:])) for line in read_service_logs("api")
    ] == [("2025/01/06 10:00:00 ", api_record)] * 2
    assert [json.loads(line) for line in read_service_logs("model")] == [
        model_record
    ] * 2


def test_inventory_lists_catalog_tables_and_ignores_temp_views(spark, tmp_path):
    def get_inventory():
        return rows(
            catalog.count_table_rows(
                spark, catalog.load_schema_tables(spark, "explored")
            )
        )

    prices_df = bars(spark, series("A", [1, 2]))
    prices_df.createOrReplaceTempView("passing_view")
    catalog.publish_tables(spark, "explored", str(tmp_path / "it's here"), {})
    assert get_inventory() == []
    prices_df.write.saveAsTable("explored.Added_Later")
    assert get_inventory() == [("added_later", 2, False, 1)]


def test_preview_returns_all_rows_of_small_table(spark):
    prices = series("A", [1, 2])
    assert (
        rows(
            catalog.preview_tables(
                {"short": bars(spark, prices), "empty": bars(spark, [])}
            ),
            *BAR_COLUMNS,
        )
        == prices
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(spark.conf.get("spark.checkpoint.dir")).as_uri() in file for file in files
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_nested_cache_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(5)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
