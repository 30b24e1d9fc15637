"""Tests for bootstrap, ingest and transform on small stores with manually verified results."""

import json
import math

import pytest

from marketspark.operators import quality
from marketspark.plans import ingest, workflows
from marketspark.plans.bootstrap import InvalidSeedError, bootstrap, create_default_seed
from marketspark.plans.features import build_features
from marketspark.plans.transform import TransformReceipt, transform
from marketspark.schemas import INGEST_REQUESTS_SCHEMA
from marketspark.sources.inputs import read_input
from marketspark.sources.request_logs import read_log_lines
from tests.support import (
    bar,
    bars,
    collect_closes,
    day,
    parse_timestamp,
    rows,
    table,
    make_vendor_bar,
    vendor_bars,
)

SEED_CLOSES = [
    ("AAPL", "2025-01-02", 192.3),
    ("AAPL", "2025-01-03", 193.6),
    ("MSFT", "2025-01-02", 378.9),
]


def make_ingest_requests(spark, *tickers):
    records = [
        (i, parse_timestamp("2025-06-20"), f"r{i}", ticker)
        for i, ticker in enumerate(tickers, 1)
    ]
    return table(spark, INGEST_REQUESTS_SCHEMA, records)


def test_bootstrap_is_idempotent_and_creates_empty_clean_table(spark, store):
    bootstrap(store, create_default_seed(spark))
    bootstrap(store, create_default_seed(spark))
    assert collect_closes(store.raw_prices.read()) == SEED_CLOSES
    assert store.clean_prices.exists() and store.clean_prices.read().isEmpty()


def test_bootstrap_rejects_invalid_seed_before_writing(spark, store):
    with pytest.raises(
        InvalidSeedError, match="B on 2025-01-02 breaks positive_volume"
    ):
        bootstrap(
            store,
            bars(
                spark, [bar("A", "2025-01-02", 1), bar("B", "2025-01-02", 1, volume=0)]
            ),
        )
    assert not store.raw_prices.exists() and not store.clean_prices.exists()


def test_constraints_apply_after_rounding(spark):
    close_high_low_open_volume = {
        "EQUAL": (5, 5, 5, 5, 1),
        "WIDE": (50, 11, 9, 10, 100),
        "HALF": (10, 11, 9, 0.00005, 0.5),
        "TINY": (10, 11, 9, 0.00004, 100),
        "FLIP": (10, 9, 11, 10, 100),
        "NAN": (math.nan, 11, 9, 10, 100),
        "HUGE": (10, 1e8, 9, 10, 0.4),
    }
    records = [
        (1, row_no, ticker, day("2025-01-02"), *values)
        for row_no, (ticker, values) in enumerate(close_high_low_open_volume.items())
    ]
    assert rows(
        quality.rule_violations(vendor_bars(spark, records * 2)), "ticker", "rule"
    ) == [
        ("FLIP", "high_low"),
        ("HUGE", "not_null"),
        ("HUGE", "positive_volume"),
        ("NAN", "not_null"),
        ("TINY", "positive_prices"),
    ]


def test_ingest_writes_bars_receipts_and_logs_idempotently(spark, store):
    bootstrap(store, create_default_seed(spark))
    requests_df = make_ingest_requests(spark, " aapl", "bad", "none", " ")
    vendor_df = vendor_bars(
        spark,
        [
            make_vendor_bar(1, 1, "x", "2025-01-03", 1),
            make_vendor_bar(1, 2, "x", "2025-01-04", 200),
            make_vendor_bar(1, 3, "x", "2025-01-04", 300),
            make_vendor_bar(1, 4, "x", "2020-06-19", -1),
            make_vendor_bar(2, 1, "x", "2025-01-02", 10),
            make_vendor_bar(2, 2, "x", "2025-01-03", 10, volume=0),
        ],
    )
    for _ in range(2):
        ingest.process_ingest_requests(store, requests_df, vendor_df)

    assert collect_closes(store.raw_prices.read()) == sorted(
        [*SEED_CLOSES, ("AAPL", "2025-01-04", 200)]
    )
    assert rows(store.ingest_receipts.read()) == [
        (1, "AAPL", "success", 200, 3, 1),
        (2, "BAD", "invalid", 500, 0, 0),
        (3, "NONE", "no_data", 500, 0, 0),
        (4, "", "ticker_required", 400, 0, 0),
    ]
    invalid_log, no_data_log, success_log = (
        line for (line,) in rows(read_log_lines(spark, store.logs_path), "line")
    )
    assert invalid_log == "Ingestion failed for BAD: invalid bars: positive_volume"
    assert no_data_log == "Ingestion failed for NONE: no data found for ticker"
    assert json.loads(success_log) == {
        "request_id": "r1",
        "ticker": "AAPL",
        "status_code": 200,
        "rows_ingested": 3,
        "path": "/ingest",
        "method": "POST",
        "service": "ingestion",
    }


def test_transform_counts_filled_days_and_preserves_unmatched_rows(spark, store):
    store.raw_prices.replace(
        bars(spark, [bar("A", "2025-01-03", 2), bar("A", "2025-01-06", 3)])
    )
    store.clean_prices.replace(
        bars(spark, [bar("A", "2025-01-04", 9), bar("A", "2025-01-07", 9)])
    )
    assert transform(store) == TransformReceipt("success", 4, 3, 1, 5)
    assert transform(store) == TransformReceipt("success", 4, 0, 4, 5)
    assert [close for _, _, close in collect_closes(store.clean_prices.read())] == [
        2,
        2,
        2,
        3,
        9,
    ]


def test_quarantine_preserves_original_values_and_is_idempotent(spark, store):
    vendor_df = vendor_bars(
        spark,
        [
            make_vendor_bar(1, 1, "A", "2025-01-02", 7),
            *[make_vendor_bar(1, 2, "A", None, 4e-5)] * 2,
        ],
    )
    for _ in range(2):
        ingest.ingest_valid_bars(store, vendor_df)
    assert collect_closes(store.raw_prices.read()) == [("A", "2025-01-02", 7)]
    assert rows(store.quarantine.read(), "close", "broken_rules") == [
        (4e-5, ["not_null", "positive_prices"])
    ]


def test_corrections_propagate_to_forward_filled_rows_and_features(spark, store):
    store.raw_prices.replace(
        bars(spark, [bar("A", "2025-01-03", 2), bar("A", "2025-01-05", 3)])
    )
    transform(store)
    build_features(store)
    corrections_df = vendor_bars(
        spark, [make_vendor_bar(i, 1, "A", "2025-01-03", 8 - i) for i in (1, 2, 9)]
    )
    ingest.apply_corrections(store, corrections_df)
    workflows.refresh_derived_tables(store)
    assert [close for _, _, close in collect_closes(store.clean_prices.read())] == [
        6,
        6,
        3,
    ]
    assert rows(store.features.read(), "return_1d") == [(None,), (-0.5,)]


def test_update_also_processes_rows_loaded_by_other_jobs(spark, store):
    def make_download(ingest_id):
        return vendor_bars(
            spark,
            [
                make_vendor_bar(
                    ingest_id, 1, "A", f"2025-01-0{2 * ingest_id + 1}", ingest_id + 1
                )
            ],
        )

    bootstrap(
        store, bars(spark, [bar("A", "2025-01-01", 1), bar("SEEDED", "2025-01-01", 9)])
    )
    workflows.daily_update(store, make_download(1))
    ingest.load_downloads(store, make_download(2))
    version = store.clean_prices.version()
    workflows.daily_update(store, make_download(3))
    assert [
        close
        for _, _, close in collect_closes(store.clean_prices.written_since(version))
    ] == [2, 3, 3, 4]

    ingest.load_downloads(store, make_download(4))
    store.raw_prices.compact()
    workflows.refresh_derived_tables(store)
    assert [close for _, _, close in collect_closes(store.clean_prices.read())] == [
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
        9,
    ]


def test_rejected_documents_are_quarantined_with_reason(spark, store, folders):
    ingest.ingest_documents(
        store, read_input(spark, folders["awkward"], "vendor_documents")
    )
    reasons = {reason for (reason,) in rows(store.rejected_documents.read(), "reason")}
    rule_violations = {"not_null", "not_null,positive_prices,positive_volume"}
    assert reasons == {"not_a_json_object", "no_symbol", "no_days", *rule_violations}
    assert ("TWICE", "2025-01-02", 3) in collect_closes(store.raw_prices.read())
