"""Tests that incremental job I/O scales with batch size rather than store size."""

import uuid
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketspark.operators.calendar import forward_fill
from marketspark.operators.features import MODEL_FEATURES, with_features
from marketspark.plans import ingest, workflows
from marketspark.plans.derived import RECENT_BARS, recent_bars
from marketspark.plans.features import build_features
from marketspark.plans.transform import transform
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS
from marketspark.sources.inputs import read_input
from tests.support import (
    assert_results_equal,
    bar,
    bars,
    day,
    rows,
    series,
    session_settings,
    make_vendor_bar,
    vendor_bars,
)

N_TICKERS, N_BARS = 120, 300_000


def rows_read_by_stage(spark, job):
    """Run ``job`` and return each stage's input record count from Spark's stage metrics."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for info in jobs for stage_id in info.stageIds}
    read_counts = []
    for stage_id in stage_ids:
        # In a long session Spark evicts skipped stages immediately. They read no rows, so ignoring them is safe.
        with suppress(Py4JJavaError, PySparkException):
            read_counts.append(
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )
    assert any(read_counts)
    return read_counts


@pytest.fixture
def filled(spark, store):
    """Populate the store with bars on alternate days from 2011 to 2024-12-30 and build the derived tables."""
    price_exprs = (f"10 + id % 7 AS {name}" for name in PRICE_COLUMNS)
    date_expr = f"date_sub('2024-12-30', int(2 * (id DIV {N_TICKERS}))) AS date"
    history_df = spark.range(N_BARS, numPartitions=2).selectExpr(
        f"'T' || id % {N_TICKERS} AS ticker", date_expr, *price_exprs
    )
    store.raw_prices.replace(history_df.withColumn("volume", F.lit(1)))
    transform(store)
    build_features(store)
    return store


def measure_job_io(store, job):
    """Run ``job`` and return the counts of rows read, clean rows written and feature rows written."""
    versions = {
        table: table.version() for table in (store.clean_prices, store.features)
    }
    n_read = sum(rows_read_by_stage(store.spark, job))
    return n_read, *(
        table.written_since(version).count() for table, version in versions.items()
    )


def update(store, *records):
    return measure_job_io(
        store, lambda: workflows.daily_update(store, vendor_bars(store.spark, records))
    )


def assert_matches_full_build(store, predicate):
    raw_df = store.raw_prices.read()
    assert (
        forward_fill(raw_df)
        .select(*BAR_COLUMNS)
        .exceptAll(store.clean_prices.read())
        .isEmpty()
    )
    assert forward_fill(raw_df).count() == store.clean_prices.read().count()
    actual_df, expected_df = (
        df.select(*BAR_KEY, *MODEL_FEATURES)
        for df in (store.features.read(), with_features(raw_df))
    )
    assert_results_equal(actual_df.filter(predicate), expected_df.filter(predicate))


def test_incremental_updates_scale_with_batch_size_and_match_full_build(spark, filled):
    n_read, *write_counts = update(
        filled, make_vendor_bar(1, 1, "T5", "2024-12-31", 20)
    )
    assert n_read < N_BARS / 20 and write_counts == [1, 1]

    filled.raw_prices.compact()
    n_read, *write_counts = update(
        filled, make_vendor_bar(2, 1, "T6", "2024-12-31", 20)
    )
    assert n_read < N_BARS / 20 and write_counts == [1, 1]

    daily_bars = [
        make_vendor_bar(10 + i, 1, f"T{i}", "2025-01-01", 21) for i in range(N_TICKERS)
    ]
    late_bar = make_vendor_bar(3, 1, "T7", "2014-12-30", 9)
    bar_after_gap = make_vendor_bar(4, 1, "T8", "2027-01-01", 9)
    n_read, _, n_features = update(filled, *daily_bars, late_bar)
    assert n_read < N_BARS / 2 and n_features == N_TICKERS + 21
    n_read, *write_counts = update(filled, bar_after_gap)
    assert n_read < N_BARS / 5 and write_counts == [730, 1]

    backfill_df = vendor_bars(
        spark, [make_vendor_bar(5, i, "T9", f"2020-03-0{i}", 30) for i in range(1, 8)]
    )
    n_read, n_clean, n_features = measure_job_io(
        filled,
        lambda: workflows.backfill(
            filled, backfill_df, day("2020-03-01"), day("2020-03-07")
        ),
    )
    assert n_read < N_BARS / 5 and n_clean <= 4 and n_features <= 27

    assert_matches_full_build(
        filled, "ticker IN ('T5', 'T6', 'T7', 'T8', 'T9') OR date > '2024-12-01'"
    )


def test_updates_many_new_and_thinly_traded_tickers_without_scanning_history(filled):
    def make_daily_bars(first_id, prefix, date):
        return [
            make_vendor_bar(first_id + i, 1, f"{prefix}{i}", date, 21)
            for i in range(N_TICKERS)
        ]

    update(filled, *make_daily_bars(1000, "T", "2025-04-01"))
    n_read, _, n_features = update(
        filled,
        *make_daily_bars(2000, "T", "2025-07-01"),
        *make_daily_bars(0, "N", "2025-07-01"),
    )
    assert n_read < N_BARS / 20 and n_features == 2 * N_TICKERS

    # These future-dated bars evict the entire lookback window for T0's next bar from its recent bars.
    future_bars = series("T0", [5] * 70, "2026-01-01")
    update(
        filled,
        *(
            make_vendor_bar(3000, row_no, *record[:3])
            for row_no, record in enumerate(future_bars)
        ),
    )
    update(
        filled,
        *make_daily_bars(4000, "T", "2025-10-01"),
        *make_daily_bars(5000, "N", "2025-10-01"),
    )
    assert_matches_full_build(filled, "date > '2024-12-01'")


def test_refresh_skips_history_lookup_when_batch_affects_most_rows(spark, store):
    store.raw_prices.replace(
        bars(spark, [bar(f"T{i}", "2020-01-01", 1) for i in range(N_TICKERS)])
    )
    transform(store)
    new_bars = [
        record
        for i in range(N_TICKERS)
        for record in series(f"T{i}", range(2, 12), "2020-03-01")
    ]
    store.raw_prices.append(bars(spark, new_bars))
    workflows.refresh_derived_tables(store)
    assert not store.recent_bars.exists()
    assert_results_equal(
        store.clean_prices.read(),
        forward_fill(store.raw_prices.read()).select(*BAR_COLUMNS),
    )


def test_update_forward_fills_multi_year_gap(spark, store):
    store.raw_prices.replace(bars(spark, [bar("A", "2010-01-01", 1)]))
    transform(store)
    workflows.daily_update(
        store, vendor_bars(spark, [make_vendor_bar(1, 1, "A", "2020-01-01", 2)])
    )
    assert_results_equal(
        store.clean_prices.read(),
        forward_fill(store.raw_prices.read()).select(*BAR_COLUMNS),
    )


def test_small_insert_writes_one_file_regardless_of_partition_count(spark, store):
    store.raw_prices.create()
    version = store.raw_prices.version()
    with session_settings(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "false"}
    ):
        store.raw_prices.insert_new(
            bars(spark, series("A", range(1, 50))).dropDuplicates(list(BAR_KEY))
        )
    assert len(store.raw_prices.written_since(version).inputFiles()) == 1


def test_recent_bars_reflect_late_data_corrections_and_overwrites(spark, store):
    def collect_recent_closes():
        records = rows(recent_bars(store).select("ticker", "first_date", "bars.close"))
        return [
            (ticker, str(first_date), list(map(int, closes)))
            for ticker, first_date, closes in records
        ]

    store.raw_prices.append(bars(spark, [*series("A", [1] * 70), *series("B", [1, 2])]))
    assert collect_recent_closes() == [
        ("A", "2024-01-01", [1] * RECENT_BARS),
        ("B", "2024-01-01", [2, 1]),
    ]
    changes = [
        bar("A", "2020-01-01", 9),
        bar("B", "2024-01-02", 5),
        bar("B", "2023-12-31", 7),
    ]
    store.raw_prices.upsert(bars(spark, changes))
    assert collect_recent_closes() == [
        ("A", "2020-01-01", [1] * RECENT_BARS),
        ("B", "2023-12-31", [5, 1, 7]),
    ]
    store.raw_prices.replace(bars(spark, [bar("B", "2024-06-01", 3)]))
    assert collect_recent_closes() == [("B", "2024-06-01", [3])]


def test_ingest_scans_the_vendor_bars_twice(spark, store, folders):
    requests_df, vendor_df = (
        read_input(spark, folders["sample"], name)
        for name in ("ingest_requests", "vendor_bars")
    )
    store.raw_prices.replace(read_input(spark, folders["sample"], "raw_prices"))
    read_counts = rows_read_by_stage(
        spark, lambda: ingest.process_ingest_requests(store, requests_df, vendor_df)
    )
    n_vendor_rows = vendor_df.count()
    assert sum(n_rows >= n_vendor_rows for n_rows in read_counts) == 2
