"""Late data, duplicate delivery and micro-batch boundaries in the streaming jobs. The log lines are synthetic."""

import datetime
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketspark.operators.ranking import split_into_ordered_batches
from marketspark.plans.ingest import load_downloads
from marketspark.schemas import INPUT_TABLES
from marketspark.sources.inputs import read_input
from marketspark.streaming import bars, serving, traffic
from marketspark.streaming.runner import pack_tables
from tests.support import (
    make_api_request,
    bar,
    collect_closes,
    day,
    parse_timestamp,
    rows,
    series,
    table,
    make_vendor_bar,
    vendor_bars,
)


def replay(job, *batches):
    job.replay(
        table(job.store.spark, INPUT_TABLES[job.table], records) for records in batches
    )


def make_log_line(
    line_id, service, offset_seconds, logged_at="2025/01/06 10:00:00", status_code=200
):
    fields = {
        "request_id": "r",
        "ticker": "A",
        "path": "/recommendation",
        "status_code": status_code,
        "latency_ms": 4,
    }
    collected_at = parse_timestamp("2025-01-06 10:00") + datetime.timedelta(
        seconds=offset_seconds
    )
    return (
        line_id,
        collected_at,
        service,
        f"{logged_at} " * (service == "api") + json.dumps(fields),
    )


def test_ingest_accepts_late_bars_and_quarantines_invalid_downloads(store):
    initial = [make_vendor_bar(1, 1, "A", "2025-01-02", 1)]
    late = [
        make_vendor_bar(2, 1, "A", "2025-01-02", 2),
        make_vendor_bar(2, 2, "A", "1990-01-02", 2),
    ]
    invalid = [
        make_vendor_bar(3, 1, "B", "2025-01-02", 3),
        make_vendor_bar(3, 2, "B", None, 3),
    ]
    one_row_per_file = vendor_bars(
        store.spark, initial + late + invalid
    ).repartitionByRange(5, "ingest_id", "row_no")
    bars.ingest_job(store).replay([vendor_bars(store.spark, initial), one_row_per_file])
    assert collect_closes(store.raw_prices.read()) == [
        ("A", "1990-01-02", 2),
        ("A", "2025-01-02", 1),
    ]
    assert rows(store.rejected_downloads.read()) == [(3, "not_null")]


@pytest.mark.parametrize(
    "make_job", [bars.transform_job, bars.retraining_job, bars.latest_features_job]
)
def test_invalid_bar_fails_stream_before_any_write(store, make_job):
    with pytest.raises(
        StreamingQueryException, match="bar of A on 2024-01-02 breaks positive_prices"
    ):
        replay(make_job(store), series("A", [1, 0]))
    assert not store.contents()


def test_retraining_versions_only_updated_tickers_and_retains_old_versions(store):
    replay(
        bars.retraining_job(store),
        series("A", [5] * 7) + series("B", [5] * 7),
        [bar("A", "2023-01-01", 5)],
    )
    self_transitions = store.ticker_models.read().filter(
        "from_regime = 'sideways' AND to_regime = 'sideways'"
    )
    assert rows(self_transitions, "ticker", "version", "n_transitions") == [
        ("A", 0, 1),
        ("A", 1, 2),
        ("B", 0, 1),
    ]


def test_inference_deduplicates_requests_and_sees_newly_ingested_tickers(
    spark, store, tmp_path
):
    job = serving.inference_job(store)
    landing_dir = str(tmp_path / "landing")

    def write_requests(*requests):
        job.land(
            table(spark, INPUT_TABLES[job.table], requests).coalesce(1), landing_dir
        )

    load_downloads(
        store, vendor_bars(spark, [make_vendor_bar(1, 1, "A", "2025-01-02", 1)])
    )
    write_requests(make_api_request(1, "a"), make_api_request(2, "b"))
    query = job.start(landing_dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        load_downloads(
            store, vendor_bars(spark, [make_vendor_bar(2, 1, "B", "2025-01-02", 1)])
        )
        write_requests(make_api_request(2, "b"), make_api_request(3, "b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.responses.read(), "request_no", "status_code") == [
        (1, 200),
        (2, 404),
        (3, 200),
    ]
    assert (
        spark.read.text(store.json_responses_path, recursiveFileLookup=True).count()
        == 3
    )
    assert all(
        file.endswith(".parquet") for file in store.responses.read().inputFiles()
    )


def test_serving_requires_successful_ingest_at_or_before_request_time(spark, store):
    requested_at = parse_timestamp("2025-01-06 10:00")
    ingests = [
        (1, requested_at, None, "tied"),
        (2, parse_timestamp("2025-01-06 10:01"), None, "later"),
        (3, requested_at, None, "bad"),
    ]
    downloads = [
        make_vendor_bar(ingest_id, 1, "x", "2025-01-02", price)
        for ingest_id, price in ((1, 5), (2, 5), (3, -5))
    ]
    requests = [
        make_api_request(request_no, ticker)
        for request_no, ticker in enumerate(["tied", "later", "bad"])
    ]
    inputs = {"ingest_requests": ingests, "api_requests": requests}
    job = serving.ingest_and_serve_job(store, lambda: vendor_bars(spark, downloads))
    job.replay(
        [
            pack_tables(
                {
                    name: table(spark, INPUT_TABLES[name], records)
                    for name, records in inputs.items()
                }
            )
        ]
    )
    responses = rows(
        store.responses.read(with_origin=True),
        "ticker",
        "status_code",
        "last_ingest_at",
    )
    assert responses == [
        ("BAD", 404, None),
        ("LATER", 404, None),
        ("TIED", 200, requested_at),
    ]
    assert rows(store.raw_prices.read(), "ticker") == [("LATER",), ("TIED",)]


def test_latest_features_deduplicates_redelivered_bars(store):
    history = series("A", range(1, 31))
    replay(bars.latest_features_job(store), history[:25] * 2, history)
    assert rows(store.latest_features.read(), "n_bars", "momentum_14d") == [(30, 14)]


@pytest.mark.parametrize(
    "arrival", ["length(log_name)", "bigint(TIMESTAMP_NTZ '2026-01-01' - collected_at)"]
)
def test_log_health_counts_all_lines_when_batched_by_service_or_newest_first(
    spark, store, folders, arrival
):
    lines = read_input(spark, folders["sample"], "service_logs")
    traffic.log_health_job(store).replay(
        split_into_ordered_batches(lines, F.expr(arrival), 3)
    )
    assert rows(store.log_health.read().agg(F.sum("n_lines"))) == rows(
        lines.agg(F.count_distinct("line_id"))
    )


def test_very_late_log_line_is_counted_once_in_its_event_time_hour(store):
    on_time = make_log_line(1, "api", 0)
    much_later = make_log_line(2, "api", 10**8, "2028/03/08 19:00:00")
    late = make_log_line(3, "api", 10**8, status_code=502)
    replay(traffic.request_metrics_job(store), [on_time, much_later], [on_time, late])
    hourly_metrics = rows(
        store.request_metrics.read(), "hour_start", "n_requests", "error_rate"
    )
    assert hourly_metrics == [
        (parse_timestamp("2025-01-06 10:00"), 2, 0.5),
        (parse_timestamp("2028-03-08 19:00"), 1, 0),
    ]


def test_redelivered_prediction_is_counted_once_per_sliding_window(store):
    bull = (1, "active", parse_timestamp("2025-01-10"), "A", "v1", (0.8, 0.1, 0.1))
    late_bear = (2, "active", parse_timestamp("2025-01-09"), "A", "v1", (0.2, 0.6, 0.2))
    replay(traffic.regime_mix_job(store, period_days=2), [bull], [bull, late_bear])
    regime_counts = rows(store.regime_mix.read(), "period_start", "n_bull", "n_bear")
    assert regime_counts == [
        (day("2025-01-08"), 0, 1),
        (day("2025-01-09"), 1, 1),
        (day("2025-01-10"), 1, 0),
    ]


def test_trace_join_waits_for_nearest_match_and_evicts_old_state(store):
    first_batch = [make_log_line(1, "model", 0), make_log_line(2, "api", 50)]
    second_batch = [
        make_log_line(3, "model", 60),
        make_log_line(4, "model", 939),
        make_log_line(5, "api", 1000),
    ]
    replay(traffic.request_traces_job(store), first_batch, second_batch)
    assert rows(store.request_traces.read(), "line_id", "model_line_id") == [(2, 3)]
    assert rows(store.open_trace_records.read(), "line_id") == [(4,), (5,)]
    traffic.flush_open_traces(store)
    assert rows(store.request_traces.read(), "line_id", "model_line_id") == [
        (2, 3),
        (5, None),
    ]
