"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from marketspark.operators import traffic
from marketspark.queries import logs, logs_sql, monitoring, monitoring_sql
from tests.support import rows, run_sql

DATASETS = ["sample", "awkward", "empty"]


def assert_rank_within_error(sorted_values, estimate, quantile, relative_error):
    assert (
        bisect_left(sorted_values, estimate - 1e-9)
        <= (quantile + relative_error) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate + 1e-9)
        >= (quantile - relative_error) * len(sorted_values) - 1
    )


@pytest.fixture(scope="module")
def many_requests(spark):
    """Return requests with more distinct IDs than a sketch holds and two frequent tickers (33% and just over 1%)."""
    return spark.range(90_000).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id > 80000)) AS received_at",
        "CASE WHEN id < 30000 THEN 'hot' WHEN id >= 89099 THEN ' warm' ELSE string(id) END AS ticker",
        "string(id) AS request_id",
    )


@pytest.mark.parametrize("data", DATASETS)
def test_daily_latency_percentiles(spark, folders, data):
    exact = rows(run_sql(folders[data], logs_sql.DAILY_LATENCIES))
    estimated = rows(logs.latency_percentiles_approx(spark, folders[data]))
    for (*group, count, p50, p95), (*expected_group, latencies) in zip(
        estimated, exact, strict=True
    ):
        assert (group, count) == (expected_group, len(latencies)) and {p50, p95} <= set(
            latencies
        )
        assert_rank_within_error(latencies, p50, 0.5, 0.01)
        assert_rank_within_error(latencies, p95, 0.95, 0.01)


@pytest.mark.parametrize("data", DATASETS)
def test_feature_deciles(spark, folders, data):
    train_sql = f"FROM ({monitoring_sql.FEATURE_VALUES}) WHERE date < '2024-07-01'"
    exact = dict(
        rows(
            run_sql(
                folders[data],
                f"SELECT feature, list(value ORDER BY value) {train_sql} GROUP BY 1",
            )
        )
    )
    estimated = rows(monitoring.feature_quantiles_approx(spark, folders[data]))
    assert [row[:3] for row in estimated] == [
        (name, k, len(values)) for name, values in exact.items() for k in range(1, 10)
    ]
    for feature, decile, _, value in estimated:
        assert_rank_within_error(exact[feature], value, decile / 10, 0.005)


@pytest.mark.parametrize("data", DATASETS)
def test_distinct_counts_are_exact_within_sketch_capacity(spark, folders, data):
    exact = rows(run_sql(folders[data], logs_sql.EXACT_DISTINCT_COUNTS))
    assert rows(logs.distinct_counts_approx(spark, folders[data])) == exact


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    many_requests,
):
    counts, counts_with_duplicates = (
        rows(
            traffic.approximate_distinct_keys(requests_df),
            "period",
            "approx_request_ids",
        )
        for requests_df in (
            many_requests,
            many_requests.union(many_requests).repartition(5),
        )
    )
    assert counts == counts_with_duplicates
    assert dict(counts) == pytest.approx(
        {"2025-01-01": 80_001, "2025-01-02": 9_999, "all": 90_000}, rel=0.03
    )


def test_frequent_keys_finds_value_just_above_threshold_regardless_of_row_order(
    many_requests,
):
    for requests_df in (many_requests, many_requests.orderBy(F.xxhash64("request_id"))):
        assert rows(traffic.frequent_keys(requests_df), "value", "approx_count") == [
            ("HOT", 30_000),
            ("WARM", 901),
        ]
