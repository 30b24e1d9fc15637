"""Tests for physical plan properties that determine performance on large tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from marketspark.models import markov
from marketspark.models.registry import with_activation
from marketspark.operators import calendar, keyed
from marketspark.operators.backtest import crossover
from marketspark.operators.features import with_features
from marketspark.operators.joins import lookup_join
from marketspark.operators.ranking import with_range_partition_id
from marketspark.queries.index import QUERIES
from marketspark.schemas import BAR_KEY
from marketspark.sources import catalog
from marketspark.sources.inputs import read_input
from tests.support import assert_results_equal, session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

SINGLE_SHUFFLE_QUERIES = """
    forward_fill forward_fill_capped daily_calendar first_value_fill gap_report clean_table_audit rolling_returns
    rolling_volatility momentum time_split ma_crossover hit_rate drawdown markov_regimes markov_forecast walk_forward
    hmm_regimes suspected_splits swapped_open_close
""".split()

JOIN_QUERIES = """
    ticker_date_limits ignored_corrections point_in_time_features resolve_model_version fallback_scoring
    markov_recommend decision_outputs calibration regime_drift feature_drift correlate_requests decision_lineage
    frequent_request_keys_approx
""".split()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan(spark, folders):
    with session_settings(spark, NO_BROADCASTS):
        yield lambda name: get_query_plan(QUERIES[name](spark, folders["sample"]))


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_per_ticker_queries_shuffle_once(plan, name):
    assert extract_operators(plan(name)).count("Exchange") == 1


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_join_queries_use_equi_joins_and_no_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan(name)
    )


def test_unique_key_check_shuffles_once_without_hash_aggregation(plan):
    operators = extract_operators(plan("check_unique_key"))
    assert operators.count("Exchange") == 1 and not {
        "Expand",
        "HashAggregate",
        "ObjectHashAggregate",
    } & set(operators)


def test_single_feature_query_prunes_unused_columns_and_windows(plan):
    assert "ReadSchema: struct<ticker:string,date:date,close:decimal(12,4)>" in plan(
        "momentum"
    )
    assert extract_operators(plan("momentum")).count("Window") == 1


@pytest.mark.parametrize(
    "name",
    ["error_rate", "ingestion_log_report", "decode_model_replies", "predict_baseline"],
)
def test_json_is_parsed_once_per_row(plan, name):
    assert plan(name).count("parseJson") == 1


def test_per_ticker_operators_do_not_shuffle_bucketed_table(spark, folders, tmp_path):
    raw_df = read_input(spark, folders["awkward"], "raw_prices")
    catalog.publish_tables(
        spark, "bucketed", str(tmp_path), {"raw_prices": raw_df}, buckets=4
    )
    bucketed_df = spark.table("bucketed.raw_prices")
    for operator in (calendar.forward_fill, with_features, crossover, markov.forecast):
        assert "Exchange" not in extract_operators(
            get_query_plan(operator(bucketed_df))
        )
    assert_results_equal(with_features(bucketed_df), with_features(raw_df))


def test_small_insert_does_not_shuffle_target_table(spark, folders):
    target_df, batch_df = (
        read_input(spark, folders["sample"], name)
        for name in ("raw_prices", "clean_prices")
    )
    with session_settings(spark, NO_BROADCASTS):
        assert "Exchange" not in extract_operators(
            get_query_plan(
                keyed.filter_new_rows(batch_df, target_df, BAR_KEY, batch_rows=3000)
            )
        )
        assert "BroadcastExchange" not in extract_operators(
            get_query_plan(
                keyed.filter_new_rows(batch_df, target_df, BAR_KEY, batch_rows=10**9)
            )
        )


def test_activation_lookup_avoids_shuffle_or_falls_back_to_salted_key(spark, folders):
    tables = [
        read_input(spark, folders["sample"], name)
        for name in ("api_requests", "model_activations")
    ]
    with session_settings(spark, NO_BROADCASTS):
        broadcast_df = with_activation(*tables)
        salted_df = with_activation(*tables, max_broadcast=0)
        assert "hashpartitioning" not in get_query_plan(broadcast_df)
        assert re.search(
            r"hashpartitioning\(request_day#\d+, pmod", get_query_plan(salted_df)
        )
        assert_results_equal(salted_df, broadcast_df)


def test_surrounding_bars_lookup_limits_history_before_shuffle(spark, folders):
    stored_df, new_df = (
        read_input(spark, folders["sample"], name)
        for name in ("raw_prices", "clean_prices")
    )
    assert "20, Partial" in get_query_plan(
        calendar.get_surrounding_bars(stored_df, new_df, margin=20)
    )


def test_range_partitions_are_balanced_with_skewed_key_and_time(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "greatest(id, 10000) AS key", "0 AS time", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [
            row["count"]
            for row in with_range_partition_id(skewed_df, "key", "time", "id")
            .groupBy("_range")
            .count()
            .collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 6_000


def test_skew_join_optimization_applies_to_aggregated_lookup_table(spark):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    facts_df = spark.range(90_000, numPartitions=12).selectExpr(
        "IF(id < 30000, 0, id) AS key", "xxhash64(id) AS noise"
    )
    counts_df = spark.range(90_000).groupBy(F.expr("id DIV 2 AS key")).count()
    with session_settings(spark, NO_BROADCASTS | small_partition_conf):
        totals_df = lookup_join(facts_df, counts_df, ["key"]).agg(
            F.count("*"), F.sum("count"), F.max("noise")
        )
        assert totals_df.collect()[0][:2] == (90_000, 90_000)
        assert "skew=true" in get_query_plan(totals_df)
