"""Tests for the logistic and tree models: held-out accuracy, data leakage and artifacts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS, REGIMES
from marketspark.models import linear, tree
from marketspark.operators.features import MODEL_FEATURES, build_labelled_examples
from marketspark.plans import train
from marketspark.queries import regimes
from marketspark.queries.common import TEST_START
from marketspark.queries.regimes_sql import LABELLED_EXAMPLES
from marketspark.sources.inputs import read_input
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    bars,
    day,
    rows,
    run_sql,
    series,
    write_tables,
)

HELD_OUT_QUERIES = [regimes.logistic_regimes, regimes.tree_regimes]


def one_hot(labels):
    return np.array(
        [[label == regime for regime in REGIMES] for label in labels], float
    )


def brier(probabilities, labels):
    return ((probabilities - one_hot(labels)) ** 2).sum(axis=1).mean()


def get_labelled_keys(pdf):
    return sorted(zip(pdf.ticker, pdf.date, pdf.actual, strict=True))


def get_probabilities(scored):
    probabilities = scored[list(PROBABILITY_COLUMNS)].to_numpy()
    assert probabilities.min() >= 0 and np.allclose(probabilities.sum(axis=1), 1)
    return probabilities


@pytest.fixture(scope="module")
def examples(folders):
    return run_sql(folders["sample"], LABELLED_EXAMPLES).to_pandas()


@pytest.mark.parametrize("query", HELD_OUT_QUERIES)
def test_held_out_predictions_outperform_class_priors(spark, folders, examples, query):
    scored = query(spark, folders["sample"]).toArrow().to_pandas()
    assert get_labelled_keys(scored) == get_labelled_keys(
        examples[examples.date >= TEST_START]
    )
    probabilities = get_probabilities(scored)
    assert list(scored.predicted) == [
        REGIMES[index] for index in probabilities.argmax(axis=1)
    ]
    priors = one_hot(examples.actual[examples.label_date < TEST_START]).mean(axis=0)
    assert brier(probabilities, scored.actual) <= 0.8 * brier(priors, scored.actual)


def test_yearly_folds_train_on_earlier_labels_and_outperform_class_priors(
    spark, folders, examples
):
    scored = (
        regimes.walk_forward_logistic(spark, folders["sample"]).toArrow().to_pandas()
    )
    train_labels = {
        year: examples.actual[examples.label_date < day(f"{year}-01-01")]
        for year in range(2019, 2026)
    }
    assert get_labelled_keys(scored) == get_labelled_keys(
        examples[[len(train_labels[date.year]) >= 200 for date in examples.date]]
    )
    assert list(scored.fold_year) == [date.year for date in scored.date]
    assert list(scored.n_train) == [
        len(train_labels[year]) for year in scored.fold_year
    ]

    large_folds = scored[scored.n_train >= 5000]
    priors = {
        year: one_hot(train_labels[year]).mean(axis=0)
        for year in set(large_folds.fold_year)
    }
    baseline_brier = brier(
        np.array([priors[year] for year in large_folds.fold_year]), large_folds.actual
    )
    assert (
        brier(get_probabilities(large_folds), large_folds.actual)
        <= 0.8 * baseline_brier
    )


@pytest.mark.parametrize("query", [*HELD_OUT_QUERIES, regimes.walk_forward_logistic])
def test_outliers_in_test_period_do_not_affect_other_predictions(
    spark, folders, tmp_path, query
):
    outliers = series("WILD", [1, 90_000_000, 500] * 20, "2025-02-01")
    outlier_folder = write_tables(
        tmp_path,
        {"raw_prices": [*outliers, *generate_edge_case_tables()["raw_prices"]]},
    )
    assert_results_equal(
        query(spark, outlier_folder).where("ticker != 'WILD'"),
        query(spark, folders["awkward"]),
    )


@pytest.mark.parametrize("query", [*HELD_OUT_QUERIES, regimes.walk_forward_logistic])
def test_returns_no_predictions_without_training_examples(spark, tmp_path, query):
    assert query(
        spark,
        write_tables(tmp_path, {"raw_prices": series("A", range(1, 60), "2024-07-01")}),
    ).isEmpty()


@pytest.mark.parametrize("query", HELD_OUT_QUERIES)
def test_trains_on_single_class_with_constant_features(spark, tmp_path, query):
    scored = (
        query(spark, write_tables(tmp_path, {"raw_prices": series("A", [5] * 200)}))
        .toArrow()
        .to_pandas()
    )
    assert (
        set(scored.predicted) == {"sideways"}
        and get_probabilities(scored)[:, 2].min() > 0.9
    )


@pytest.mark.parametrize("query", HELD_OUT_QUERIES)
def test_trains_on_single_example(spark, tmp_path, query):
    folder = write_tables(
        tmp_path, {"raw_prices": series("A", range(10, 40), "2024-06-09")}
    )
    assert len(get_probabilities(query(spark, folder).toArrow().to_pandas())) == 7


def test_seeded_tree_is_deterministic_regardless_of_partitioning(spark, store, folders):
    train_df = build_labelled_examples(
        read_input(spark, folders["sample"], "raw_prices")
    )
    first = train.train_tree(store, train_df, "one", seed=5)
    second = train.train_tree(store, train_df.repartition(3, "date"), "two", seed=5)
    assert first.data == second.data
    assert_results_equal(
        *(
            tree.score(train_df, train.load_tree(artifact))
            for artifact in (first, second)
        )
    )
    importances = first.details["feature_importances"]
    assert (
        tuple(importances) == MODEL_FEATURES
        and max(importances, key=importances.get) == "return_5d"
    )


def test_walk_forward_stores_window_and_metrics_per_fold(spark, store, folders):
    train.validate_logistic(
        store,
        build_labelled_examples(read_input(spark, folders["awkward"], "raw_prices")),
        "run",
    )
    folds = store.validation_folds.read().collect()
    assert folds and all(
        fold.train_start < fold.train_end < day(f"{fold.fold_year}-01-01")
        for fold in folds
    )
    assert all(fold.n_test > 0 and 0 < fold.brier < fold.prior_brier for fold in folds)


def test_infinite_logits_produce_one_hot_probabilities_instead_of_nan(spark):
    features_df = spark.range(1).select(
        *(F.lit(1e10).alias(name) for name in MODEL_FEATURES)
    )
    scored_df = linear.score(
        features_df,
        {"bull_weights": [0.0, 1e300, -1e299, 0.0], "bear_weights": [-1e300] * 4},
    )
    assert rows(scored_df, *PROBABILITY_COLUMNS) == [(1, 0, 0)]


def test_stored_version_is_never_overwritten(spark, store):
    artifact = train.train_markov(
        store, bars(spark, series("A", range(10, 30))), "v", day("2024-01-11")
    )
    assert (artifact.data.train_start, artifact.data.train_end) == (
        day("2024-01-01"),
        day("2024-01-10"),
    )
    other_prices_df = bars(spark, series("B", range(10, 30)))
    assert (
        train.train_markov(store, other_prices_df, "v", day("2025-01-01")) == artifact
    )
    assert set(rows(train.load_parameters(store, artifact), "ticker")) == {("A",)}
    with pytest.raises(ValueError, match="already taken"):
        train.train_hmm(store, other_prices_df, "v")
