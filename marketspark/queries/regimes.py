"""Training, scoring and validation queries for the regime models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS, predicted_regime
from marketspark.models import hmm, linear, markov, tree
from marketspark.operators.features import build_labelled_examples
from marketspark.operators.predictions import quality_metrics
from marketspark.plans import ingest, snapshots, train
from marketspark.queries.common import NEW_VERSION, TEST_START, create_scratch_store
from marketspark.schemas import BAR_KEY
from marketspark.sources.inputs import read_input, create_literal_df

_HOLDOUT_SCHEMA = "ticker STRING, date DATE, actual STRING, predicted STRING, p_bull DOUBLE, p_bear DOUBLE, p_sideways DOUBLE"


def markov_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's regime and the next-bar regime probabilities, based on its ticker's transitions to date."""
    return markov.running_probabilities(read_input(spark, folder, "raw_prices"))


def markov_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each ticker's regime probabilities 1, 5 and 20 bars ahead, plus its stationary distribution."""
    return markov.forecast(read_input(spark, folder, "raw_prices"))


def walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample predictions from a Markov model retrained at the start of each quarter."""
    return markov.quarterly_walk_forward(read_input(spark, folder, "raw_prices"))


def walk_forward_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Markov model's accuracy, Brier score and log loss for each quarterly walk-forward fold."""
    return (
        walk_forward(spark, folder)
        .groupBy("fold_start")
        .agg(F.count("*").alias("n_test"), *quality_metrics())
    )


def train_markov_model(
    spark: SparkSession, folder: str, cutoff: datetime.date = TEST_START
) -> DataFrame:
    """Fit per-ticker transition probabilities on bars before ``cutoff``, then save and reload the versioned model."""
    store = create_scratch_store(spark, folder)
    artifact = train.train_markov(
        store, read_input(spark, folder, "raw_prices"), NEW_VERSION, cutoff
    )
    model = train.load_parameters(store, artifact).drop("train_end")
    return model.select(F.lit(artifact.version).alias("model_version"), "*")


def retrain_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Take snapshots before and after applying vendor corrections, then train a Markov model on each."""
    store = create_scratch_store(spark, folder, "raw_prices")
    snapshots.take_snapshot(store, "s1")
    ingest.apply_corrections(store, read_input(spark, folder, "vendor_bars"))
    snapshots.take_snapshot(store, "s2")

    def train_and_load(snapshot_name: str) -> DataFrame:
        artifact = snapshots.train_from_snapshot(
            store, snapshot_name, f"{NEW_VERSION}-{snapshot_name}"
        )
        model = train.load_parameters(store, artifact).drop("train_end")
        return model.select(
            F.lit(artifact.data.data_snapshot).alias("data_snapshot"), "*"
        )

    return train_and_load("s1").unionByName(train_and_load("s2"))


def logistic_regimes(
    spark: SparkSession, folder: str, cutoff: datetime.date = TEST_START
) -> DataFrame:
    """Train a logistic model on bars before ``cutoff``, save and reload it, and score the holdout set."""
    store = create_scratch_store(spark, folder)
    raw_prices = read_input(spark, folder, "raw_prices")
    try:
        artifact = train.train_logistic(
            store,
            build_labelled_examples(raw_prices.filter(F.col("date") < cutoff)),
            NEW_VERSION,
        )
    except train.NoTrainingDataError:
        return create_literal_df(spark, [], _HOLDOUT_SCHEMA)
    return _get_holdout_predictions(
        linear.score(
            build_labelled_examples(raw_prices), train.load_weights(store, artifact)
        ),
        cutoff,
    )


def tree_regimes(
    spark: SparkSession, folder: str, cutoff: datetime.date = TEST_START, seed: int = 0
) -> DataFrame:
    """Train a decision tree on bars before ``cutoff``, save and reload it, and score the holdout set."""
    store = create_scratch_store(spark, folder)
    raw_prices = read_input(spark, folder, "raw_prices")
    try:
        artifact = train.train_tree(
            store,
            build_labelled_examples(raw_prices.filter(F.col("date") < cutoff)),
            NEW_VERSION,
            seed,
        )
    except train.NoTrainingDataError:
        return create_literal_df(spark, [], _HOLDOUT_SCHEMA)
    return _get_holdout_predictions(
        tree.score(build_labelled_examples(raw_prices), train.load_tree(artifact)),
        cutoff,
    )


def walk_forward_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample predictions from a logistic model retrained at the start of each year."""
    examples = build_labelled_examples(read_input(spark, folder, "raw_prices"))
    predictions = train.validate_logistic(
        create_scratch_store(spark, folder), examples, NEW_VERSION
    )
    return predictions.select(
        *BAR_KEY, "fold_year", "n_train", "actual", *PROBABILITY_COLUMNS
    )


def hmm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a three-state hidden Markov model per ticker with at least 100 returns and load the saved parameters."""
    store = create_scratch_store(spark, folder)
    return train.load_parameters(
        store,
        train.train_hmm(store, read_input(spark, folder, "raw_prices"), NEW_VERSION),
    )


def hmm_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute regime probabilities with the default hidden Markov model, using only the returns up to each bar."""
    return hmm.filter_regimes(read_input(spark, folder, "raw_prices"))


def _get_holdout_predictions(
    predictions: DataFrame, cutoff: datetime.date
) -> DataFrame:
    holdout = predictions.filter(F.col("date") >= cutoff)
    return holdout.select(
        *BAR_KEY, "actual", predicted_regime().alias("predicted"), *PROBABILITY_COLUMNS
    )
