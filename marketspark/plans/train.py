"""Jobs that train models and save them as versioned artifacts, and loaders for those artifacts."""

from __future__ import annotations

import datetime
import logging

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.models import hmm, linear, markov, tree
from marketspark.models.artifacts import Artifact, TrainingData, get_or_train_artifact
from marketspark.schemas import BAR_KEY
from marketspark.session import cached, coalesce_by_row_count
from marketspark.sources.inputs import create_literal_df
from marketspark.sources.store import Store

logger = logging.getLogger(__name__)


class NoTrainingDataError(ValueError):
    """Raised when the training set is empty."""


def train_markov(
    store: Store,
    bars: DataFrame,
    version: str,
    cutoff: datetime.date,
    pooled: bool = False,
) -> Artifact:
    """Fit transition probabilities to the bars before ``cutoff``, per ticker or ``pooled`` across all tickers."""

    def train(path: str) -> tuple[TrainingData, dict]:
        train_df = bars.filter(F.col("date") < cutoff).select(*BAR_KEY, "close")
        markov.fit(
            markov.transitions(train_df), () if pooled else ("ticker",)
        ).write.parquet(path)
        return TrainingData.of(train_df), {"pooled": pooled}

    return get_or_train_artifact(store, version, markov.MODEL_NAME, train)


def train_hmm(store: Store, bars: DataFrame, version: str) -> Artifact:
    """Fit a hidden Markov model to each ticker's full history."""

    def train(path: str) -> tuple[TrainingData, dict]:
        train_df = bars.select(*BAR_KEY, "close")
        hmm.fit(train_df).write.parquet(path)
        return TrainingData.of(train_df), {}

    return get_or_train_artifact(store, version, hmm.MODEL_NAME, train)


def train_logistic(store: Store, examples: DataFrame, version: str) -> Artifact:
    """Fit the logistic model to labelled examples."""

    def train(path: str) -> tuple[TrainingData, dict]:
        with cached(examples) as train_df:
            data_summary = _summarize_training_data(train_df)
            weights = linear.fit(coalesce_by_row_count(train_df, data_summary.n_train))
            create_literal_df(
                store.spark, [weights], linear.WEIGHTS_SCHEMA
            ).write.parquet(path)
        return data_summary, {}

    return get_or_train_artifact(store, version, linear.MODEL_NAME, train)


def train_tree(
    store: Store, examples: DataFrame, version: str, seed: int = 0
) -> Artifact:
    """Fit a decision tree to labelled examples, and record feature importances in the artifact's details."""

    def train(path: str) -> tuple[TrainingData, dict]:
        with cached(examples) as train_df:
            data_summary = _summarize_training_data(train_df)
            model = tree.fit(train_df, data_summary.n_train, seed)
        model.save(path)
        return data_summary, {
            "seed": seed,
            "feature_importances": tree.feature_importances(model),
        }

    artifact = get_or_train_artifact(store, version, tree.MODEL_NAME, train)
    logger.info(
        "Feature importances of %s: %s",
        version,
        artifact.details["feature_importances"],
    )
    return artifact


def validate_logistic(store: Store, examples: DataFrame, run_id: str) -> DataFrame:
    """Run yearly walk-forward validation, store each fold's window and metrics, and return the predictions."""
    with cached(examples) as cached_examples:
        scored = linear.yearly_walk_forward(cached_examples)
        store.validation_folds.upsert(
            linear.fold_metrics(scored).withColumn("run_id", F.lit(run_id))
        )
    return scored


def load_parameters(store: Store, artifact: Artifact) -> DataFrame:
    """Load the parameter table of a Markov, hidden Markov or logistic artifact."""
    return store.spark.read.parquet(artifact.path)


def load_weights(store: Store, artifact: Artifact) -> dict[str, list[float]]:
    """Load the two weight lists of a logistic artifact."""
    return load_parameters(store, artifact).first().asDict()


def load_tree(artifact: Artifact) -> DecisionTreeClassificationModel:
    """Load the decision tree model from an artifact."""
    return DecisionTreeClassificationModel.load(artifact.path)


def _summarize_training_data(examples: DataFrame) -> TrainingData:
    data_summary = TrainingData.of(examples, last_date="label_date")
    if data_summary.n_train == 0:
        raise NoTrainingDataError(
            "No bar in the training window has complete features and a label"
        )
    return data_summary
