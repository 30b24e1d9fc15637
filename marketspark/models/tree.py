"""The decision-tree regime model."""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import PROBABILITY_COLUMNS
from marketspark.models.examples import with_class_label, with_feature_vector
from marketspark.operators.features import MODEL_FEATURES
from marketspark.schemas import BAR_KEY

MODEL_NAME = "tree-regimes"

_EXAMPLES_PER_TASK = 2_000_000
_MIN_TASKS = 8


def fit(
    examples: DataFrame, n_examples: int, seed: int, max_depth: int = 5
) -> DecisionTreeClassificationModel:
    """Fit a tree to ``n_examples`` labelled examples. The result is deterministic for the same examples and seed.

    MLlib samples candidate splits per partition, so the examples are first repartitioned and sorted by key.
    This makes the result independent of the cluster configuration and the input order.
    """
    n_partitions = max(_MIN_TASKS, n_examples // _EXAMPLES_PER_TASK)
    train_df = examples.repartition(n_partitions, *BAR_KEY).sortWithinPartitions(
        *BAR_KEY
    )
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=64, minInstancesPerNode=50, seed=seed
    )
    return estimator.fit(with_class_label(with_feature_vector(train_df)))


def score(features: DataFrame, model: DecisionTreeClassificationModel) -> DataFrame:
    """Add the regime probabilities, given by the class distribution of each row's leaf node."""
    scored = model.transform(with_feature_vector(features)).withColumn(
        "shares", vector_to_array("probability")
    )
    prob_cols = (
        F.col("shares")[index].alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    )
    return scored.select(*features.columns, *prob_cols)


def feature_importances(model: DecisionTreeClassificationModel) -> dict[str, float]:
    """Return each feature's share of the tree's total impurity reduction."""
    return dict(
        zip(MODEL_FEATURES, model.featureImportances.toArray().tolist(), strict=True)
    )
