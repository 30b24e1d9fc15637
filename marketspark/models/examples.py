"""Helpers for preparing labelled examples for MLlib."""

from __future__ import annotations

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.regimes import REGIMES
from marketspark.operators.features import MODEL_FEATURES


def filter_labelled_before(examples: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return the examples labelled before ``cutoff``, so that test period labels do not leak into training."""
    return examples.filter(F.col("label_date") < cutoff)


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Assemble the model features into the vector column ``features``."""
    return df.withColumn(
        "features", array_to_vector(F.array(*MODEL_FEATURES).cast("array<double>"))
    )


def with_class_label(examples: DataFrame) -> DataFrame:
    """Add ``label``, the index of the ``actual`` regime. Its metadata lists all three classes, even absent ones."""
    index = (F.array_position(F.lit(list(REGIMES)), F.col("actual")) - 1).cast("double")
    return examples.select(
        "*",
        index.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": list(REGIMES)}}
        ),
    )
