"""Save and load fitted models so that later batches of documents are scored with the same model.

A model is stored as a small Parquet table with one row per field. It contains only strings and numeric arrays, so
loading it does not execute code.
"""

from __future__ import annotations

from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketspark.llm.domains import DomainClassifier
from marketspark.llm.language import LanguageFilters
from marketspark.llm.quality import QualityNetwork
from marketspark.llm.toxicity import SeverityModel

Model = TypeVar(
    "Model", DomainClassifier, LanguageFilters, QualityNetwork, SeverityModel
)

_MODEL_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "field": pa.string(),
        "names": pa.list_(pa.string()),
        "array": pa.binary(),
    }
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory on any Spark-supported file system. Fails if the path already exists."""
    records = []
    for field in fields(model):
        value = getattr(model, field.name)
        payload = (
            {"names": list(value)}
            if isinstance(value, tuple)
            else {"array": _serialize_array(value)}
        )
        records.append({"kind": type(model).__name__, "field": field.name} | payload)
    spark.createDataFrame(pa.Table.from_pylist(records, _MODEL_SCHEMA)).coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``. Raises ``ValueError`` if it does not match ``model_class``."""
    expected_fields = sorted(
        (model_class.__name__, field.name) for field in fields(model_class)
    )
    records = spark.read.parquet(path).limit(len(expected_fields) + 1).collect()
    if sorted((record.kind, record.field) for record in records) != expected_fields:
        raise ValueError(f"{path} does not hold a {model_class.__name__}")
    names = {
        record.field: tuple(record.names) for record in records if record.array is None
    }
    arrays = {
        record.field: np.load(BytesIO(record.array))
        for record in records
        if record.array is not None
    }
    return model_class(**names, **arrays)


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
