"""Helpers for running this package's NumPy code on the executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketspark.session import is_local


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_texts(
    documents: DataFrame,
    func: Callable[[bytes], object],
    result_type: str,
    text_col: Column | None = None,
) -> Column:
    """Return a column that applies ``func`` to the UTF-8 bytes of each row's text, treating null as empty.

    Only the text is sent to Python, in Arrow batches. All other columns stay in the JVM, regardless of their names.
    """
    add_package_to_worker_path(documents.sparkSession)
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in each filter on its result.
    text_udf = F.arrow_udf(map_batch, data_type).asNondeterministic()
    return text_udf((F.col("text") if text_col is None else text_col).cast("binary"))
