"""Helpers for validating vectors, converting Arrow list columns and routing queries to index partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketspark.llm.workers import add_package_to_worker_path
from marketspark.session import materialize


def is_valid_vector() -> Column:
    """Return whether a row has a non-null ``vec_id`` and an ``embedding`` of finite values that are not all zero."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for the valid rows."""
    dimension = F.size("embedding").alias("dimension")
    return vectors.where(is_valid_vector()).select(
        F.col("vec_id").cast("long"), "embedding", dimension
    )


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def to_matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_lists(lists)[0].astype(np.float64).reshape(len(lists), -1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    partition_keys: Sequence[str],
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search_fn`` on each index partition with each block of about ``block_rows`` queries routed to it.

    ``partition_keys`` identify the partition in both DataFrames. Neither side is broadcast, and a task holds only one
    partition and one block at a time, regardless of the number of queries.
    """
    add_package_to_worker_path(index.sparkSession)
    partition_keys = list(partition_keys)
    block_counts = materialize(
        queries.groupBy(*partition_keys).agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    query_block_id = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.col("n_blocks"))
    replicated_index = (
        index.join(block_counts, partition_keys)
        .withColumn("block", all_block_ids)
        .drop("n_blocks")
    )
    query_blocks = (
        queries.join(block_counts, partition_keys)
        .withColumn("block", query_block_id)
        .drop("n_blocks")
    )
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    query_blocks = query_blocks.toDF(*query_blocks.columns)
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_if_nonempty(partition: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(partition, block)
            if len(partition) and len(block)
            else empty_result
        )

    return (
        replicated_index.groupBy(*partition_keys, "block")
        .cogroup(query_blocks.groupBy(*partition_keys, "block"))
        .applyInArrow(search_if_nonempty, schema)
    )
