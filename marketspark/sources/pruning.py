"""Data-skipping filters that limit a table scan to the data relevant to a batch.

They only reduce the amount of data read and never change query results.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.operators.keyed import MAX_BROADCAST_KEYS
from marketspark.session import MAX_IN_LIST_VALUES

# Starting rank of each tier. Groups in a tier share one lower bound, which keeps the predicate small.
_IN_LIST_TIERS = (0, 1, 4, 16, MAX_IN_LIST_VALUES)


def build_in_filter(values_df: DataFrame, col_name: str) -> Column | None:
    """Build an IN predicate from the distinct ``col_name`` values in ``values_df``, or None if there are too many."""
    values = (
        values_df.select(F.col(col_name).cast("string"))
        .orderBy(col_name)
        .limit(MAX_IN_LIST_VALUES + 1)
        .collect()
    )
    if len(values) > MAX_IN_LIST_VALUES:
        return None
    return F.col(col_name).isin(
        [to_typed_literal(values_df, col_name, value) for (value,) in values]
    )


def filter_by_values(
    table_df: DataFrame, values_df: DataFrame, col_name: str
) -> DataFrame:
    """Filter ``table_df`` to rows whose ``col_name`` matches one of the distinct values in ``values_df``.

    A short list is pushed down to the scan as an IN predicate. A longer one uses a semi join, with the keys broadcast
    if their count is small enough, so that the table is scanned but not shuffled.
    """
    in_filter = build_in_filter(values_df, col_name)
    if in_filter is not None:
        return table_df.filter(in_filter)
    keys_df = values_df.select(col_name)
    return table_df.join(
        F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df,
        col_name,
        "left_semi",
    )


def build_lower_bound_filter(
    batch_df: DataFrame, order_col: str, group_col: str
) -> Column:
    """Build a predicate matching at least the rows at or above each group's minimum ``order_col`` in the batch.

    Groups with the lowest minimums are listed explicitly, and all others share one lower bound. This prevents a few
    late-arriving rows or full histories in an otherwise recent batch from widening the scan for every group.
    """
    bounds_df = (
        batch_df.groupBy(group_col)
        .agg(F.min(order_col).alias("_first"))
        .orderBy("_first")
        .limit(MAX_IN_LIST_VALUES + 1)
    )
    lower_bounds = bounds_df.select(
        F.col(group_col).cast("string"), F.col("_first").cast("string")
    ).collect()
    predicate = F.lit(False)
    for start, stop in pairwise([*_IN_LIST_TIERS, None]):
        if tier := lower_bounds[start:stop]:
            in_tier = (
                F.col(group_col).isin(
                    [to_typed_literal(batch_df, group_col, value) for value, _ in tier]
                )
                if stop
                else True
            )
            predicate |= (
                F.col(order_col) >= to_typed_literal(batch_df, order_col, tier[0][1])
            ) & in_tier
    return predicate


def to_typed_literal(df: DataFrame, col_name: str, value: str | None) -> Column:
    """Cast a string to a literal of the column's type. Values are collected as strings to avoid time zone shifts."""
    return F.lit(value).cast(df.schema[col_name].dataType.simpleString())
