"""Assign consecutive row numbers within arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.columns import unique_column_name, all_column_sort_keys

N_SLICES = 1024


def with_group_row_number(
    df: DataFrame,
    group_col: str,
    keys: Sequence[str],
    output_col: str,
    n_slices: Column | int = N_SLICES,
) -> DataFrame:
    """Add ``output_col``, a 0-based row number per non-null ``group_col`` value, in an order determined by ``keys``.

    A window partitioned by group would process each group in a single task. Instead, groups are split into
    ``n_slices`` by the hash of the keys, and each slice is numbered independently and offset by the row count of the
    preceding slices. Rows with equal keys get distinct numbers, with the other columns as tiebreakers so that task
    retries are deterministic. ``df`` is scanned twice; the first scan reads only the group and key columns.
    """
    slice_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "rows_before")
    sliced = df.withColumn(
        slice_col, F.pmod(F.xxhash64(F.lit("slice"), *keys), F.lit(n_slices))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(slice_col)
    ) - F.col("count")
    offsets = (
        sliced.groupBy(group_col, slice_col)
        .count()
        .select(group_col, slice_col, preceding_count.alias(offset_col))
    )
    index_in_slice = (
        F.row_number().over(
            Window.partitionBy(group_col, slice_col).orderBy(
                *keys, *all_column_sort_keys(df)
            )
        )
        - 1
    )
    return (
        sliced.join(offsets, [group_col, slice_col])
        .withColumn(output_col, F.col(offset_col) + index_in_slice)
        .drop(slice_col, offset_col)
    )
