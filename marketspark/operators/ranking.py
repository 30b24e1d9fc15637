"""Ranks and exact quantiles over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.session import materialize


def with_range_partition_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized partitions and add the partition ID as ``_range``.

    The boundaries are sampled, so the result is materialized to keep the IDs stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weight: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    ``group_cols`` must be non-null and ``order_by`` unique within a group. Sums are computed within balanced
    range partitions, so the group-level window processes only one subtotal per range.
    """
    partitioned = with_range_partition_id(
        df.withColumn("_weight", weight), *group_cols, order_by
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_subtotal").over(group_window.orderBy("_range"))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(order_by)
    return (
        partitioned.join(offsets, [*group_cols, "_range"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum("_weight").over(range_window)
        )
        .select(*df.columns, "running_total", "group_total")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n``, ``maximum`` and the linearly interpolated ``quantiles`` of ``column`` per group.

    Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This counts the
    values instead and uses the cumulative count to find the two on either side of each quantile's position.
    """
    counts = df.groupBy(*group_cols, column).agg(F.count("*").alias("_copies"))
    ranked = with_running_total(counts, group_cols, column, F.col("_copies"))

    def value_at(position: Column) -> Column:
        return F.min(
            F.when(F.col("running_total") > position, F.col(column).cast("double"))
        )

    def interpolate(quantile: float) -> Column:
        position = (F.col("group_total") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*group_cols).agg(
        F.max("group_total").alias("n"),
        *(interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
        F.max(column).alias("maximum"),
    )


def split_into_ordered_batches(
    df: DataFrame, position: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches, ascending by the non-null integer ``position``.

    Every row belongs to exactly one batch, and rows with the same position stay together.
    """
    fractions = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(position, fractions, 1000)).first()[0]
        if fractions
        else None
    )
    batches, remaining = [], df
    for bound in sorted(set(bounds or [])):
        batches.append(remaining.filter(position <= bound))
        remaining = df.filter(position > bound)
    return [*batches, remaining]
