"""Key-based deduplication, upserts and change detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# About 30 MB of ids or (ticker, date) pairs.
MAX_BROADCAST_KEYS = 500_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` values.

    Uses an aggregate instead of a window, so partial aggregation removes duplicates before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_columns)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], batch_rows: int
) -> DataFrame:
    """Return the batch rows whose key is not in ``target``. ``batch_rows`` is an upper bound on the batch size.

    A plain anti-join shuffles every target key. For a batch that is small enough to broadcast, the existing keys
    are found first, so that the target table is scanned but not shuffled.
    """
    if batch_rows > MAX_BROADCAST_KEYS:
        return batch.join(target, list(keys), "left_anti")
    existing_keys = target.select(*keys).join(
        F.broadcast(batch.select(*keys)), list(keys), "left_semi"
    )
    return batch.join(F.broadcast(existing_keys), list(keys), "left_anti")


def insert_ignore(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys. On conflict, keep the target row, or else the batch row lowest in ``order_by``."""
    new_rows = first_per_key(batch, keys, order_by).join(
        target, list(keys), "left_anti"
    )
    return target.unionByName(new_rows.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert or overwrite rows from a batch with unique keys. Nothing is deleted."""
    unchanged = target.join(batch, list(keys), "left_anti")
    return batch.unionByName(unchanged, allowMissingColumns=True).select(
        *target.columns
    )


def upsert_by_series(
    target: DataFrame,
    batches: DataFrame,
    keys: Sequence[str],
    series_col: str,
    sequence_col: str,
) -> DataFrame:
    """Upsert ``batches`` as if applied in ``sequence_col`` order. Intended for batches that change much of a table.

    All rows are shuffled once, by the key column ``series_col``, so that each series is colocated and compresses well.
    """
    combined = target.unionByName(
        batches.withColumn("_turn", F.col(sequence_col)), allowMissingColumns=True
    )
    recency_rank = F.rank().over(
        Window.partitionBy(*keys).orderBy(F.desc_nulls_last("_turn"))
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in keys)
    latest = (
        combined.repartition(series_col)
        .withColumn("_age", recency_rank)
        .filter(f"_age = 1 OR (_turn IS NULL AND ({has_null_key}))")
    )
    return latest.select(*target.columns)


def get_changed_rows(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the new or modified rows of ``after``, with ``change`` set to ``insert`` or ``update``."""
    values = F.struct(*(name for name in after.columns if name not in keys))
    previous_values = F.col("_earlier")
    return (
        after.join(before.select(*keys, values.alias("_earlier")), list(keys), "left")
        .filter(~previous_values.eqNullSafe(values))
        .select(
            *after.columns,
            F.when(previous_values.isNull(), "insert")
            .otherwise("update")
            .alias("change"),
        )
    )
