"""Column helpers for collision-free temporary names, deterministic ordering and deterministic random values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def all_column_sort_keys(df: DataFrame) -> list[Column]:
    """Return a sort key for every column.

    Nested and variant types are not always orderable, so they sort by a hash of their string representation.
    """
    sort_keys = []
    for field in df.schema:
        column = F.col("`{}`".format(field.name.replace("`", "``")))
        is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        sort_keys.append(column if is_primitive else F.xxhash64(column.cast("string")))
    return sort_keys


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), so that task retries produce the same result."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)
