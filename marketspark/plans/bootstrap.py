"""Store initialization: create the price tables and load the seed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketspark.functions.bars import broken_rules
from marketspark.operators.keyed import first_per_key
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS, BARS_SCHEMA
from marketspark.sources.inputs import create_literal_df
from marketspark.sources.store import Store

# Used when no seed is provided. Contains enough data to serve a first recommendation.
DEFAULT_SEED_BARS = (
    ("AAPL", "2025-01-02", "190.00", "193.50", "189.50", "192.30", 55000000),
    ("AAPL", "2025-01-03", "192.30", "194.10", "191.20", "193.60", 42000000),
    ("MSFT", "2025-01-02", "375.00", "379.40", "373.10", "378.90", 21000000),
)


class InvalidSeedError(ValueError):
    """Raised when a seed bar violates a price table constraint."""


def create_default_seed(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_SEED_BARS`` as a DataFrame."""
    return create_literal_df(
        spark,
        [dict(zip(BAR_COLUMNS, bar, strict=True)) for bar in DEFAULT_SEED_BARS],
        BARS_SCHEMA,
    )


def bootstrap(store: Store, seed: DataFrame) -> None:
    """Create the raw and clean tables if they do not exist, and insert seed bars with new keys.

    The seed is validated before anything is written. This job is idempotent.
    """
    bars = seed.select(
        *(
            F.col(field.name).try_cast(field.dataType)
            for field in StructType.fromDDL(BARS_SCHEMA)
        )
    )
    invalid_bar = (
        bars.select(*BAR_KEY, broken_rules().alias("rules"))
        .filter(F.size("rules") > 0)
        .first()
    )
    if invalid_bar:
        raise InvalidSeedError(
            f"The seed bar of {invalid_bar.ticker} on {invalid_bar.date} breaks {', '.join(invalid_bar.rules)}"
        )
    store.raw_prices.create()
    store.clean_prices.create()
    store.raw_prices.insert_new(first_per_key(bars, BAR_KEY, BAR_VALUE_COLUMNS))
