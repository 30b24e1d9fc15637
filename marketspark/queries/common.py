"""Constants and helpers shared by the predefined queries."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from marketspark.session import new_scratch_path
from marketspark.sources.inputs import read_input
from marketspark.sources.store import Store

# First day of the test period. Models are trained on data before this date.
TEST_START = datetime.date(2024, 7, 1)

# The version under which a newly trained model is stored.
NEW_VERSION = "v2.0.0"

# Number of batches to split a table into when replaying its history through an incremental or streaming job.
NUM_BATCHES = 3


def create_scratch_store(
    spark: SparkSession, input_dir: str, *seed_tables: str
) -> Store:
    """Create a store in the shared scratch directory, seeded with copies of ``seed_tables`` from ``input_dir``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    for table_name in seed_tables:
        store.table(table_name).replace(read_input(spark, input_dir, table_name))
    return store
