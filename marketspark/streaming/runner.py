"""Run micro-batch jobs and replay historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketspark.session import new_scratch_path
from marketspark.sources.inputs import read_input_stream
from marketspark.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A job that streams the input ``table`` from a landing directory and applies each micro-batch to a store.

    A batch contains all files that arrived since the previous one. ``prepare`` transforms the streaming DataFrame.
    ``apply`` receives each prepared micro-batch and its ID, and must be idempotent because Spark can redeliver the
    last batch after a restart. Multiple tables are read from subdirectories named after them and combined with
    ``pack_tables``.
    """

    name: str
    store: Store
    table: str | tuple[str, ...]
    apply: Callable[[DataFrame, int], None]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def start(self, landing: str, every: str | None = None) -> StreamingQuery:
        """Start the query from its checkpoint. It stops once caught up, unless ``every`` sets a trigger interval."""
        spark = self.store.spark
        if isinstance(self.table, str):
            stream = read_input_stream(spark, landing, self.table)
        else:
            stream = pack_tables(
                {
                    name: read_input_stream(spark, f"{landing}/{name}", name)
                    for name in self.table
                }
            )
        if self.prepare:
            stream = self.prepare(stream)
        writer = stream.writeStream.foreachBatch(self.apply)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", self.store.checkpoint_path(self.name)
        ).start()

    def catch_up(self, landing: str) -> None:
        """Process all files that arrived since the last run, blocking until the query finishes."""
        self.start(landing).awaitTermination()

    def land(self, batch: DataFrame, landing: str) -> None:
        """Append a batch to the landing directory as Parquet."""
        if isinstance(self.table, str):
            batch.write.mode("append").parquet(landing)
        else:
            for name in self.table:
                unpack_table(batch, name).write.mode("append").parquet(
                    f"{landing}/{name}"
                )

    def replay(self, batches: Iterable[DataFrame]) -> None:
        """Backfill a new store by landing historical batches one at a time, restarting the job for each."""
        landing = new_scratch_path(self.store.spark, "landing")
        for batch in batches:
            self.land(batch, landing)
            self.catch_up(landing)


def pack_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union several tables into one DataFrame, wrapping each row in a struct column named after its table."""
    wrapped = (df.select(F.struct("*").alias(name)) for name, df in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def unpack_table(df: DataFrame, name: str) -> DataFrame:
    """Extract the named table from a DataFrame built by ``pack_tables``."""
    return df.filter(F.col(name).isNotNull()).select(f"{name}.*")
