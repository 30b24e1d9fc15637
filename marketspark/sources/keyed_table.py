"""Versioned tables on plain Parquet files, with insert and upsert by key.

Overwriting Parquet in place deletes the old files before the new ones are committed, so a failure
mid-write loses data. Instead, each write goes to a new versioned directory and is committed once Spark
creates its ``_SUCCESS`` marker. Writes are therefore atomic, scale with the number of changed rows,
and leave earlier DataFrames readable, which also lets Spark recompute partitions after executor loss.
Concurrent writers are not supported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketspark.operators import keyed
from marketspark.session import cached, coalesce_by_row_count
from marketspark.sources import files
from marketspark.sources.pruning import to_typed_literal, build_lower_bound_filter

SNAPSHOT = "snapshot"
INSERT = "insert"
UPSERT = "upsert"
# Marks a compaction, which changes no data. It supersedes all earlier writes, or all since the last snapshot.
MERGED = "merged"

# Column holding the version of the write that last modified each row. Compaction preserves it.
_COMMIT_MARKER = "_written"
# Small pages and row groups, whose statistics let a lookup skip all but a few thousand rows of a sorted file.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.block.size": str(16 << 20),
}


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored in the directory ``path``.

    ``origin_schema`` declares optional lineage columns, which are read only on request. ``range_column``
    is a date, timestamp or ID column that has the same value for rows with equal keys; it defaults to the
    last key column. Inserts check for key conflicts only within the batch's range of that column, per value of
    ``series_column`` if set. ``compact`` sorts by the ``cluster_by`` expression (or else the range column),
    then by the keys; a ``searchable`` table sorts the files of every write the same way. Once a read would
    need more than ``max_writes`` directories, the deltas since the last snapshot are compacted into one, or
    into a new snapshot if they are larger than the current one. Compaction never marks rows as modified.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    origin_schema: str = ""
    range_column: str = ""
    series_column: str = ""
    cluster_by: str = ""
    searchable: bool = False
    max_writes: int = 64

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next(
            (
                _parse_partition_number(name)
                for name in reversed(self._folders())
                if self._is_finished(name)
            ),
            0,
        )

    def replaced_version(self) -> int:
        """Return the version of the latest full overwrite, or 0 if there is none."""
        overwrite_dirs = (
            name
            for name in reversed(self._folders())
            if name.endswith(SNAPSHOT) and MERGED not in name
        )
        return next(
            (
                _parse_partition_number(name)
                for name in overwrite_dirs
                if self._is_finished(name)
            ),
            0,
        )

    def source_version(self) -> int:
        """Return the source table version that this derived table reflects, or 0 if none is recorded."""
        return max(
            map(
                _parse_partition_number,
                files.list_names(self.spark, self.path, r"_source=\d+"),
            ),
            default=0,
        )

    def record_source_version(self, version: int) -> None:
        """Record that this table is up to date with ``version`` of its source table."""
        files.touch(self.spark, f"{self.path}/_source={version}")

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read the current version, isolated from later writes. The result is empty if the table does not exist."""
        return self._combine(self._current_writes(), with_origin).drop(_COMMIT_MARKER)

    def written_since(self, version: int, with_origin: bool = False) -> DataFrame:
        """Return the rows written after ``version``, regardless of any compactions since."""
        newer_dirs = [
            name
            for name in self._current_writes()
            if _parse_partition_number(name) > version
        ]
        return (
            self._combine(newer_dirs, with_origin)
            .filter(F.col(_COMMIT_MARKER) > version)
            .drop(_COMMIT_MARKER)
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, SNAPSHOT)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure that their keys are unique and not already in the table."""
        self._write(df, INSERT)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows with unique keys, writing only those rows. Return them as read back from the new files."""
        write_dir = self._write(df, UPSERT if self.exists() else INSERT)
        return self._scan([write_dir], with_origin=False).drop(_COMMIT_MARKER)

    def upsert_bulk(self, df: DataFrame) -> None:
        """Upsert a batch that covers most of the table, merging once on write instead of on every read."""
        self.replace(keyed.upsert(self.read(with_origin=True), df, self.keys))

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows with new keys, keeping the existing row on conflict. Keys in ``df`` must be unique.

        The batch is computed once, and its bounds are used to scan only the existing rows that could conflict.
        """
        if not self.exists():
            self.append(df)
            return
        range_col = self.range_column or self.keys[-1]
        with cached(df) as batch_df:
            row_count, upper_bound = batch_df.selectExpr(
                "count(*)", f"string(max({range_col}))"
            ).head()
            if row_count:
                existing_df = self.read().filter(
                    build_lower_bound_filter(
                        coalesce_by_row_count(batch_df, row_count),
                        range_col,
                        self.series_column or range_col,
                    )
                )
                existing_df = existing_df.filter(
                    F.col(range_col)
                    <= to_typed_literal(batch_df, range_col, upper_bound)
                )
                new_df = keyed.filter_new_rows(
                    batch_df, existing_df, self.keys, row_count
                )
                # Without rebalancing, each cached partition becomes a small file with a few rows of every series.
                self.append(
                    new_df.hint("rebalance", self.series_column)
                    if self.series_column
                    else new_df
                )

    def compact(self) -> None:
        """Rewrite the table as one sorted snapshot, so that scans can skip most of its files."""
        df = self._combine(self._current_writes(), with_origin=True)
        self._write(df.repartitionByRange(*self._order()), f"{MERGED}-{SNAPSHOT}")

    def superseded_folders(self) -> list[str]:
        """Return the directories that reads no longer need. They are safe to delete once no running job uses them."""
        active_dirs = self._current_writes()
        latest_dir = max(active_dirs, default="")
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if name < latest_dir and name not in active_dirs
        ]

    def _write(self, df: DataFrame, write_type: str) -> str:
        version = max(map(_parse_partition_number, self._folders()), default=0) + 1
        write_dir = f"write={version:010d}-{write_type}"
        if MERGED not in write_type:
            df = df.withColumn(_COMMIT_MARKER, F.lit(version))
        # Write missing lineage columns as null, because a filter cannot skip a file that lacks the filtered column.
        source_cols = {*self._fields(with_origin=False).names, *df.columns}
        df = df.selectExpr(
            *(
                f"CAST({field.name if field.name in source_cols else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
                for field in self._fields(with_origin=True)
            )
        )
        if self.searchable or MERGED in write_type:
            df = df.sortWithinPartitions(*self._order())
        (
            df.write.options(**(_PARQUET_WRITE_OPTIONS if self.searchable else {}))
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{write_dir}")
        )
        if version >= self.max_writes:
            self._merge_changes_if_many()
        return write_dir

    def _merge_changes_if_many(self) -> None:
        write_dirs = self._current_writes()
        delta_dirs = [name for name in write_dirs if not name.endswith(SNAPSHOT)]
        if len(delta_dirs) < max(self.max_writes, 2):
            return
        dir_sizes = {
            name: files.size(self.spark, f"{self.path}/{name}") for name in write_dirs
        }
        if 2 * sum(dir_sizes[name] for name in delta_dirs) > sum(dir_sizes.values()):
            self.compact()
        else:
            write_type = (
                UPSERT if any(name.endswith(UPSERT) for name in delta_dirs) else INSERT
            )
            self._write(
                self._combine(delta_dirs, with_origin=True), f"{MERGED}-{write_type}"
            )

    def _order(self) -> list[Column]:
        return [
            F.expr(expression)
            for expression in (self.cluster_by or self.range_column, *self.keys)
            if expression
        ]

    def _combine(self, write_dirs: list[str], with_origin: bool) -> DataFrame:
        upsert_dirs = [name for name in write_dirs if name.endswith(UPSERT)]
        base_dirs = [name for name in write_dirs if name not in upsert_dirs]
        base_df = self._scan(base_dirs, with_origin)
        if not upsert_dirs:
            return base_df
        updates_df = self._scan(upsert_dirs, with_origin)
        if (
            self.series_column
            and base_dirs
            and 4 * self._size(upsert_dirs) > self._size(base_dirs)
        ):
            return keyed.upsert_by_series(
                base_df, updates_df, self.keys, self.series_column, _COMMIT_MARKER
            )
        if len(upsert_dirs) > 1:
            updates_df = keyed.last_per_key(updates_df, self.keys, [_COMMIT_MARKER])
        return keyed.upsert(base_df, updates_df, self.keys)

    def _size(self, write_dirs: list[str]) -> int:
        return sum(files.size(self.spark, f"{self.path}/{name}") for name in write_dirs)

    def _scan(self, write_dirs: list[str], with_origin: bool) -> DataFrame:
        df = self.spark.read.schema(self._fields(with_origin)).parquet(
            *(f"{self.path}/{name}" for name in write_dirs)
        )
        return df if write_dirs else df.limit(0)

    def _fields(self, with_origin: bool) -> StructType:
        ddl_parts = (
            [self.schema, self.origin_schema]
            if with_origin and self.origin_schema
            else [self.schema]
        )
        return StructType.fromDDL(", ".join([*ddl_parts, f"{_COMMIT_MARKER} BIGINT"]))

    def _current_writes(self) -> list[str]:
        """Return the latest committed snapshot and the active deltas since, without accessing superseded directories."""
        write_dirs: list[str] = []
        for name in reversed(self._folders()):
            if name.endswith(SNAPSHOT) and self._is_finished(name):
                return [*write_dirs, name]
            if not (write_dirs and MERGED in write_dirs[-1]) and self._is_finished(
                name
            ):
                write_dirs.append(name)
        return write_dirs

    def _is_finished(self, write_dir: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{write_dir}/_SUCCESS")

    def _folders(self) -> list[str]:
        return files.list_names(self.spark, self.path, r"write=\d+-[a-z-]+")


def _parse_partition_number(name: str) -> int:
    return int(name.partition("=")[2].partition("-")[0])
