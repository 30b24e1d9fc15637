"""Tests for KeyedTable inserts, upserts and write failures."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketspark.operators import keyed
from marketspark.session import MAX_IN_LIST_VALUES
from marketspark.sources.keyed_table import KeyedTable
from tests.support import rows, table

SCHEMA = "id INT, value STRING"


@pytest.fixture
def target(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "a table"), SCHEMA, ("id",), origin_schema="source STRING"
    )


@pytest.fixture
def batch(spark):
    return lambda *records: table(spark, SCHEMA, records)


def get_scanned_dirs(target):
    return {Path(file).parent.name for file in target.read().inputFiles()}


def test_missing_table_reads_with_schema_and_create_is_idempotent(target, batch):
    assert not target.exists()
    assert target.read().dtypes == [("id", "int"), ("value", "string")]
    target.create()
    assert target.exists() and target.read().isEmpty()
    target.append(batch((1, "a")))
    target.create()
    assert rows(target.read()) == [(1, "a")]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_insert_new_skips_existing_keys(target, batch, monkeypatch, broadcast_limit):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_limit)
    target.insert_new(batch((1, "old"), (3, "old")))
    target.insert_new(batch((1, "new"), (2, "new"), (3, "new")))
    target.insert_new(batch())
    assert rows(target.read()) == [(1, "old"), (2, "new"), (3, "old")]


def test_upsert_keeps_latest_row_with_snapshot_isolation(target, batch):
    target.replace(batch((1, "a"), (2, "a")))
    snapshot_df = target.read()
    version = target.version()
    target.upsert(batch((2, "b"), (3, "b")))
    target.upsert(batch((3, None)))
    target.insert_new(batch((3, "c"), (4, "c")))
    assert rows(target.read()) == [(1, "a"), (2, "b"), (3, None), (4, "c")]
    assert rows(target.written_since(version)) == [(2, "b"), (3, None), (4, "c")]
    assert rows(snapshot_df) == [(1, "a"), (2, "a")]


def test_failed_write_leaves_table_unchanged(target, batch):
    target.replace(batch((1, "a")))
    with pytest.raises(PySparkException, match="disk full"):
        target.replace(
            target.read().withColumn("value", F.raise_error(F.lit("disk full")))
        )
    assert rows(target.read()) == [(1, "a")]


def test_writes_without_success_marker_are_ignored(target, batch):
    target.replace(batch((1, "a")))
    uncommitted_writer = batch((1, "lost"), (2, "lost")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{target.path}/write=0000000002-upsert")
    target.insert_new(batch((2, "b")))
    assert rows(target.read()) == [(1, "a"), (2, "b")]


def test_rewrites_preserve_untouched_rows_lineage_and_superseded_files(target, batch):
    target.append(batch((1, "a")).withColumn("source", F.lit("first")))
    target.upsert_bulk(batch((2, "b")))
    target.upsert(batch((2, "c"), (3, "d")))
    target.compact()
    assert rows(target.read(with_origin=True)) == [
        (1, "a", "first"),
        (2, "c", None),
        (3, "d", None),
    ]
    assert len(get_scanned_dirs(target)) == 1
    assert [Path(folder).is_dir() for folder in target.superseded_folders()] == [
        True
    ] * 3


def test_small_writes_are_merged_without_rewriting_snapshot(target, batch):
    target = replace(target, max_writes=3)
    expected = {0: "first", 9: random.Random(1).randbytes(100_000).hex()}
    target.replace(batch(*expected.items()))
    [snapshot_dir] = get_scanned_dirs(target)
    for step, key in enumerate([1, 2, 3, 0, 2, 4, 0, 5]):
        write = target.upsert if key in expected else target.append
        write(batch((key, str(step))))
        expected[key] = str(step)
        assert rows(target.read()) == sorted(expected.items())
        assert (
            snapshot_dir in get_scanned_dirs(target)
            and len(get_scanned_dirs(target)) <= 3
        )
    assert rows(target.written_since(1)) == sorted(expected.items())[:-1]
    assert not get_scanned_dirs(target) & {
        Path(folder).name for folder in target.superseded_folders()
    }


def test_changes_larger_than_snapshot_are_merged_into_new_snapshot(target, batch):
    target = replace(target, max_writes=3)
    target.create()
    for key in range(3):
        target.upsert(batch((key, "a")))
    assert [folder.partition("-")[2] for folder in get_scanned_dirs(target)] == [
        "merged-snapshot"
    ]
    assert target.read().count() == 3 and target.replaced_version() == 1


def test_incremental_reads_do_not_treat_merge_or_compaction_as_changes(target, batch):
    target = replace(target, max_writes=3)
    target.replace(batch((0, random.Random(1).randbytes(100_000).hex())))
    for key in range(1, 6):
        version = target.version()
        target.upsert(batch((key, "new")))
        assert rows(target.written_since(version)) == [(key, "new")]
    target.compact()
    assert rows(target.written_since(version)) == [(5, "new")]


def test_detects_conflicts_when_late_keys_exceed_in_list_limit(spark, target):
    def make_batch(step):
        return spark.range(0, 6 * MAX_IN_LIST_VALUES, step).selectExpr(
            "int(id)", f"'{step}' AS value"
        )

    target.insert_new(make_batch(3))
    target.insert_new(make_batch(2))
    assert rows(target.read().groupBy("value").count()) == [
        ("2", 2 * MAX_IN_LIST_VALUES),
        ("3", 2 * MAX_IN_LIST_VALUES),
    ]
