"""Tests for shard balance and row reassignment in the weighted hash tree."""

import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketspark.llm import queries
from marketspark.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows

N_KEYS = 20_000


def get_shard_assignments(spark, *trees):
    shard_columns = (
        shard_for_key(F.col("id"), tree).alias(f"tree{i}")
        for i, tree in enumerate(trees)
    )
    return rows(spark.range(N_KEYS).select(*shard_columns))


def assert_contiguous_slots(sharded_df):
    shard_slots = rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_sample_is_sharded_without_python_udfs(spark, folders, capsys):
    sharded_df = queries.document_shards(spark, folders["sample"])
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(folders, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert rows(sharded_df, "doc_id", "size", "text_crc32", "law") == expected
    assert {
        new_shard
        for old_shard, new_shard in rows(sharded_df, "shard", "grown_shard")
        if new_shard != old_shard
    } == {40}
    assert_contiguous_slots(sharded_df)
    sharded_df.explain()
    assert not re.search("Python|Pandas|Arrow|SinglePartition", capsys.readouterr().out)


@pytest.mark.parametrize("n_shards", [1, 3, 8, 12, 21, 40])
def test_adding_shard_preserves_balance_and_moves_rows_only_to_new_shard(
    spark, n_shards
):
    assignments = get_shard_assignments(
        spark, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
    )
    assert {after for before, after in assignments if after != before} == {n_shards}
    sizes = Counter(after for _, after in assignments)
    expected_size = N_KEYS / (n_shards + 1)
    assert len(sizes) == n_shards + 1 and all(
        abs(size - expected_size) < 4.5 * expected_size**0.5 for size in sizes.values()
    )


def test_upweighted_shard_gets_proportional_share_and_rows_move_only_to_enclosing_subtrees(
    spark,
):
    tree = build_uniform_tree(24)
    assignments = get_shard_assignments(
        spark, tree, [replace(tree[0], weight=7), *tree[1:]]
    )
    assert sum(after == 0 for _, after in assignments) == pytest.approx(
        N_KEYS * 7 / 30, rel=0.05
    )
    for before, after in set(assignments):
        subtree_size = next(
            (size for size in (8, 4, 1) if before // size != after // size), None
        )
        assert subtree_size is None or after // subtree_size == 0


def test_vacating_shard_moves_only_its_own_rows(spark):
    tree = build_uniform_tree(16)
    assignments = get_shard_assignments(
        spark, tree, [replace(leaf, vacant=leaf.shard == 5) for leaf in tree]
    )
    assert {pair for pair in assignments if pair[0] != pair[1] or 5 in pair} == {
        (5, n) for n in range(16) if n != 5
    }


def test_edge_case_rows_get_unique_slots_and_are_written_by_shard(spark, tmp_path):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    sharded_df = assign_shards(edge_case_df, build_uniform_tree(3))
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(edge_case_df.columns)
    assert rows(written_df, "doc_id", "text", "count", "slice") == rows(
        edge_case_df, "doc_id", "text", "count", "slice"
    )
    assert len(set(rows(written_df.where("doc_id = 5"), "shard"))) == 1
    assert_contiguous_slots(written_df)


def test_hot_key_rows_are_colocated_and_numbered_by_row_id(spark):
    pages_df = spark.range(3000).selectExpr("id", "greatest(id, 1000) AS host")
    sharded_df = assign_shards(pages_df, build_uniform_tree(4), key="host", row_id="id")
    assert len(set(rows(sharded_df.where("host = 1000"), "shard"))) == 1
    assert_contiguous_slots(sharded_df)


def test_empty_input_returns_no_rows_and_fully_vacant_tree_raises(spark):
    assert rows(assign_shards(documents(spark, []), build_uniform_tree(2))) == []
    with pytest.raises(ValueError, match="not vacant"):
        shard_for_key(F.col("id"), [Shard(0, 0, 0, vacant=True)])
