"""Tests for nearest-neighbour search, checked against a brute-force search."""

import numpy as np
import pytest

from marketspark.llm import queries
from marketspark.llm.hnsw import NO_NEIGHBOUR, HnswGraph
from marketspark.llm.neighbours import build_index, nearest_neighbours, search_index
from marketspark.session import materialize
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    read_sample_rows,
    vectors,
    with_conflicting_columns,
)
from tests.support import rows, table


def find_exact_neighbours(points, query_ids, k=10):
    distances = {
        query: np.linalg.norm(points - points[query], axis=1) for query in query_ids
    }
    ranked = {query: np.argsort(row, kind="stable") for query, row in distances.items()}
    return {
        (query, neighbour)
        for query, order in ranked.items()
        for neighbour in order[order != query][:k]
    }


def assert_search_quality(results, points, query_ids):
    assert [row[:2] for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, 11)
    ]
    assert [row[3] for row in results] == pytest.approx(
        [np.linalg.norm(points[q] - points[v]) for q, _, v, _ in results]
    )
    assert results == sorted(results, key=lambda row: (row[0], row[3], row[2]))
    exact_pairs = find_exact_neighbours(points, query_ids)
    assert len(
        exact_pairs & {(query, neighbour) for query, _, neighbour, _ in results}
    ) >= 0.97 * len(exact_pairs)


def test_sample_query_has_high_recall_and_exact_distances(spark, folders):
    sample_rows = sorted(
        read_sample_rows(folders, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in sample_rows])
    assert_search_quality(
        rows(queries.embedding_neighbours(spark, folders["sample"])),
        points,
        range(0, len(points), 100),
    )


def test_merges_shards_and_query_blocks_with_duplicate_and_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 32))
    points[::3], points[1::3] = points[0], points[1] + rng.normal(size=(1000, 32)) / 50
    points = points.astype(np.float32).astype(np.float64)
    index_df = materialize(build_index(vectors(spark, points), shard_rows=1000))
    assert rows(index_df.selectExpr("sum(size(vec_ids))", "count(DISTINCT shard)")) == [
        (3000, 3)
    ]
    results = rows(
        search_index(
            index_df, vectors(spark, points).filter("vec_id % 50 = 0"), block_rows=20
        )
    )
    assert_search_quality(results, points, range(0, 3000, 50))


def test_hnsw_graph_layers_flat_round_trip_and_recall():
    points = np.random.default_rng(2).normal(size=(2000, 64))
    graph = HnswGraph.build(points, degree=8, beam=48)
    assert [layer.shape for layer in graph.layers] == [
        (2000, 16),
        (250, 8),
        (31, 8),
        (4, 8),
    ]
    assert all(
        len(set(links) - {NO_NEIGHBOUR, node}) == sum(links != NO_NEIGHBOUR)
        for node, links in enumerate(graph.layers[0])
    )
    results = HnswGraph.from_flat(points, graph.levels, graph.to_flat()[0]).search(
        points[-50:], beam=100
    )
    assert np.array_equal(results, graph.search(points[-50:], beam=100))
    pairs = {
        (query, neighbour)
        for query, nodes in zip(range(1950, 2000), results, strict=True)
        for neighbour in nodes[:11]
    }
    assert len(pairs & find_exact_neighbours(points, range(1950, 2000))) >= 450


def test_invalid_vectors_are_ignored_and_ties_break_by_smallest_id(spark):
    valid_records = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (3, [1.0, 0.0]),
        (4, [3e38, 0.0]),
        (5, [1.0]),
    ]
    edge_case_df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*valid_records * 2, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)],
        )
    )
    results = rows(
        nearest_neighbours(
            edge_case_df,
            edge_case_df.filter("vec_id IS NULL OR vec_id = 0 OR vec_id >= 5"),
        )
    )
    assert results == [
        (0, 1, 3, 0),
        (0, 2, 1, 1),
        (0, 3, 2, 1),
        (0, 4, 4, pytest.approx(3e38)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(nearest_neighbours(vectors(spark, []), vectors(spark, [[1.0]]))) == []
