"""Tests for embedding near-deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from marketspark.llm import queries
from marketspark.llm.embedding_dedup import embedding_components
from marketspark.llm.quantizer import Quantizer
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTORS_SCHEMA,
    read_sample_rows,
    vectors,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components
from tests.support import rows, table


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def generate_near_duplicate_vectors(rng):
    """Generate random vectors with neighbours on both sides of the threshold, a chain, duplicates and a dense cluster."""

    def rotate_randomly(points, cosines):
        noise = rng.normal(size=points.shape)
        orthogonal = l2_normalize(
            noise - points * np.sum(noise * points, axis=-1, keepdims=True)
        )
        return cosines * points + np.sqrt(1 - cosines**2) * orthogonal

    base_points = l2_normalize(rng.normal(size=(700, 24)))
    chain = [base_points[0]]
    for _ in range(30):
        chain.append(rotate_randomly(chain[-1], 0.96))
    neighbours = rotate_randomly(base_points[:400], rng.uniform(0.94, 0.96, (400, 1)))
    cluster = rotate_randomly(
        np.tile(base_points[1], (500, 1)), rng.uniform(0.95, 1, (500, 1))
    )
    points = np.vstack(
        [base_points, chain, neighbours * 7, cluster, np.tile(cluster[0], (200, 1))]
    )
    return rng.permutation(points).astype(np.float32).astype(np.float64)


def brute_force_dedup(points):
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= 0.95
    components = find_connected_components(
        range(len(points)), zip(*np.nonzero(adjacency), strict=True)
    )
    return [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(points))
    ]


def test_sample_query_matches_brute_force(spark, folders):
    sample_rows = sorted(
        read_sample_rows(folders, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in sample_rows]))
    assert rows(queries.embedding_duplicates(spark, folders["sample"])) == expected


@pytest.mark.parametrize(
    "options", [{}, {"cell_rows": 200, "max_sample_values": 24 * 300}]
)
def test_link_counts_and_components_match_brute_force(spark, options):
    points = generate_near_duplicate_vectors(np.random.default_rng(4))
    assert rows(
        embedding_components(vectors(spark, points), **options)
    ) == brute_force_dedup(points)


def test_quantizer_probes_and_codes_prune_most_pairs():
    sample = l2_normalize(np.random.default_rng(5).normal(size=(8000, 64)))
    quantizer = Quantizer.fit(sample, n_lists=128)
    points = quantizer.project(sample)
    list_ids, codes, errors = quantizer.encode(points)
    assert (
        codes.shape == (8000, 8)
        and quantizer.probes(points, list_ids, radius=0.32).mean() < 0.3
    )
    candidate_mask = quantizer.may_lie_within(
        points, 0, codes[list_ids == 0], errors[list_ids == 0], radius=0.32
    )
    assert (
        candidate_mask[:, list_ids == 0].diagonal().all()
        and candidate_mask.mean() < 0.001
    )


def test_invalid_vectors_are_singletons_and_threshold_is_inclusive(spark):
    unit_vector = [1.0, 0, 0, 0, 0]
    at_threshold = [19.0, 5, 3, 2, 1]
    valid_records = [
        (0, unit_vector),
        (1, at_threshold),
        (2, [3e38, 3e38]),
        (3, [1e-44, 1e-44]),
        (4, [1.0]),
        (4, [1.0]),
    ]
    edge_case_df = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_records, (None, unit_vector), *enumerate(INVALID_VECTORS, 10)],
    )
    linked = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        *[(4, 1, 4, True)] * 2,
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(10, 16)]
    assert rows(embedding_components(with_conflicting_columns(edge_case_df))) == [
        (None, 0, None, True),
        *linked,
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(embedding_components(vectors(spark, []))) == []
