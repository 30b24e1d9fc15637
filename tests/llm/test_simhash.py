"""Tests for SimHash fingerprints, tiled comparison and connected components against reference implementations."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from marketspark.llm import queries, simhash
from marketspark.llm.components import connected_components
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.graphs import find_connected_components
from tests.support import rows, table


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_expected_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_sample_query_matches_brute_force(spark, folders):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows(folders, "documents")
    }
    components = compute_expected_components(fingerprints)
    expected = sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert rows(queries.simhash_duplicates(spark, folders["sample"])) == expected
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_fingerprint_matches_reference_across_long_text_spans():
    texts = [
        "A b",
        "a b c d e",
        "É\xa0é \x1cb\vc\fd",
        *(text or "" for _, text, _ in make_edge_case_records()),
    ]
    assert [simhash.fingerprint(text.encode()) % 2**64 for text in texts] == list(
        map(plain_fingerprint, texts)
    )


def test_components_match_reference_for_large_groups_and_long_chains(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(300)]
    values += [flip_random_bits(rng, value, rng.choice([4, 5])) for value in values]
    values += [flip_random_bits(rng, values[0], rng.randint(0, 5)) for _ in range(400)]
    for _ in range(60):
        values.append(flip_random_bits(rng, values[-1], 4))
    rng.shuffle(values)
    input_df = table(
        spark,
        "doc_id BIGINT, fingerprint BIGINT",
        enumerate(np.array(values, np.uint64).view(np.int64)),
    )
    result_df = simhash.fingerprint_components(input_df, group_rows=40)
    assert dict(
        rows(result_df, "doc_id", "component_id")
    ) == compute_expected_components(dict(enumerate(values)))


def test_tiles_are_skipped_only_beyond_the_radius():
    values = np.array([(1 << weight) - 1 for weight in (0, 0, 4, 4, 9, 9)], np.uint64)
    pairs = list(
        simhash.find_close_pairs(values, np.arange(6), None, radius=4, tile_rows=2)
    )
    assert [(left[0] // 2, right[0] // 2) for left, right in pairs] == [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize(
    ("n_groups", "n_masks"), [(1, 5), (10**5, 15), (10**7, 35), (10**9, 70)]
)
def test_close_fingerprints_share_a_band_at_every_corpus_size(n_groups, n_masks):
    rng = random.Random(7)
    masks = simhash.band_masks(4, n_groups)
    assert len(masks) == n_masks
    assert all(
        any(not diff & mask for mask in masks)
        for diff in (flip_random_bits(rng, 0, 4) for _ in range(3000))
    )


def test_connected_components_on_path_and_star_graphs(spark):
    paths = [range(100), random.Random(8).sample(range(100, 200), 100)]
    edges = [
        *(pair for path in paths for pair in pairwise(path)),
        *((299, leaf) for leaf in range(200, 299)),
    ]
    result_df = connected_components(
        table(
            spark, "node BIGINT, smaller BIGINT", [sorted(pair)[::-1] for pair in edges]
        )
    )
    assert rows(result_df) == [
        (node, node // 100 * 100) for node in range(300) if node % 100
    ]


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplication_keeps_one_row_per_group_and_groups_blank_texts(
    spark, max_broadcast_ids
):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    deduped_df = simhash.drop_near_duplicates(
        edge_case_df, max_broadcast_ids=max_broadcast_ids
    )
    assert deduped_df.columns == edge_case_df.columns
    assert rows(deduped_df, "doc_id", "count") == [
        (doc_id, "mine") for doc_id in (None, -(2**63), 0, 3, 4, 5, 7, 8, 9)
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (
        prose(random.Random(seed), 400) for seed in (0, 1, 3, 4)
    )
    near_third = f"{third} and more"
    near_fourth = f"{fourth} and more"
    for text, near_duplicate in [(third, near_third), (fourth, near_fourth)]:
        assert (
            0
            < (plain_fingerprint(text) ^ plain_fingerprint(near_duplicate)).bit_count()
            <= 4
        )
    groups = {
        "first": [(1, first), (2, first), (None, first)],
        "second": [(2, second), (3, second)],
        "third": [(4, third), (4, near_third), (5, third)],
        "fourth": [(None, fourth), (None, fourth), (None, near_fourth)],
        "fifth": [(None, "a text of its own")],
    }
    records = [
        (*member, name) for name, members in groups.items() for member in members
    ]
    deduped_df = simhash.drop_near_duplicates(
        table(spark, "doc_id BIGINT, text STRING, name STRING", records)
    )
    expected = [
        ("fifth", None),
        ("first", 1),
        ("fourth", None),
        ("second", 2),
        ("third", 4),
    ]
    assert rows(deduped_df, "name", "doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.drop_near_duplicates(documents(spark, []))) == []
