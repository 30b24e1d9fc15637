"""SimHash near-deduplication using exact, tiled Hamming distance comparison.

Fingerprints are sorted by popcount and split into tiles. Each pair of tiles is compared with one vectorised XOR and
popcount, or skipped if their popcount ranges are further apart than the Hamming radius.

Comparing all pairs of tiles would still be quadratic in corpus size, so fingerprints are first hash-partitioned into
groups of a few tiles. With the bits divided into ``radius + k`` bands, two fingerprints within the radius match exactly
in at least ``k`` bands. Partitioning once per combination of ``k`` bands therefore puts every such pair in a common
group, giving the same result as an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketspark.llm.columns import unique_column_name
from marketspark.llm.components import UnionFind, connected_components
from marketspark.llm.words import iter_spans
from marketspark.llm.workers import add_package_to_worker_path, map_texts
from marketspark.session import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_ROWS = 256
GROUP_ROWS = 2048
# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is set if it is set in more than half the shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for span in iter_spans(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + span.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), SEED)).view(np.int64))
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints cover the full text regardless of length, and are linked at Hamming distance <= ``radius``. Null, empty
    and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved. ``component_id``
    ignores null ids, so it is null only if every id in the component is null. Other columns are ignored, and empty
    input gives empty output.
    """
    fingerprints = materialize(
        documents.select("doc_id", _fingerprints(documents, shingle_words))
    )
    return fingerprint_components(fingerprints, radius, group_rows)


def fingerprint_components(
    fingerprints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Add ``component_id`` to materialized (``doc_id``, ``fingerprint``) rows, comparing only distinct fingerprints."""
    components = _distinct_fingerprint_components(fingerprints, radius, group_rows)
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Rows are dropped with an anti join on id: a broadcast join for
    up to ``max_broadcast_ids`` ids, otherwise a shuffle hash join, which avoids sorting the texts. Only rows whose id
    is ambiguous (null or duplicated) are fingerprinted again and deduplicated by component.
    """
    fingerprint_col = _fingerprints(documents, shingle_words)
    fingerprints = materialize(documents.select("doc_id", fingerprint_col))
    components = _distinct_fingerprint_components(fingerprints, radius, GROUP_ROWS)
    doc_id = F.col("doc_id")
    is_canonical = doc_id.eqNullSafe(F.col("component_id"))
    grouped_by_id = fingerprints.join(components, "fingerprint").groupBy("doc_id")
    id_stats = grouped_by_id.agg(
        F.bool_or(is_canonical).alias("is_first"), F.count("*").alias("n_rows")
    )
    flagged_ids = materialize(
        id_stats.filter("NOT is_first OR n_rows > 1 OR doc_id IS NULL")
    )
    n_flagged, n_ambiguous = flagged_ids.selectExpr(
        "count(*)", "count_if(is_first)"
    ).first()

    def filter_by_ids(ids: DataFrame, n_ids: int, how: str) -> DataFrame:
        join_key = unique_column_name(documents, "listed_id")
        strategy = "broadcast" if n_ids <= max_broadcast_ids else "shuffle_hash"
        ids = ids.select(doc_id.alias(join_key)).hint(strategy)
        return documents.filter(doc_id.isNotNull()).join(
            ids, doc_id == F.col(join_key), how
        )

    deduplicated = filter_by_ids(flagged_ids, n_flagged, "left_anti")
    if not n_ambiguous:
        return deduplicated
    ambiguous = filter_by_ids(flagged_ids.filter("is_first"), n_ambiguous, "left_semi")
    candidates = ambiguous.union(documents.filter(doc_id.isNull())).select(
        "doc_id", fingerprint_col, F.struct("*").alias("row")
    )
    min_hash_row = F.min_by("row", F.xxhash64("row.text")).alias("row")
    canonical_rows = (
        candidates.groupBy("doc_id", "fingerprint")
        .agg(min_hash_row)
        .join(components, "fingerprint")
        .filter(is_canonical)
    )
    return deduplicated.union(
        canonical_rows.groupBy("root").agg(min_hash_row).select("row.*")
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Return edges (``node``, ``smaller``) that give the same connected components as all pairs within ``radius``.

    ``distinct_fingerprints`` must be materialized and unique on ``fingerprint``. Groups average ``group_rows`` rows.
    Skewed groups of more than twice that size, such as those caused by many near-duplicates, are split into parts, and
    each pair of parts is compared in a separate task.
    """
    if not 0 <= radius <= 32:
        raise ValueError("The radius must lie between 0 and 32 bits")
    add_package_to_worker_path(distinct_fingerprints.sparkSession)
    n_groups = max(math.ceil(distinct_fingerprints.count() / group_rows), 1)
    fingerprint_col = F.col("fingerprint")
    group_ids = [
        mask_index * n_groups
        + F.pmod(
            F.xxhash64(fingerprint_col.bitwiseAND(F.lit(mask).cast("long"))),
            F.lit(n_groups),
        )
        for mask_index, mask in enumerate(band_masks(radius, n_groups))
    ]
    assignments = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*group_ids)).alias("group")
    )
    skewed_groups = (
        assignments.groupBy("group")
        .agg(F.ceil(F.count("*") / (2 * group_rows)).alias("n_parts"))
        .filter("n_parts > 1")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    replicated = assignments.join(materialize(skewed_groups), "group", "left").select(
        "fingerprint",
        "group",
        F.pmod(F.xxhash64(fingerprint_col), n_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("other"),
    )
    part_pair_cols = F.least("part", "other").alias("low"), F.greatest(
        "part", "other"
    ).alias("high")

    def find_group_edges(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (scalar.as_py() for scalar in key)
        fingerprints = table["fingerprint"].to_numpy()
        parts = table["part"].to_numpy()
        union_find = UnionFind(fingerprints)
        right = None if low == high else np.flatnonzero(parts == high)
        for pairs in find_close_pairs(
            fingerprints.view(np.uint64), np.flatnonzero(parts == low), right, radius
        ):
            union_find.link(*pairs)
        roots = union_find.smallest_ids()
        return pa.table(
            {
                "node": fingerprints[roots < fingerprints],
                "smaller": roots[roots < fingerprints],
            }
        )

    grouped = replicated.select(
        "fingerprint", "group", "part", *part_pair_cols
    ).groupBy("group", "low", "high")
    return grouped.applyInArrow(find_group_edges, "node BIGINT, smaller BIGINT")


def band_masks(radius: int, n_groups: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Each mask covers the fewest bands that give enough distinct values to fill ``n_groups`` evenly.
    """
    bands_per_mask = next(
        (k for k in range(1, 4) if 2 ** (64 * k // (radius + k)) >= 2 * n_groups), 4
    )
    n_bands = radius + bands_per_mask
    bands = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    return [
        int(np.uint64(sum(band_subset)).view(np.int64))
        for band_subset in combinations(bands, bands_per_mask)
    ]


def find_close_pairs(
    fingerprints: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    radius: int,
    tile_rows: int = TILE_ROWS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of fingerprints within Hamming distance ``radius``, one batch per compared tile pair.

    The ``left`` indices are compared with the ``right`` indices, or with each other if ``right`` is None.
    """
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)

    def split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
        sorted_indices = indices[np.argsort(popcounts[indices], kind="stable")]
        return [
            sorted_indices[start : start + tile_rows]
            for start in range(0, len(sorted_indices), tile_rows)
        ]

    left_tiles = split_into_tiles(left)
    right_tiles = left_tiles if right is None else split_into_tiles(right)
    for tile_index, left_tile in enumerate(left_tiles):
        for right_tile in right_tiles[tile_index if right is None else 0 :]:
            if (
                max(
                    popcounts[right_tile[0]] - popcounts[left_tile[-1]],
                    popcounts[left_tile[0]] - popcounts[right_tile[-1]],
                )
                > radius
            ):
                continue
            matches = np.flatnonzero(
                np.bitwise_count(
                    fingerprints[left_tile, None] ^ fingerprints[right_tile]
                )
                <= radius
            )
            yield left_tile[matches // len(right_tile)], right_tile[
                matches % len(right_tile)
            ]


def _fingerprints(documents: DataFrame, shingle_words: int) -> Column:
    return map_texts(
        documents, partial(fingerprint, shingle_words=shingle_words), "BIGINT"
    ).alias("fingerprint")


def _distinct_fingerprint_components(
    fingerprints: DataFrame, radius: int, group_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``component_id`` and ``root``, the component's smallest fingerprint."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_fingerprint_edges(distinct_fingerprints, radius, group_rows)
    )
    roots = components.select(
        F.col("node").alias("fingerprint"), F.col("component_id").alias("root")
    )
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "fingerprint", "root", "component_id"
    )
