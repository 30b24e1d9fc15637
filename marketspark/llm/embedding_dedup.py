"""Near-deduplication of embeddings by product quantisation.

Each distinct vector is assigned to one inverted list and probes the lists that may contain a near-duplicate. Table
lookups on the members' PQ codes select candidate pairs, which are verified by exact cosine similarity. Both steps
prune by distance bounds rather than top-k, so no edge is missed, whichever sample the quantiser was fitted on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.components import UnionFind, connected_components
from marketspark.llm.quantizer import Quantizer
from marketspark.llm.sampling import sample_by_hash
from marketspark.llm.vectors import (
    flatten_lists,
    is_valid_vector,
    to_list_array,
    to_matrix,
    search_in_blocks,
    filter_valid_vectors,
)
from marketspark.llm.workers import add_package_to_worker_path
from marketspark.session import materialize

MIN_COSINE = 0.95
LIST_ROWS = 128
CELL_ROWS = 10_000
# Maximum number of scalar values in the quantiser's training sample: 65,536 vectors of dimension 64.
MAX_SAMPLE_VALUES = 1 << 22

_SAMPLE_ROWS_PER_LIST = 8
# A cell is replicated to each of its query blocks, so blocks are this many times the size of a cell.
_CELLS_PER_BLOCK = 3
_TILE_ROWS = 512


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    probe_radius_scale: float = 1.0,
    cell_rows: int = CELL_ROWS,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows (``vec_id``, ``embedding``) match if their double-precision cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its smallest id, and that row is kept. A ``probe_radius_scale`` below 1
    probes fewer lists and may miss matches near the threshold. Inverted lists are searched in cells of about
    ``cell_rows`` vectors; a skewed list is split across several cells.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite element, match nothing
    and are kept. Vectors of different dimensions never match. Exact duplicate rows match each other. Other columns
    are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("The cosine threshold must be at least -1 and below 1")
    add_package_to_worker_path(vectors.sparkSession)
    valid_df = filter_valid_vectors(vectors)
    copy_counts = valid_df.groupBy("dimension", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    distinct_df = materialize(copy_counts)
    edges = materialize(
        _find_similarity_edges(
            distinct_df, min_cosine, probe_radius_scale, cell_rows, max_sample_values
        )
    )

    components = connected_components(edges.filter(F.col("smaller") < F.col("node")))
    match_counts = edges.groupBy("node").agg(F.sum("n_partners").alias("n_partners"))
    matched_nodes = materialize(match_counts.join(components, "node", "left"))

    # Only vectors with exact duplicates need to be joined back to the input to recover their original rows.
    representatives = distinct_df.withColumn("node", F.col("vec_id"))
    duplicates = valid_df.join(
        materialize(
            representatives.filter("copies > 1").select("embedding", "node", "copies")
        ),
        "embedding",
    )
    members = (
        representatives.filter("copies = 1")
        .unionByName(duplicates)
        .join(matched_nodes, "node", "left")
    )
    n_links = F.col("copies") - 1 + F.coalesce("n_partners", F.lit(0))
    clustered_df = members.select(
        "vec_id",
        n_links.alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    vec_id = F.col("vec_id").cast("long")
    invalid_df = vectors.filter(~is_valid_vector()).select(
        vec_id, F.lit(0).alias("n_links"), vec_id.alias("component_id")
    )
    return clustered_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _find_similarity_edges(
    distinct_df: DataFrame,
    min_cosine: float,
    probe_radius_scale: float,
    cell_rows: int,
    max_sample_values: int,
) -> DataFrame:
    """Return one row per task and matched vector (``node``), with its local match count and smallest reachable id."""
    schema = "node BIGINT, n_partners BIGINT, smaller BIGINT"
    n_vectors = distinct_df.count()
    if not n_vectors:
        return distinct_df.sparkSession.createDataFrame([], schema)
    radius = math.sqrt(2 - 2 * min_cosine)
    quantizer_bc = distinct_df.sparkSession.sparkContext.broadcast(
        _fit_quantizer(distinct_df, n_vectors, max_sample_values)
    )
    n_bundles = math.ceil(n_vectors / cell_rows)
    index = materialize(
        _index_vectors(
            distinct_df, quantizer_bc, probe_radius_scale * radius, n_bundles
        )
    )

    members = index.withColumns(
        {"bundle": F.col("list_id") % n_bundles, "probes": F.flatten("probes")}
    )
    n_cells = F.ceil(F.count("*") / (1.5 * cell_rows)).alias("n_cells")
    cell_counts = materialize(members.groupBy("dimension", "bundle").agg(n_cells))
    # Replicate each vector once per probed bundle (a bucket of inverted lists), with only that bundle's probes.
    bundle_probes = index.drop("codes", "error").withColumn(
        "probes", F.explode("probes")
    )
    queries = bundle_probes.withColumn("bundle", F.col("probes")[0] % n_bundles).join(
        cell_counts, ["dimension", "bundle"]
    )
    members = members.join(cell_counts, ["dimension", "bundle"])

    def search(cell: pa.Table, block: pa.Table) -> pa.Table:
        return _search_cell(
            _IndexedVectors(cell),
            _IndexedVectors(block),
            quantizer_bc.value,
            min_cosine,
            radius,
        )

    return search_in_blocks(
        members.withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.col("n_cells"))).drop(
            "n_cells"
        ),
        queries.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1))
        ).drop("n_cells"),
        ["dimension", "bundle", "cell"],
        _CELLS_PER_BLOCK * cell_rows,
        search,
        schema,
    )


def _fit_quantizer(
    distinct_df: DataFrame, n_vectors: int, max_sample_values: int
) -> Quantizer:
    """Fit a quantiser on a bounded sample of the vectors with the most common dimension."""
    dimension, n_rows = (
        distinct_df.groupBy("dimension")
        .count()
        .orderBy(F.desc("count"), "dimension")
        .first()
    )
    embeddings = distinct_df.filter(F.col("dimension") == dimension).select("embedding")
    sample = sample_by_hash(
        embeddings, F.col("embedding"), n_rows, max(max_sample_values // dimension, 64)
    )
    points = _l2_normalize(to_matrix(sample.toArrow()["embedding"]))
    return Quantizer.fit(
        points,
        math.ceil(min(n_vectors / LIST_ROWS, len(points) / _SAMPLE_ROWS_PER_LIST)),
    )


def _index_vectors(
    distinct_df: DataFrame,
    quantizer_bc: Broadcast[Quantizer],
    radius: float,
    n_bundles: int,
) -> DataFrame:
    """Add each vector's ``list_id``, PQ ``codes``, quantisation ``error`` and ``probes`` (list ids, by bundle)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension in np.unique(dimensions):
                for tile in _split_into_tiles(np.flatnonzero(dimensions == dimension)):
                    rows = batch.take(tile)
                    points = quantizer_bc.value.project(
                        _l2_normalize(to_matrix(rows["embedding"]))
                    )
                    list_ids, codes, errors = quantizer_bc.value.encode(points)
                    probe_mask = quantizer_bc.value.probes(points, list_ids, radius)
                    index_columns = {
                        "list_id": list_ids.astype(np.int32),
                        "codes": pa.array(map(bytes, codes), pa.binary()),
                        "error": errors,
                        "probes": _group_probes_by_bundle(probe_mask, n_bundles),
                    }
                    yield pa.record_batch(
                        dict(zip(rows.schema.names, rows.columns)) | index_columns
                    )

    schema = f"{distinct_df.schema.toDDL()}, list_id INT, codes BINARY, error FLOAT, probes ARRAY<ARRAY<INT>>"
    return distinct_df.mapInArrow(encode_batches, schema)


def _group_probes_by_bundle(probe_mask: np.ndarray, n_bundles: int) -> pa.ListArray:
    """Group each row's probed list ids into one array per bundle, omitting empty bundles."""
    order = np.argsort(
        np.arange(probe_mask.shape[1]) % n_bundles, kind="stable"
    ).astype(np.int32)
    rows, columns = np.nonzero(probe_mask[:, order])
    group_keys, sizes = np.unique(
        rows * n_bundles + order[columns] % n_bundles, return_counts=True
    )
    return to_list_array(
        to_list_array(order[columns], sizes),
        np.bincount(group_keys // n_bundles, minlength=len(probe_mask)),
    )


class _IndexedVectors:
    """NumPy representation of an Arrow table of indexed vectors."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows
        self.ids, self.copies, self.lists = (
            rows[name].to_numpy() for name in ("vec_id", "copies", "list_id")
        )
        self.vectors = _rescale_vectors(to_matrix(rows["embedding"]))
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        probed_list_ids, counts = flatten_lists(rows["probes"])
        self._probes = np.sort(
            probed_list_ids.astype(np.int64) * len(rows)
            + np.repeat(np.arange(len(rows)), counts)
        )

    def probing(self, list_id: int) -> np.ndarray:
        """Return the indices of the rows that probe ``list_id``."""
        start, stop = np.searchsorted(
            self._probes, [list_id * len(self.ids), (list_id + 1) * len(self.ids)]
        )
        return self._probes[start:stop] % len(self.ids)

    def probe(self, row_indices: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each given row probes each given list."""
        list_ids, inverse = np.unique(list_ids, return_inverse=True)
        probe_keys = list_ids.astype(np.int64) * len(self.ids) + row_indices[:, None]
        return (
            self._probes.take(np.searchsorted(self._probes, probe_keys), mode="clip")
            == probe_keys
        )[:, inverse]


def _search_cell(
    cell: _IndexedVectors,
    block: _IndexedVectors,
    quantizer: Quantizer,
    min_cosine: float,
    radius: float,
) -> pa.Table:
    ids = np.concatenate([cell.ids, block.ids])
    union_find = UnionFind(ids)
    n_matches = np.zeros(len(ids), np.int64)
    for members, queries, candidate_mask in _find_candidate_pairs(
        cell, block, quantizer, radius
    ):
        cosines = (
            cell.vectors[members]
            @ block.vectors[queries].T
            / np.outer(cell.norms[members], block.norms[queries])
        )
        is_match = candidate_mask & (cosines >= min_cosine)
        n_matches[members] += is_match @ block.copies[queries]
        n_matches[len(cell.ids) + queries] += cell.copies[members] @ is_match
        rows, columns = np.nonzero(is_match)
        union_find.link(members[rows], len(cell.ids) + queries[columns])
    return pa.table(
        {"node": ids, "n_partners": n_matches, "smaller": union_find.smallest_ids()}
    ).filter(n_matches > 0)


def _find_candidate_pairs(
    cell: _IndexedVectors, block: _IndexedVectors, quantizer: Quantizer, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield member indices, query indices and a mask of the pairs that pass the PQ distance bound.

    Each pair is emitted at most once across the whole job.
    """
    codes = np.frombuffer(b"".join(cell.rows["codes"].to_pylist()), np.uint8).reshape(
        len(cell.ids), -1
    )
    errors = cell.rows["error"].to_numpy()
    points = quantizer.project(block.vectors / block.norms[:, None])
    for list_id in np.unique(cell.lists).tolist():
        for members in _split_into_tiles(np.flatnonzero(cell.lists == list_id)):
            for queries in _split_into_tiles(block.probing(list_id)):
                within_bound = quantizer.may_lie_within(
                    points[queries], list_id, codes[members], errors[members], radius
                )
                member_mask = within_bound.any(axis=1)
                query_mask = within_bound.any(axis=0)
                member_idx = members[member_mask]
                query_idx = queries[query_mask]
                # Deduplicate symmetric pairs: if both vectors probe each other's list, the smaller id is the query.
                is_redundant = cell.probe(member_idx, block.lists[query_idx]) & (
                    cell.ids[member_idx, None] <= block.ids[query_idx]
                )
                candidate_mask = (
                    within_bound[member_mask][:, query_mask] & ~is_redundant
                )
                if candidate_mask.any():
                    yield member_idx, query_idx, candidate_mask


def _split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _TILE_ROWS]
        for start in range(0, len(indices), _TILE_ROWS)
    ]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
