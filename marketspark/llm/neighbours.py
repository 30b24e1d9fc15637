"""Approximate nearest neighbour search using one HNSW graph per shard, with results merged across shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.hnsw import NO_NEIGHBOUR, HnswGraph
from marketspark.llm.vectors import (
    flatten_lists,
    to_list_array,
    to_matrix,
    search_in_blocks,
    filter_valid_vectors,
)
from marketspark.llm.workers import add_package_to_worker_path
from marketspark.session import materialize

SHARD_ROWS = 10_000
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 128
QUERY_BLOCK_ROWS = 20_000

_SEARCH_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam_width: int = BUILD_BEAM,
) -> DataFrame:
    """Index all valid (``vec_id``, ``embedding``) rows. The index is a plain DataFrame that can be saved and reloaded.

    Vectors of each ``dimension`` are hash-partitioned by id into shards of about ``shard_rows``, so clusters and
    duplicate vectors cannot cause skew. Each index row is a ``node`` of a ``shard``: a distinct ``embedding``, the
    ``vec_ids`` that share it, its top ``level``, and its ``neighbours`` across all layers as a flat array.
    """
    if degree < 2:
        raise ValueError("The degree must be 2 or more")
    add_package_to_worker_path(vectors.sparkSession)
    valid_vectors = filter_valid_vectors(vectors)
    shard_counts = materialize(
        valid_vectors.groupBy("dimension").agg(
            F.ceil(F.count("*") / shard_rows).alias("n_shards")
        )
    )
    n_partitions = shard_counts.agg(F.max("n_shards")).first()[0] or 1
    shard_id = F.pmod(F.xxhash64("vec_id"), F.col("n_shards")).cast("int")
    sharded = valid_vectors.join(shard_counts, "dimension").select(
        "dimension", shard_id.alias("shard"), "vec_id", "embedding"
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        points = to_matrix(rows["embedding"])
        _, first_indices, inverse = np.unique(
            points, axis=0, return_index=True, return_inverse=True
        )
        nodes = np.random.default_rng(0).permutation(len(first_indices))
        first_indices = first_indices[np.argsort(nodes)]
        graph = HnswGraph.build(points[first_indices], degree, beam_width)
        node_ids, vec_ids = np.unique(
            np.stack([nodes[inverse], rows["vec_id"].to_numpy()]), axis=1
        )
        graph_columns = {
            "node": np.arange(len(first_indices), dtype=np.int32),
            "vec_ids": to_list_array(vec_ids, np.bincount(node_ids)),
            "level": graph.levels,
            "neighbours": to_list_array(*graph.to_flat()),
        }
        return pa.table(
            {
                name: rows[name].take(first_indices)
                for name in ("dimension", "shard", "embedding")
            }
            | graph_columns
        )

    schema = (
        f"dimension INT, shard INT, embedding {valid_vectors.schema['embedding'].dataType.simpleString()}, node INT, "
        "vec_ids ARRAY<BIGINT>, level INT, neighbours ARRAY<INT>"
    )
    return (
        sharded.repartitionById(n_partitions, "shard")
        .groupBy("dimension", "shard")
        .applyInArrow(build_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Search a materialized index for the approximate ``k`` nearest neighbours of each query, excluding itself.

    ``queries`` has ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``
    (double-precision Euclidean distance). Ties are broken by the smaller id. Every query block is searched against
    every shard, and a larger ``beam_width`` improves recall.
    """
    shards = materialize(
        index.groupBy("dimension").agg(F.max("shard").alias("last_shard"))
    )
    shard_ids = F.explode(F.sequence(F.lit(0), "last_shard")).alias("shard")
    shard_queries = (
        filter_valid_vectors(queries)
        .groupBy("vec_id", "dimension")
        .agg(F.min("embedding").alias("embedding"))
    )
    shard_queries = shard_queries.join(shards, "dimension").select(
        "dimension", shard_ids, "vec_id", "embedding"
    )

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("node"), query_block, k, max(beam_width, k + 1)
        )

    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    candidates = search_in_blocks(
        index, shard_queries, ["dimension", "shard"], block_rows, search_block, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index ``vectors`` in shared storage and search the index for ``queries``. See ``search_index`` for the schema.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component, are dropped
    from both inputs. A query is compared only with vectors of the same dimension and returns fewer than ``k`` rows if
    there are not enough. Duplicate rows count once. Other columns are ignored, and empty input returns no rows.
    """
    return search_index(materialize(build_index(vectors, shard_rows)), queries, k)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    graph = HnswGraph.from_flat(
        to_matrix(shard["embedding"]),
        shard["level"].to_numpy(),
        flatten_lists(shard["neighbours"])[0],
    )
    vec_ids, id_counts = flatten_lists(shard["vec_ids"])
    id_offsets = np.cumsum(id_counts) - id_counts
    results = []
    for batch in query_block.to_batches(_SEARCH_BATCH_SIZE):
        points = to_matrix(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        nearest = graph.search(points, beam_width)
        rows = np.nonzero(nearest != NO_NEIGHBOUR)[0]
        nodes = nearest[nearest != NO_NEIGHBOUR]
        scores = np.sqrt(np.square(graph.vectors[nodes] - points[rows]).sum(axis=1))

        # Only a node's first k ids can reach the top k. Take one extra in case the query's own id is among them.
        candidate_counts = np.minimum(id_counts[nodes], k + 1)
        pair_indices = np.repeat(np.arange(len(nodes)), candidate_counts)
        candidate_ids = vec_ids[
            id_offsets[nodes[pair_indices]] + _positions_within_runs(pair_indices)
        ]
        rows = rows[pair_indices]
        scores = scores[pair_indices]
        order = np.lexsort((candidate_ids, scores, rows))
        order = order[candidate_ids[order] != query_ids[rows[order]]]
        top_k = order[_positions_within_runs(rows[order]) < k]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": candidate_ids[top_k],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
