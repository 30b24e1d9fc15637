"""Sharding by hierarchical weighted rendezvous hashing, using only built-in Spark functions.

Each row is routed from the root through a region and a rack to a shard. At each level, every child gets an exponential
draw ``-ln(u) / weight``, where ``u`` is hashed from the row's key and the child's name, and the child with the smallest
draw is selected. Selection probability is proportional to weight, and because sibling draws are independent, rows move
only into or out of subtrees whose weight has changed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from json import dumps
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import deterministic_uniform
from marketspark.llm.numbering import with_group_row_number

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree, identified by its region, rack and shard numbers.

    A ``vacant`` shard takes part in hashing but stores no rows: its keys fall back to the next-ranked shard.
    Filling a vacancy or vacating a shard therefore never moves rows between other shards.
    """

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    vacant: bool = False


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equal-weight shards 0 to ``n_shards - 1``, padding the last region with vacant shards for future growth."""
    shards_per_region = racks_per_region * shards_per_rack
    shard_ids = range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    return [
        Shard(n // shards_per_region, n // shards_per_rack, n, vacant=n >= n_shards)
        for n in shard_ids
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. All null keys map to the same shard."""
    if all(leaf.vacant for leaf in tree) or any(leaf.weight <= 0 for leaf in tree):
        raise ValueError(
            "A tree needs a shard that is not vacant, and positive weights"
        )
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique")
    children = F.from_json(F.lit(dumps(_nodes(tree, LEVELS))), _nodes_type(LEVELS))
    for depth in range(len(LEVELS) - 1):
        children = _select_node(key, children, LEVELS[depth:])["children"]
    return _select_node(key, children, LEVELS[-1:])["name"]


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", row_id: str | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    The shard depends only on the key, so texts may be null, empty or long. Rows with equal or null keys share a shard
    but get distinct slots. Existing ``shard`` and ``slot`` columns are replaced; all others are preserved. Empty input
    gives empty output. For skewed keys, such as a host, pass a unique ``row_id`` to spread the numbering across tasks.
    """
    # Make the expression non-nullable so Spark does not evaluate it again for a null check before the join.
    shard = F.coalesce(shard_for_key(F.col(key), tree), F.lit(0))
    return with_group_row_number(
        df.withColumn("shard", shard), "shard", [row_id or key], "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to a new directory as Parquet files, partitioned by ``shard`` and sorted by ``slot``."""
    file_index = F.floor(F.col("slot") / rows_per_file)
    partitioned = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _select_node(key: Column, siblings: Column, levels: Sequence[str]) -> Column:
    candidates = F.transform(
        siblings,
        lambda node: F.struct(_arrival_time(key, node, levels), node.alias("node")),
    )
    return F.array_min(candidates)["node"]


def _exponential_draw(key: Column, node: Column, level: str) -> Column:
    return (
        -F.ln(deterministic_uniform(F.lit(level), node["name"], key)) / node["weight"]
    )


def _arrival_time(key: Column, node: Column, levels: Sequence[str]) -> Column:
    """Return the node's draw plus the delay from its smallest child draw to the arrival of its first non-vacant shard.

    The exponential distribution is memoryless, so the sum is distributed like a draw using only the non-vacant weight.
    """
    level, *child_levels = levels
    if child_levels:
        first_arrival = F.array_min(
            F.transform(
                node["children"], lambda child: _arrival_time(key, child, child_levels)
            )
        )
        delay = first_arrival - F.array_min(
            F.transform(
                node["children"],
                lambda child: _exponential_draw(key, child, child_levels[0]),
            )
        )
    else:
        delay = F.lit(math.inf)
    return _exponential_draw(key, node, level) + F.when(
        node["has_vacancy"], delay
    ).otherwise(0.0)


def _nodes(leaves: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    get_name, nodes = attrgetter(levels[0]), []
    for name, group in groupby(sorted(leaves, key=get_name), get_name):
        members = list(group)
        node = {
            "name": name,
            "weight": math.fsum(leaf.weight for leaf in members),
            "has_vacancy": any(leaf.vacant for leaf in members),
        }
        nodes.append(
            node | {"children": _nodes(members, levels[1:])} if levels[1:] else node
        )
    return nodes


def _nodes_type(levels: Sequence[str]) -> str:
    children_field = f", children: {_nodes_type(levels[1:])}" if levels[1:] else ""
    return f"ARRAY<STRUCT<name: INT, weight: DOUBLE, has_vacancy: BOOLEAN{children_field}>>"
