"""Deterministic, size-bounded sampling for training small models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import deterministic_uniform
from marketspark.session import materialize

MAX_LABELS = 1000


@dataclass(frozen=True)
class Examples:
    """Untruncated sample texts, their labels, and the row count per label in the source table."""

    texts: list[bytes]
    labels: list
    population: dict


def sample_by_hash(df: DataFrame, key: Column, n_rows: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of the ``n_rows`` rows in ``df``, selected and ordered by the hash of ``key``."""
    sample_key = deterministic_uniform(F.lit("sample"), key)
    return (
        df.filter(sample_key * n_rows <= max_rows).orderBy(sample_key).limit(max_rows)
    )


def label_counts(labels: DataFrame) -> dict:
    """Return the row count for each ``label`` value, sorted by label."""
    counts = (
        labels.groupBy("label").count().orderBy("label").limit(MAX_LABELS + 1).collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A label may have at most {MAX_LABELS} different values")
    return dict(counts)


def sample_evenly_by_label(
    labels: DataFrame, population: dict, rows_per_label: float
) -> DataFrame:
    """Sample about ``rows_per_label`` rows per label (all rows if fewer), adding the sample's sort key as ``draw``."""
    count_by_label = F.create_map(
        *(F.lit(value) for pair in population.items() for value in pair)
    )
    sample_key = (
        deterministic_uniform(F.lit("sample"), "doc_id")
        * count_by_label[F.col("label")]
    )
    return labels.withColumn("draw", sample_key).filter(F.col("draw") <= rows_per_label)


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Examples:
    """Collect a class-balanced sample of at most ``max_rows`` untruncated texts, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. The ids are sampled first so that
    the documents are scanned once and not shuffled. Null texts are treated as empty, and duplicate rows count once.
    Any text larger than a quarter of ``max_bytes`` is excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    population = label_counts(labels)
    if not population:
        return Examples([], [], {})
    sampled_ids = (
        sample_evenly_by_label(labels, population, max_rows / len(population))
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    texts = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    sampled = materialize(
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .filter(F.length("text") <= max_bytes // 4)
        .distinct()
    )

    sizes = (
        sampled.select("draw", F.length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows + 1)
        .toArrow()
    )
    n_selected = min(
        max_rows,
        int(
            np.searchsorted(
                np.cumsum(sizes["size"].to_numpy()), max_bytes, side="right"
            )
        ),
    )
    if n_selected < len(sizes):
        sampled = sampled.filter(F.col("draw") < sizes["draw"][n_selected].as_py())
    sample_table = sampled.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    return Examples(
        sample_table["text"].to_pylist(), sample_table["label"].to_pylist(), population
    )
