"""Named snapshots of the raw price table, which keep training reproducible after bars are corrected."""

from __future__ import annotations

from dataclasses import replace

from marketspark.models import markov
from marketspark.models.artifacts import Artifact, TrainingData, get_or_train_artifact
from marketspark.schemas import BAR_KEY
from marketspark.sources.store import Store


def take_snapshot(store: Store, name: str) -> bool:
    """Snapshot the raw table under ``name``. Return False without writing if that snapshot already exists.

    The snapshot shares no files with the table, so it survives compaction and cleanup of superseded directories.
    """
    snapshot = store.snapshot(name)
    if snapshot.exists():
        return False
    snapshot.replace(store.raw_prices.read())
    return True


def train_from_snapshot(store: Store, name: str, version: str) -> Artifact:
    """Fit a per-ticker Markov model on a snapshot, and store it with ``name`` as its ``data_snapshot``."""
    snapshot = store.snapshot(name)
    if not snapshot.exists():
        raise ValueError(f"There is no snapshot {name}")

    def train(path: str) -> tuple[TrainingData, dict]:
        train_df = snapshot.read().select(*BAR_KEY, "close")
        markov.fit(markov.transitions(train_df)).write.parquet(path)
        data_summary = TrainingData.of(train_df)
        return replace(data_summary, data_snapshot=name), {
            "pooled": False,
            "fingerprint": data_summary.data_snapshot,
        }

    artifact = get_or_train_artifact(store, version, markov.MODEL_NAME, train)
    if artifact.data.data_snapshot != name:
        raise ValueError(
            f"Version {version} was fitted to other data than snapshot {name}"
        )
    return artifact
