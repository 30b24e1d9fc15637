"""Versioned model artifacts. A stored version is never overwritten."""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.inputs import create_literal_df
from marketspark.sources.store import Store


@dataclass(frozen=True)
class TrainingData:
    """Training set metadata. ``data_snapshot`` is an order-independent fingerprint of the rows."""

    train_start: datetime.date | None
    train_end: datetime.date | None
    n_train: int
    data_snapshot: str

    @classmethod
    def of(cls, df: DataFrame, last_date: str = "date") -> TrainingData:
        """Summarize ``df`` in one pass. ``last_date`` names the column with the latest date each row depends on."""
        fingerprint = F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0))
        start, end, count, digest = df.agg(
            F.min("date"), F.max(last_date), F.count("*"), F.hex(fingerprint)
        ).first()
        return cls(start, end, count, f"rows-{count}-xxh64-{digest.lower()}")


@dataclass(frozen=True)
class Artifact:
    """A stored model version, with its path, training set metadata and the details reported by its trainer."""

    version: str
    name: str
    path: str
    data: TrainingData
    details: dict

    def require_trained_before(self, test_start: datetime.date) -> None:
        """Raise if the training data extends into the test period, as it may for a model stored by an earlier run."""
        if self.data.train_end and self.data.train_end >= test_start:
            raise ValueError(
                f"Version {self.version} has learned from its test period, which starts on {test_start}"
            )


def find_artifact(store: Store, version: str) -> Artifact | None:
    """Return the stored artifact for ``version``, or ``None`` if it does not exist."""
    row = store.model_artifacts.read().filter(F.col("model_version") == version).first()
    if row is None:
        return None
    data = TrainingData(row.train_start, row.train_end, row.n_train, row.data_snapshot)
    return Artifact(
        version,
        row.model_name,
        f"{store.root}/{row.folder}",
        data,
        json.loads(row.details),
    )


def get_or_train_artifact(
    store: Store,
    version: str,
    name: str,
    train_fn: Callable[[str], tuple[TrainingData, dict]],
) -> Artifact:
    """Return the artifact for ``version``, calling ``train_fn`` to create it only if it is not stored yet.

    ``train_fn`` writes the model's files to the path it is given. Every attempt gets a new path, and the version
    is committed by writing its metadata row, so an interrupted run never exposes a partially written version.
    """
    if existing := find_artifact(store, version):
        if existing.name != name:
            raise ValueError(
                f"Version {version} is already taken by a {existing.name} model"
            )
        return existing
    folder = f"artifacts/{uuid.uuid4().hex}"
    data, details = train_fn(f"{store.root}/{folder}")
    row = {
        "model_version": version,
        "model_name": name,
        "details": json.dumps(details),
        "folder": folder,
    }
    store.model_artifacts.append(
        create_literal_df(
            store.spark, [row | asdict(data)], store.model_artifacts.schema
        )
    )
    return Artifact(version, name, f"{store.root}/{folder}", data, details)
