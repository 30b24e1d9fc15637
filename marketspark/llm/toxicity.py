"""Toxicity severity grading using cumulative-link ordinal regression (McCullagh, 1980).

A text's latent severity is the sum of its sparse feature weights. All grades share those weights and differ only in
their ordered thresholds: ``P(grade > k) = sigmoid(latent - threshold[k])``. The features are the hashed words and word
prefixes in the text. Weights are non-negative, so surrounding toxic content with benign text cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import with_struct_fields
from marketspark.llm.learning import Adam, sigmoid
from marketspark.llm.sampling import Examples, sample_examples
from marketspark.llm.words import Words, iter_bounded_spans, top_bits
from marketspark.llm.workers import map_texts

FEATURE_BITS = 48
PREFIX_SIZES = (4, 5, 6, 7)
MAX_EXAMPLES = 8000
MAX_EXAMPLE_BYTES = 1 << 25

# Feature selection thresholds: minimum document frequency in toxic texts, and length-adjusted lift over clean texts.
_MIN_TEXTS = 2
_MIN_LIFT = 4.0
_L1_PENALTY = 0.1
_L2_PENALTY = 0.02
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_PREDICTION_TYPE = (
    "STRUCT<expected_severity: DOUBLE, grade: INT, toxic: BOOLEAN, toxic_probability: DOUBLE, "
    "grade_probabilities: ARRAY<DOUBLE>>"
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model: sorted feature hashes, their weights, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def latent(self, features: np.ndarray) -> float:
        """Return the latent severity: the sum of the weights of the given distinct features."""
        return float(self.weights[_find_sorted_indices(self.features, features)].sum())

    def predict(self, text: bytes) -> tuple[float, int, bool, float, list[float]]:
        """Return the expected grade, median grade, toxic flag (median > 0), P(grade > 0) and grade probabilities."""
        tail_probs = np.concatenate(
            [
                [1.0],
                sigmoid(self.latent(extract_text_features(text)) - self.thresholds),
                [0.0],
            ]
        )
        grade = int(np.count_nonzero(tail_probs[1:] >= 0.5))
        return (
            float(tail_probs[1:].sum()),
            grade,
            grade > 0,
            float(tail_probs[1]),
            (tail_probs[:-1] - tail_probs[1:]).tolist(),
        )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the distinct feature hashes of the full text in ascending order."""
    features = np.empty(0, np.int64)
    for span in iter_bounded_spans(text):
        features = np.sort(
            np.concatenate(
                [features, top_bits(Words(span).hashes(PREFIX_SIZES), FEATURE_BITS)]
            )
        )
        features = features[np.diff(features, prepend=-1) > 0]
    return features


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    split_top_grade: int = 1,
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> SeverityModel:
    """Fit a severity model on at most ``max_rows`` untruncated texts, totalling at most ``max_bytes``.

    Labels are grades starting at 0 (clean), so binary labels give a single threshold. If ``split_top_grade`` exceeds 1,
    the top-grade texts are ranked by an initial fit and split into that many equal-sized grades before refitting.
    Rows with a null or negative ``label_col`` are ignored. If no label is above 0, the model always predicts clean.
    """
    labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label >= 0")
    return train_model(
        sample_examples(documents, labels, max_rows, max_bytes), split_top_grade
    )


def score_toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic``, ``toxic_probability`` and ``grade_probabilities``.

    The full ``text`` is scored. Null or empty texts have no features and get the lowest possible severity.
    All rows are preserved, as are existing columns unless they share a name with an output column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        documents,
        map_texts(
            documents,
            lambda text: broadcast_model.value.predict(text),
            _PREDICTION_TYPE,
        ),
    )


def train_model(examples: Examples, split_top_grade: int = 1) -> SeverityModel:
    """Train a severity model on texts labelled with their grades."""
    feature_rows = [extract_text_features(text) for text in examples.texts]
    grades = np.array(examples.labels, np.int64)
    if not grades.any():
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.empty(0))

    # The sample is class-balanced, so reweight it to match the population's grade distribution.
    sample_weights = (
        np.array([examples.population[grade] for grade in examples.labels])
        / np.bincount(grades)[grades]
    )
    sample_weights /= sample_weights.min()
    features = _select_features_by_lift(feature_rows, grades > 0)
    model = _fit_ordinal(feature_rows, grades, sample_weights, features)
    if split_top_grade > 1:
        top_indices = np.flatnonzero(grades == grades.max())
        ranked = top_indices[
            np.argsort(
                [model.latent(feature_rows[i]) for i in top_indices], kind="stable"
            )
        ]
        grades[ranked] += (
            np.arange(len(ranked)) * min(split_top_grade, len(ranked)) // len(ranked)
        )
        model = _fit_ordinal(feature_rows, grades, sample_weights, model.features)
    return model


def _fit_ordinal(
    feature_rows: Sequence[np.ndarray],
    grades: np.ndarray,
    sample_weights: np.ndarray,
    features: np.ndarray,
) -> SeverityModel:
    """Fit the feature weights and thresholds by maximising the penalised likelihood of ``grades``."""
    feature_indices = [_find_sorted_indices(features, row) for row in feature_rows]
    row_indices = np.repeat(
        np.arange(len(feature_rows)), [len(indices) for indices in feature_indices]
    )
    col_indices = np.concatenate(feature_indices)
    # Parameterise the thresholds as the first threshold followed by positive gaps, so that they stay ordered.
    weights = np.zeros(len(features))
    gaps = np.ones(grades.max())
    optimizer = Adam([weights, gaps])
    for step in range(_TRAINING_STEPS):
        latent = np.bincount(row_indices, weights[col_indices], len(feature_rows))
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        lower, upper = bounds[grades], bounds[grades + 1]
        width_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        grad_lower = sample_weights * (sigmoid(lower - latent) + width_term)
        grad_upper = sample_weights * (-sigmoid(latent - upper) - width_term)
        grad_weights = np.bincount(
            col_indices, -(grad_lower + grad_upper)[row_indices], len(features)
        )
        grad_bounds = np.bincount(grades, grad_lower, len(bounds)) + np.bincount(
            grades + 1, grad_upper, len(bounds)
        )
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1]
        optimizer.step(
            [grad_weights + _L1_PENALTY + _L2_PENALTY * weights, grad_gaps],
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 1e-3, out=gaps[1:])
    return SeverityModel(features[weights > 0], weights[weights > 0], np.cumsum(gaps))


def _select_features_by_lift(
    feature_rows: Sequence[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    toxic = np.concatenate([row for row, flag in zip(feature_rows, is_toxic) if flag])
    clean = np.sort(
        np.concatenate(
            [toxic[:0], *(row for row, flag in zip(feature_rows, is_toxic) if not flag)]
        )
    )
    features, n_toxic = np.unique(toxic, return_counts=True)
    n_clean = np.searchsorted(clean, features, side="right") - np.searchsorted(
        clean, features
    )
    return features[
        (n_toxic >= _MIN_TEXTS)
        & (n_toxic * len(clean) >= _MIN_LIFT * n_clean * len(toxic))
    ]


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``targets`` in ``sorted_values``, skipping any that are not present."""
    indices = np.searchsorted(sorted_values, targets)
    in_bounds = indices < len(sorted_values)
    return indices[in_bounds][sorted_values[indices[in_bounds]] == targets[in_bounds]]
