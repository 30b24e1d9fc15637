"""Text quality classifier implemented as a byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. The byte embeddings of each chunk are convolved with learned filters and
max-pooled, the results are averaged across chunks, and a logistic output layer produces a single probability.
Averaging prevents one unusual passage from dominating the score of a long document.

A fixed filter cannot detect repetition of arbitrary words, so each byte is embedded together with a repeat flag that
indicates whether the byte sequence starting there also occurred shortly before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.columns import unique_column_name
from marketspark.llm.learning import Adam, sigmoid
from marketspark.llm.sampling import Examples, sample_examples
from marketspark.llm.workers import map_texts

MIN_SCORE = 0.7
MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 1 << 25

CHUNK_BYTES = 256
FILTER_BYTES = 16
STRIDE = 4
EMBEDDING_SIZE = 8
N_FILTERS = 32
# A four-byte sequence is flagged as a repeat if it also starts at most this many bytes earlier.
REPEAT_WINDOW = 24

_PADDING_SYMBOL = 512
_N_SYMBOLS = _PADDING_SYMBOL + 1
_N_POSITIONS = (CHUNK_BYTES - FILTER_BYTES) // STRIDE + 1
_CHUNK_BATCH_SIZE = 32
_TRAINING_STEPS = 300
_BATCH_SIZE_PER_LABEL = 8
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityNetwork:
    """Network weights: 256 byte embeddings, the repeat flag's ``echo_embedding``, the filters and the output layer."""

    byte_embeddings: np.ndarray
    echo_embedding: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityNetwork:
        """Initialize a network with small random filters that scores every text as 0.5."""
        return cls(
            rng.normal(0, 0.05, (256, EMBEDDING_SIZE)).astype(np.float32),
            rng.normal(0, 0.5, EMBEDDING_SIZE).astype(np.float32),
            rng.normal(0, 0.05, (FILTER_BYTES * EMBEDDING_SIZE, N_FILTERS)).astype(
                np.float32
            ),
            np.zeros(N_FILTERS, np.float32),
            np.zeros(N_FILTERS, np.float32),
            np.zeros(1, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable arrays, in the same order as ``gradients``."""
        return list(vars(self).values())

    def score(self, text: bytes) -> float:
        """Return the probability that a text is of good quality."""
        embeddings = self._symbol_table()
        total = np.zeros(N_FILTERS)
        n_chunks = 0
        for chunks in symbol_chunks(text):
            total += np.maximum(
                self._convolve(embeddings, chunks).max(axis=0) + self.filter_biases, 0
            ).sum(axis=0)
            n_chunks += len(chunks)
        return float(
            sigmoid(total / n_chunks @ self.output_weights + self.output_bias[0])
        )

    def gradients(self, texts: list[bytes], labels: list[int]) -> list[np.ndarray]:
        """Compute the mean log loss gradients, backpropagating only through each filter's argmax in each chunk."""
        embeddings = self._symbol_table()
        activations = []
        windows = []
        text_indices = []
        for text_index, text in enumerate(texts):
            for chunks in symbol_chunks(text):
                responses = self._convolve(embeddings, chunks)
                positions = responses.argmax(axis=0)[:, :, None] * STRIDE + np.arange(
                    FILTER_BYTES
                )
                windows.append(chunks[np.arange(len(chunks))[:, None, None], positions])
                activations.append(
                    np.maximum(responses.max(axis=0) + self.filter_biases, 0)
                )
                text_indices += [text_index] * len(chunks)
        activations = np.concatenate(activations)
        windows = np.concatenate(windows)
        pooling_weights = (
            np.arange(len(texts))[:, None] == text_indices
        ) / np.bincount(text_indices)[:, None]
        pooled = pooling_weights @ activations
        logit_grads = (
            sigmoid(pooled @ self.output_weights + self.output_bias) - labels
        ) / len(texts)
        response_grads = np.outer(
            logit_grads @ pooling_weights, self.output_weights
        ) * (activations > 0)

        # Accumulate the gradient for each (filter, position in filter, symbol).
        tap_offsets = (
            np.arange(N_FILTERS * FILTER_BYTES).reshape(N_FILTERS, FILTER_BYTES)
            * _N_SYMBOLS
        )
        tap_grads = np.bincount(
            (tap_offsets + windows).ravel(),
            np.repeat(response_grads, FILTER_BYTES),
            tap_offsets.size * _N_SYMBOLS,
        )
        tap_grads = tap_grads.reshape(tap_offsets.size, _N_SYMBOLS)
        embedding_grads = tap_grads.T @ self.filters.T.reshape(
            tap_offsets.size, EMBEDDING_SIZE
        )
        return [
            embedding_grads[:256] + embedding_grads[256:_PADDING_SYMBOL],
            embedding_grads[256:_PADDING_SYMBOL].sum(axis=0),
            (tap_grads @ embeddings).reshape(N_FILTERS, -1).T,
            response_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]

    def _symbol_table(self) -> np.ndarray:
        padding = np.zeros_like(self.echo_embedding)
        return np.vstack(
            [self.byte_embeddings, self.byte_embeddings + self.echo_embedding, padding]
        )

    def _convolve(self, embeddings: np.ndarray, chunks: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape (positions, chunks, filters)."""
        embedded = embeddings.take(chunks, axis=0)
        chunk_stride, symbol_stride, value_stride = embedded.strides
        shape = _N_POSITIONS, len(chunks), len(self.filters)
        windows = as_strided(
            embedded, shape, (STRIDE * symbol_stride, chunk_stride, value_stride)
        ).copy()
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            _N_POSITIONS, len(chunks), N_FILTERS
        )


def symbol_chunks(text: bytes) -> Iterator[np.ndarray]:
    """Yield batches of evenly spaced, overlapping chunks covering the text. Repeat-flagged bytes are offset by 256."""
    last_start = max(len(text) - CHUNK_BYTES, 0)
    n_steps = math.ceil(last_start / (CHUNK_BYTES - FILTER_BYTES))
    starts = np.arange(n_steps + 1) * last_start // max(n_steps, 1)
    for i in range(0, len(starts), _CHUNK_BATCH_SIZE):
        batch_starts = starts[i : i + _CHUNK_BATCH_SIZE]
        context_start = max(int(batch_starts[0]) - REPEAT_WINDOW, 0)
        yield _encode_symbols(text[context_start : batch_starts[-1] + CHUNK_BYTES + 3])[
            (batch_starts - context_start)[:, None] + np.arange(CHUNK_BYTES)
        ]


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> QualityNetwork:
    """Train on up to ``max_rows`` untruncated texts labelled 1 (good) or 0, totalling at most ``max_bytes``.

    Rows where ``label_col`` is missing or has any other value are ignored. Unless both classes are present, the network
    scores every text with the smoothed fraction of good rows, which is 0.5 for empty input.
    """
    labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    return train_network(sample_examples(documents, labels, max_rows, max_bytes))


def train_network(examples: Examples) -> QualityNetwork:
    """Minimise the log loss by minibatch gradient descent. Training is deterministic for the same examples."""
    rng = np.random.default_rng(0)
    network = QualityNetwork.untrained(rng)
    texts_by_label = [
        [
            text
            for text, text_label in zip(examples.texts, examples.labels)
            if text_label == target
        ]
        for target in (0, 1)
    ]
    if all(texts_by_label):
        optimizer = Adam(network.parameters)
        labels = [0, 1] * _BATCH_SIZE_PER_LABEL
        for step in range(_TRAINING_STEPS):
            texts = [
                texts_by_label[label][rng.integers(len(texts_by_label[label]))]
                for label in labels
            ]
            grads_and_params = zip(network.gradients(texts, labels), network.parameters)
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            optimizer.step(
                [grad + _WEIGHT_DECAY * param for grad, param in grads_and_params],
                learning_rate,
            )
    # Training batches are class-balanced, so adjust the bias to restore the true class prior.
    network.output_bias[0] += math.log(
        (examples.population.get(1, 0) + 1) / (examples.population.get(0, 0) + 1)
    )
    return network


def score_quality(
    documents: DataFrame, network: QualityNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 if ``score >= min_score``, else 0.

    Null text is scored like empty text, as a single chunk of padding. All rows and columns are preserved, except that
    existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = documents.withColumn("score", _score(documents, network))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    documents: DataFrame, network: QualityNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(documents, "score")
    return (
        documents.withColumn(score_col, _score(documents, network))
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def _score(documents: DataFrame, network: QualityNetwork) -> Column:
    return map_texts(documents, network.score, "DOUBLE")


def _encode_symbols(text: bytes) -> np.ndarray:
    symbols = np.full(max(len(text), CHUNK_BYTES), _PADDING_SYMBOL, np.int16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    if len(text) > 4:
        # Byte 255 never occurs in UTF-8, so the left padding cannot produce a false repeat.
        ngrams = np.ndarray(
            REPEAT_WINDOW + len(text) - 3,
            "<u4",
            b"\xff" * REPEAT_WINDOW + text,
            strides=(1,),
        ).copy()
        prev_ngrams = as_strided(
            ngrams, (REPEAT_WINDOW, len(text) - 3), ngrams.strides * 2
        )
        symbols[: len(text) - 3] += (prev_ngrams == ngrams[REPEAT_WINDOW:]).any(
            axis=0
        ) * np.int16(256)
    return symbols
