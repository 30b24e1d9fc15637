"""Tests for the quality network: held-out accuracy and numerical gradient checks. The low-quality texts are synthetic."""

import math
import random

import numpy as np
import pytest

from marketspark.llm import quality, queries
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_records,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def stuttering(rng, n_words):
    return " ".join(
        word for word in prose(rng, n_words // 10).split() for _ in range(10)
    )


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(1)
    texts = [(stuttering, prose)[doc_id % 2](rng, 60) for doc_id in range(80)]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(80)),
        (0, 0),
        (None, 1),
        (1, None),
        (500, 1),
        (2, 7),
    ]
    return quality.fit_quality_network(
        with_conflicting_columns(make_numbered_documents(spark, texts)),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
    )


def test_predicts_quality_of_held_out_sample_documents(spark, folders):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(folders, "labels")
    }
    predictions = rows(queries.document_quality(spark, folders["sample"]))
    assert all(
        predicted == (score >= 0.7) and 0 <= score <= 1
        for _, _, score, predicted in predictions
    )
    held_out_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    ]
    assert (
        np.mean([predicted for label, predicted in held_out_pairs if label == 1]) > 0.97
    )
    assert (
        np.mean([predicted for label, predicted in held_out_pairs if label == 0]) < 0.15
    )


def test_start_and_end_of_long_text_are_weighted_equally(network):
    rng = random.Random(2)
    good = prose(rng, 3000)
    bad = stuttering(rng, 30_000)
    assert (
        network.score(good.encode())
        > 0.9
        > 0.1
        > network.score(f"{good} {bad}".encode())
    )
    assert network.score(f"{bad} {good}".encode()) == pytest.approx(
        network.score(f"{good} {bad}".encode()), abs=0.01
    )


@pytest.mark.parametrize("length", [0, 1, 256, 257, 496, 497, 20_000])
def test_chunks_cover_every_convolution_window(length):
    text = random.Random(length).randbytes(length)
    chunks = [
        bytes(chunk.astype(np.uint8))
        for batch in quality.symbol_chunks(text)
        for chunk in batch
    ]
    covered_windows = {
        chunk[start : start + 16] for chunk in chunks for start in range(241)
    }
    assert chunks and all(
        text[start : start + 16] in covered_windows for start in range(length - 15)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    initial_params = quality.QualityNetwork.untrained(rng).parameters
    network = quality.QualityNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in initial_params)
    )
    texts = [prose(random.Random(3), 90).encode(), b"la la la la la la"]

    def compute_loss():
        return (
            -(math.log(network.score(texts[0])) + math.log(1 - network.score(texts[1])))
            / 2
        )

    for param, gradient in zip(
        network.parameters, network.gradients(texts, [1, 0]), strict=True
    ):
        direction = rng.normal(size=param.shape)
        baseline_loss = compute_loss()
        param += 1e-8 * direction
        assert (compute_loss() - baseline_loss) / 1e-8 == pytest.approx(
            np.sum(gradient * direction), rel=1e-3
        )


def test_edge_case_rows_are_scored_and_filter_returns_matching_rows_unchanged(
    spark, network
):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    scores = rows(quality.score_quality(edge_case_df, network), "doc_id", "score")
    assert len(scores) == len(make_edge_case_records()) and dict(scores)[0] == dict(
        scores
    )[1] == network.score(b"")
    filtered_df = quality.filter_by_quality(edge_case_df, network)
    assert (
        filtered_df.columns == edge_case_df.columns
        and dict(scores)[8] < 0.7 <= dict(scores)[5]
    )
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id, score in scores if score >= 0.7
    ]


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    single_class_network = quality.fit_quality_network(
        make_numbered_documents(spark, "ab"),
        table(spark, LABELS_SCHEMA, [(0, 1), (1, 1)]),
    )
    untrained_network = quality.fit_quality_network(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert [
        single_class_network.score(b"any"),
        untrained_network.score(b"any"),
    ] == pytest.approx([0.75, 0.5])
    assert rows(quality.score_quality(documents(spark, []), untrained_network)) == []
