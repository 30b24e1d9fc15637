"""Tests for toxicity severity grading on held-out data. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pytest

from marketspark.llm import queries
from marketspark.llm.toxicity import fit_severity_model, score_toxicity
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_records,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = [("",), ("bof", "zup"), ("grax", "plod"), ("vzzq", "jexx")]


def generate_graded_texts(rng, n_texts):
    return [
        f"{prose(rng, 20)} {rng.choice(INSULTS[i % 4])} {prose(rng, 20)}"
        for i in range(n_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        make_numbered_documents(spark, generate_graded_texts(random.Random(1), 240))
    )
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(240)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, -1),
    ]
    return fit_severity_model(
        train_df, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))
    )


def test_ordinal_model_predicts_held_out_grades(spark, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    scored = score_toxicity(
        make_numbered_documents(spark, generate_graded_texts(random.Random(2), 200)),
        model,
    ).collect()
    assert np.mean([row.grade == row.doc_id % 4 for row in scored]) > 0.95
    for row in scored:
        assert min(row.grade_probabilities) >= 0 and sum(
            row.grade_probabilities
        ) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.arange(4) @ row.grade_probabilities
        )
        assert row.toxic == (row.grade > 0) == (row.toxic_probability >= 0.5)


def test_sample_query_has_high_recall_and_low_false_positive_rate(spark, folders):
    large_folders = {"sample": folders["sample"].removesuffix("0.01") + "0.1"}
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(large_folders, "labels")
    }
    predictions = rows(
        queries.document_toxicity(spark, large_folders["sample"]).filter("held_out"),
        "doc_id",
        "grade",
    )
    clean, toxic = (
        [grade for doc_id, grade in predictions if labels.get(doc_id) == label]
        for label in (0, 1)
    )
    assert (
        np.mean(np.array(toxic) > 0) > 0.8
        and np.mean(np.array(clean) > 0) < 0.01
        and {1, 2, 3} <= set(toxic)
    )


def test_detects_insult_at_end_of_long_text(model):
    clean_text = "kato mi. " * 300_000
    assert [
        model.predict(text.encode())[1] for text in (clean_text, f"{clean_text}JEXX!")
    ] == [0, 3]


def test_edge_case_rows_are_preserved_and_scored_non_toxic(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_records())), model
    )
    severities = rows(
        scored_df.filter("NOT toxic AND fields = 'mine'"), "doc_id", "expected_severity"
    )
    assert len(severities) == len(make_edge_case_records()) and dict(severities)[
        0
    ] == min(dict(severities).values())


def test_model_fit_without_toxic_examples_predicts_non_toxic(spark):
    empty_model = fit_severity_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, []), split_top_grade=3
    )
    assert empty_model.predict(b"jexx") == (0, 0, False, 0, [1])
    assert rows(score_toxicity(documents(spark, []), empty_model)) == []
