"""Tests for language identification, including accuracy on held-out documents."""

import random

import numpy as np
import pytest

from marketspark.llm import queries
from marketspark.llm.language import (
    fit_language_filters,
    identify_languages,
    filter_by_language,
)
from marketspark.llm.words import SPAN_BYTES, iter_bounded_spans
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_records,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(1)
    records = [
        (doc_id, prose(rng, 80, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    records += [(None, None, "ka"), (99, "unlabelled", None)]
    return fit_language_filters(with_conflicting_columns(documents(spark, records)))


def test_identifies_language_of_held_out_sample_documents(spark, folders):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(folders, "documents")
    }
    predictions = rows(queries.document_languages(spark, folders["sample"]))
    assert len(predictions) == len(true_languages) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert (
        np.mean(
            [
                true_languages[doc_id] == language
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_false_positive_rates_are_estimated_and_do_not_bias_predictions(spark):
    rng = random.Random(2)
    alphabets = {
        f"small{n}": chr(0x3B1 + 2 * n) + chr(0x3B2 + 2 * n) for n in range(9)
    } | {"wide": "abcdefghijklmnop "}
    records = [
        (n, "".join(rng.choices(letters, k=2500)), name)
        for n, (name, letters) in enumerate(alphabets.items())
    ]
    undersized_filters = fit_language_filters(documents(spark, records), slot_bits=12)
    unseen_hashes = np.random.default_rng(2).integers(0, 2**64, 50_000, dtype=np.uint64)
    observed_rates = np.unpackbits(
        undersized_filters.masks(unseen_hashes), axis=1, bitorder="little"
    ).mean(axis=0)
    assert (
        observed_rates[:10]
        == pytest.approx(undersized_filters.false_positive_rates, abs=0.01)
        and observed_rates[9] > 0.6
    )
    assert [
        undersized_filters.identify(text.encode())[0] for _, text, _ in records
    ] == list(alphabets)
    mostly_unseen_text = records[8][1][:800] + "".join(
        rng.choices("qrstuvwxyz", k=4000)
    )
    assert undersized_filters.identify(mostly_unseen_text.encode()) == (
        "small8",
        pytest.approx(0.29, abs=0.03),
    )


def test_edge_case_rows_are_preserved_and_text_without_letters_is_undetermined(
    spark, filters
):
    predictions = rows(
        identify_languages(
            with_conflicting_columns(documents(spark, make_edge_case_records())),
            filters,
        ),
        "doc_id",
        "lang_pred",
    )
    assert len(predictions) == len(make_edge_case_records())
    assert [dict(predictions)[doc_id] for doc_id in (0, 1, 2, 3, 5, 7, None)] == [
        *["und"] * 4,
        "ka",
        "ul",
        "ka",
    ]


def test_long_text_without_spaces_is_classified_without_truncation(filters):
    text = "kato" * 300_000 + "дожена" * 300_000
    assert b"".join(iter_bounded_spans(text.encode())) == text.encode()
    assert (
        max(len(span.decode()) for span in iter_bounded_spans(text.encode()))
        <= SPAN_BYTES
    )
    assert filters.identify(text.encode())[0] == "ya"


def test_filter_returns_matching_rows_unchanged(spark, filters):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    filtered_df = filter_by_language(edge_case_df, filters, wanted=["ka"])
    assert filtered_df.columns == edge_case_df.columns
    assert rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in (None, -(2**63), 5, 5, 6)
    ]


def test_handles_empty_input(spark, filters):
    assert fit_language_filters(documents(spark, [])).identify(b"kato") == ("und", 0)
    assert rows(filter_by_language(documents(spark, []), filters)) == []
