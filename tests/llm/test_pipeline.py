"""Stage-by-stage tests for the corpus pipeline, using a synthetic corpus with known bad records."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketspark.llm import queries
from marketspark.llm.tokens import TextEncoder, resolve_tokenizer_path
from marketspark.session import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    prose,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
CLEAN = range(300)
SPOILT = range(300, 360)
COPIES = range(360, 380)
NO_LANGUAGE = range(380, 384)


def make_synthetic_records():
    rng = random.Random(1)
    style_language_pairs = [
        ("ul", "de") if doc_id % 10 == 0 else ("ka", "en")
        for doc_id in (*CLEAN, *SPOILT)
    ]
    texts = [
        (prose(rng, 150, style), language) for style, language in style_language_pairs
    ]
    texts[SPOILT.start :] = [
        (text.replace(" ", "### "), language)
        for text, language in texts[SPOILT.start :]
    ]
    texts += [
        (text.replace(" ", "\n").replace("k", "K"), language)
        for text, language in texts[: len(COPIES)]
    ]
    texts += [(None, None), ("", "en"), ("12 34", None), ("ψψψ ωωω ξξξ", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def write_inputs(spark, input_dir, records, labels):
    with_conflicting_columns(documents(spark, records)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{input_dir}/labels.parquet")
    return str(input_dir)


def test_each_stage_drops_expected_records_and_keeps_clean_documents(spark, tmp_path):
    records = make_synthetic_records()
    labels = [(doc_id, int(doc_id in CLEAN), 0) for doc_id in range(0, SPOILT.stop, 2)]
    input_dir = write_inputs(spark, tmp_path, [*records, records[7]], labels)
    results = [queries.read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    assert all(df.columns == results[0].columns for df in results[:-1])

    after_language, after_quality, after_dedup, after_mixing, _ = (
        [doc_id for (doc_id,) in rows(df, "doc_id")] for df in results[1:]
    )
    assert (
        set(after_language) == {*CLEAN, *SPOILT, *COPIES}
        and set(after_quality) == {*CLEAN, *COPIES}
        and after_dedup == list(CLEAN)
    )

    encoder = TextEncoder(resolve_tokenizer_path(queries.CORPUS_TOKENIZER))
    pieces = rows(results[-1], "doc_id", "ids")
    assert pieces == [
        (doc_id, encoder.encode(records[doc_id][1].encode()) + b"\1\0\0\0")
        for doc_id in after_mixing
    ]
    bytes_by_language = Counter()
    for doc_id, ids in pieces:
        bytes_by_language[records[doc_id][2]] += len(ids)
    assert bytes_by_language["de"] / bytes_by_language.total() == pytest.approx(
        1 / 3, abs=0.04
    )


def test_each_stage_handles_edge_case_rows_without_upstream_filtering(spark, tmp_path):
    input_dir = write_inputs(
        spark,
        tmp_path,
        make_synthetic_records()[:20],
        [(doc_id, 1, None) for doc_id in range(9)],
    )
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    ids_by_stage = {
        name: rows(stage(spark, edge_case_df, input_dir), "doc_id")
        for name, stage in corpus_pipeline.STAGES
    }
    assert ids_by_stage["language_id"] == [
        (doc_id,) for doc_id in (None, -(2**63), 5, 5, 6, 7)
    ]
    assert ids_by_stage["quality_classifier"] == rows(edge_case_df, "doc_id")
    assert ids_by_stage["simhash_near_dedup"] == [
        (doc_id,) for doc_id in (None, -(2**63), 0, 3, 4, 5, 7, 8, 9)
    ]
    assert (
        {(5,), (6,)}
        <= set(ids_by_stage["source_mixing"])
        <= set(ids_by_stage["best_fit_packing"])
        == set(rows(edge_case_df, "doc_id"))
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))) == []


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.document_quality, queries.document_toxicity],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, query):
    records = [
        (doc_id, (text or "")[:100], language)
        for doc_id, text, language in make_synthetic_records()
    ]

    def get_predictions(run_name, mislabelled_ids):
        relabelled = [
            (doc_id, text, "xx" if doc_id in mislabelled_ids else language)
            for doc_id, text, language in records
        ]
        clean_flags = [
            (doc_id, (doc_id in CLEAN) != (doc_id in mislabelled_ids))
            for doc_id, _, _ in records
        ]
        labels = [
            (doc_id, int(is_clean), int(not is_clean))
            for doc_id, is_clean in clean_flags
        ]
        return query(
            spark, write_inputs(spark, tmp_path / run_name, relabelled, labels)
        ).toArrow()

    baseline = get_predictions("true", ())
    held_out_ids = {
        doc_id
        for doc_id, is_held_out in rows(baseline, "doc_id", "held_out")
        if is_held_out
    }
    assert held_out_ids and rows(get_predictions("spoilt", held_out_ids)) == rows(
        baseline
    )
