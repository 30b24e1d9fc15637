"""Tests for data mixing: token totals implied by the sampling rates, and distributed versus local gradient descent."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm import queries
from marketspark.llm.domains import domain_posteriors, fit_domain_classifier
from marketspark.llm.mixing import DomainGrouping, mix_documents, plan_mix
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_records,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows, table

PROFILES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    records = [
        (doc_id, prose(rng, 200, domain), domain)
        for doc_id, domain in enumerate([*SYLLABLES, "ka"] * 10)
    ]
    records += [(None, "x", "ka"), (99, None, None)]
    return fit_domain_classifier(
        with_conflicting_columns(documents(spark, records)), "lang"
    )


def make_language_divisions(corpus_df, classifier):
    return [
        DomainGrouping(
            "lang",
            classifier.domains,
            domain_posteriors(corpus_df, classifier),
            {"ka": 1, "ul": 9},
        )
    ]


def build_mix_plan(spark, records, domains, weights, total_tokens=None):
    grouping = DomainGrouping("kind", tuple(domains), F.col("posteriors"), weights)
    return plan_mix(
        table(spark, PROFILES_SCHEMA, records),
        [grouping],
        F.col("n_tokens"),
        total_tokens,
    )


def test_sample_expected_and_actual_token_shares_match_weights(spark, folders):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(folders, "documents")
    }
    plan_rows = queries.mixing_rates(spark, folders["sample"]).collect()
    total_tokens = sum(row.n_tokens for row in plan_rows)
    assert len(plan_rows) == len(true_languages) and all(
        row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in plan_rows
    )
    for domain, weight in queries.LANGUAGE_WEIGHTS.items():
        expected = sum(
            row.rate * row.n_tokens * row.posteriors.get(f"lang={domain}", 0)
            for row in plan_rows
        )
        actual = sum(
            row.copies * row.n_tokens
            for row in plan_rows
            if true_languages[row.doc_id] == domain
        )
        assert expected / total_tokens == pytest.approx(
            weight, abs=1e-4
        ) and actual / total_tokens == pytest.approx(weight, abs=0.04)


def test_rates_for_overlapping_domains_match_local_projected_gradient_descent(spark):
    rng = np.random.default_rng(2)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    records = zip(range(400), token_counts, posteriors, strict=True)
    plan_df, mixture = build_mix_plan(
        spark, records, "abc", {"a": 1, "b": 3, "c": 4}, total_tokens=8000
    )
    domain_tokens = token_counts[:, None] * posteriors
    rates = np.full(400, 8000 / token_counts.sum())
    previous_rates = rates
    for step in mixture.steps:
        lookahead = rates + step.momentum * (rates - previous_rates)
        residuals = lookahead @ domain_tokens - [1000, 3000, 4000]
        previous_rates = rates
        rates = np.maximum(
            lookahead
            - posteriors @ np.linalg.solve(domain_tokens.T @ posteriors, residuals),
            0,
        )
    actual = rows(plan_df, "doc_id", "rate")
    assert (
        [rate for _, rate in actual] == pytest.approx(rates, abs=1e-8)
        and len(mixture.steps) > 1
        and rates.min() == 0
    )
    assert rates @ domain_tokens == pytest.approx([1000, 3000, 4000], abs=1)


def test_unweighted_domain_keeps_its_share_and_empty_domain_gets_zero(spark):
    records = [(doc_id, 100, np.eye(4)[doc_id]) for doc_id in range(3)]
    assert build_mix_plan(spark, records, "abcd", {"a": 0, "b": 1, "d": 5})[
        1
    ].expected == pytest.approx((0, 200, 100, 0))


def test_per_document_rates_downsample_dominant_source_and_meet_language_weights(spark):
    rng = random.Random(3)
    style_language_pairs = [
        ("ul", "de") if doc_id % 7 == 0 else ("ka", "en") for doc_id in range(600)
    ]
    corpus_df = documents(
        spark,
        [
            (doc_id, prose(rng, 40, style), language)
            for doc_id, (style, language) in enumerate(style_language_pairs)
        ],
    )
    plan_df, mixture = plan_mix(
        corpus_df, queries.build_target_groupings(corpus_df, corpus_df), F.lit(10)
    )
    joined_df = plan_df.join(corpus_df, "doc_id")
    by_source, by_language = (
        dict(rows(joined_df.groupBy(column).sum("rate")))
        for column in ("source", "lang")
    )
    assert mixture.gap < 1e-4 and by_language == pytest.approx(
        {"de": 200, "en": 400}, abs=1
    )
    assert by_source["hot"] == pytest.approx(600 * 3 / (3 + 9), abs=5)
    assert all(
        len(row.posteriors) > 3 for row in joined_df.filter("source IS NULL").collect()
    )


def test_infeasible_targets_are_reported(spark, caplog):
    _, mixture = build_mix_plan(spark, [(1, 100, [0.5, 0.5])], "ab", {"a": 9, "b": 1})
    assert mixture.gap == pytest.approx(0.4) and "misses a target" in caplog.text


def test_posteriors_are_split_for_mixed_text_and_equal_priors_for_empty_text(
    classifier,
):
    assert classifier.posteriors(b"") == pytest.approx([0.5, 0.25, 0.25])
    assert classifier.posteriors(prose(random.Random(9), 50, "ya").encode())[2] > 0.99
    assert min(classifier.posteriors(b"ka to ulf berg")[:2]) > 0.1


def test_edge_case_rows_are_replicated_as_planned_and_unchanged(spark, classifier):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    mix_args = make_language_divisions(edge_case_df, classifier), F.length("text")
    plan_rows = rows(plan_mix(edge_case_df, *mix_args)[0], "doc_id", "copies")
    mixed_df = mix_documents(edge_case_df, *mix_args)
    assert (
        mixed_df.columns == edge_case_df.columns
        and len(plan_rows) == len(make_edge_case_records())
        and max(dict(plan_rows).values()) > 1
    )
    assert rows(mixed_df, "doc_id", "work") == [
        (doc_id, "mine") for doc_id, copies in plan_rows for _ in range(copies)
    ]


def test_handles_empty_input(spark, classifier):
    untrained_classifier = fit_domain_classifier(documents(spark, []), "lang")
    corpus_df = documents(spark, [(1, "kato", None)])
    assert rows(
        mix_documents(
            corpus_df,
            make_language_divisions(corpus_df, untrained_classifier),
            F.length("text"),
        )
    ) == rows(corpus_df)
    assert (
        rows(
            mix_documents(
                documents(spark, []),
                make_language_divisions(corpus_df, classifier),
                F.length("text"),
            )
        )
        == []
    )
