"""Tests for model version registration, promotion and rollback."""

import json

import pytest

from marketspark.operators.features import build_labelled_examples
from marketspark.plans import releases, serve, train
from marketspark.plans.promotion import PromotionPolicy, retrain_and_promote
from marketspark.queries import releases as queries
from marketspark.queries.common import TEST_START, create_scratch_store
from marketspark.queries.releases_sql import POOLED_MARKOV_LOG_LOSS
from marketspark.sources.inputs import read_input
from tests.support import rows, run_sql

PASSING_METRICS = {
    "n_validation": 500,
    "validation_brier": 0.4,
    "prior_brier": 0.6,
    "n_shadow": 500,
    "shadow_brier": 0.4,
    "incumbent_brier": 0.5,
}


def promote(store, folder, version="candidate"):
    inputs = (
        read_input(store.spark, folder, name)
        for name in ("vendor_bars", "served_predictions")
    )
    return retrain_and_promote(store, *inputs, version).first()


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_registers_new_version_with_training_window_and_held_out_loss(
    spark, folders, data
):
    folder = folders[data]
    entries = {
        row[0]: row[1:] for row in rows(queries.register_model_version(spark, folder))
    }
    *metadata, log_loss, snapshot = entries.pop("v2.0.0")
    [train_window] = rows(
        run_sql(
            folder,
            "SELECT min(date), max(date) FROM raw_prices WHERE date < '2024-07-01'",
        )
    )
    assert metadata == ["markov-regimes", "f1", *train_window] and snapshot
    assert log_loss == pytest.approx(
        rows(run_sql(folder, POOLED_MARKOV_LOG_LOSS))[0][0]
    )
    existing_entries_sql = "SELECT model_version, model_name, feature_version, train_start, train_end FROM model_registry"
    assert [(version, *entry[:4]) for version, entry in entries.items()] == rows(
        run_sql(folder, existing_entries_sql)
    )
    if data == "awkward":
        assert {
            version: entry[4] for version, entry in entries.items() if entry[4]
        } == {"v1": 0.94, "v10": 1}


def test_registration_is_idempotent(spark, store, folders):
    raw_df = read_input(spark, folders["awkward"], "raw_prices")
    releases.release_pooled_markov(store, raw_df, "v", TEST_START)
    initial_entries = rows(store.model_registry.read())
    releases.release_pooled_markov(
        store, raw_df.filter("ticker = 'HOT'"), "v", TEST_START
    )
    assert (
        rows(store.model_registry.read()) == initial_entries
        and len(initial_entries) == 1
    )


def test_rejects_stored_model_with_type_mismatch_or_data_leakage(spark, folders):
    store = create_scratch_store(spark, folders["awkward"], "raw_prices")
    raw_df = store.raw_prices.read()
    train.train_markov(store, raw_df, "per ticker", TEST_START)
    with pytest.raises(ValueError, match="already taken"):
        releases.release_pooled_markov(store, raw_df, "per ticker", TEST_START)
    train.train_logistic(store, build_labelled_examples(raw_df), "candidate")
    with pytest.raises(ValueError, match="learned from its test period"):
        promote(store, folders["awkward"])
    assert not store.model_registry.exists()


def test_baseline_can_be_activated_without_registry(store):
    releases.activate(store, "v0.1.0", "back to the placeholder")
    assert releases.active_version(store) == "v0.1.0"


def test_rollback_skips_unregistered_versions_and_is_idempotent(spark, folders):
    store = create_scratch_store(
        spark, folders["awkward"], "model_registry", "model_activations"
    )
    initial_activations = rows(store.model_activations.read())
    assert [releases.roll_back_model(store, only_from="huge") for _ in range(2)] == [
        "v2",
        None,
    ]
    assert rows(store.model_activations.read())[:-1] == initial_activations
    assert releases.active_version(store) == "v2"
    with pytest.raises(ValueError, match="not registered"):
        releases.activate(store, "ghost", "by mistake")


@pytest.mark.parametrize(
    ("change", "objection"),
    [
        ({}, None),
        ({"n_validation": 0}, "too little history to validate"),
        ({"validation_brier": 0.6}, "no better than the label shares in validation"),
        ({"n_shadow": 99}, "too few shadow decisions"),
        ({"shadow_brier": 0.499}, "no better than the active version in shadow"),
    ],
)
def test_promotion_policy_returns_expected_rejection_reason(change, objection):
    assert PromotionPolicy().objection(PASSING_METRICS | change) == objection


def test_promotes_better_candidate_once_and_rejects_equal_or_worse_candidates(
    spark, folders
):
    store = create_scratch_store(
        spark, folders["sample"], "raw_prices", "model_registry", "model_activations"
    )
    incumbent = releases.active_version(store)
    result = promote(store, folders["sample"])
    assert (
        result.promoted
        and result.previous_version == incumbent
        and result.shadow_brier < result.incumbent_brier
    )
    assert promote(store, folders["sample"]) == result

    activations_df = store.model_activations.read()
    registry_df = store.model_registry.read()
    assert activations_df.filter("model_version = 'candidate'").count() == 1
    entry = registry_df.filter("model_version = 'candidate'").first()
    assert (
        entry.train_end
        < rows(store.shadow_predictions.read(), "served_at")[0][0].date()
    )
    assert set(json.loads(entry.metrics)) == {"accuracy", "log_loss"}
    assert (
        serve.score_history(store, store.raw_prices.read(), activations_df, registry_df)
        == "candidate"
    )

    identical_result = promote(store, folders["sample"], "twin")
    assert (
        identical_result.shadow_brier
        == pytest.approx(identical_result.incumbent_brier)
        == pytest.approx(result.shadow_brier)
    )
    # Pre-train this version with bull and bear labels swapped. Its walk-forward validation still passes.
    train_df = build_labelled_examples(
        store.raw_prices.read().filter("date < '2024-01-01'")
    )
    train.train_logistic(
        store,
        train_df.replace({"bull": "bear", "bear": "bull"}, subset="actual"),
        "worse",
    )
    worse_result = promote(store, folders["sample"], "worse")
    assert worse_result.shadow_brier > worse_result.incumbent_brier
    assert (
        identical_result.reason
        == worse_result.reason
        == "no better than the active version in shadow"
    )
    assert releases.active_version(store) == "candidate"


def test_candidate_trained_on_bad_ticks_is_registered_but_not_promoted(spark, folders):
    store = create_scratch_store(
        spark, folders["awkward"], "raw_prices", "model_registry", "model_activations"
    )
    result = promote(store, folders["awkward"])
    assert (result.promoted, result.reason) == (
        False,
        "no better than the label shares in validation",
    )
    assert (
        releases.is_registered(store, "candidate")
        and releases.active_version(store) == "huge"
    )


def test_nothing_is_promoted_without_data(spark, folders):
    result_df = queries.retrain_and_promote(spark, folders["empty"])
    assert rows(result_df, "promoted", "reason") == [(False, "no training examples")]
