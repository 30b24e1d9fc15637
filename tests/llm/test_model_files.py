"""Tests that saving and loading a model preserves its predictions exactly. All texts are synthetic."""

import random

import pytest
from pyspark.errors import AnalysisException

from marketspark.llm.domains import fit_domain_classifier
from marketspark.llm.language import fit_language_filters
from marketspark.llm.model_files import load_model, save_model
from marketspark.llm.quality import QualityNetwork, train_network
from marketspark.llm.sampling import Examples
from marketspark.llm.toxicity import train_model
from tests.llm.corpus import documents, prose

RECORDS = [
    (doc_id, prose(random.Random(doc_id), 30, style), style)
    for doc_id, style in enumerate(["ka", "ya"] * 8)
]
EXAMPLES = Examples([text.encode() for _, text, _ in RECORDS], [0, 1] * 8, {0: 8, 1: 8})
MODEL_FITTERS = {
    "identify": lambda spark: fit_language_filters(
        documents(spark, RECORDS), slot_bits=14
    ),
    "posteriors": lambda spark: fit_domain_classifier(
        documents(spark, RECORDS), "lang"
    ),
    "score": lambda spark: train_network(EXAMPLES),
    "predict": lambda spark: train_model(EXAMPLES),
}


@pytest.mark.parametrize("method", MODEL_FITTERS)
def test_save_and_load_preserves_predictions(spark, tmp_path, method):
    model = MODEL_FITTERS[method](spark)
    path = str(tmp_path / "model")
    expected = [repr(getattr(model, method)(text)) for text in EXAMPLES.texts]
    save_model(spark, model, path)
    loaded_model = load_model(spark, type(model), path)
    assert (
        len(set(expected)) > 1
        and [repr(getattr(loaded_model, method)(text)) for text in EXAMPLES.texts]
        == expected
    )


def test_save_rejects_existing_path_and_load_rejects_wrong_model_type(spark, tmp_path):
    untrained_model = fit_language_filters(documents(spark, []))
    path = str(tmp_path / "model")
    save_model(spark, untrained_model, path)
    assert load_model(spark, type(untrained_model), path).identify(b"kato") == (
        "und",
        0,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, untrained_model, path)
    with pytest.raises(ValueError, match="does not hold a QualityNetwork"):
        load_model(spark, QualityNetwork, path)
