"""A naive Bayes text classifier that predicts domain probabilities, trained on a labelled table."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.sampling import sample_examples
from marketspark.llm.words import Words, iter_bounded_spans, top_bits
from marketspark.llm.workers import map_texts

WORD_BITS = 16
MAX_EXAMPLES = 4000
MAX_EXAMPLE_BYTES = 1 << 25
# Fallback domain, used when the training data has no labelled rows.
UNLABELLED = "unlabelled"

_SMOOTHING = 0.05
# Odds below this threshold are set to zero, so that most texts have only one or two domains.
_NEGLIGIBLE_ODDS = 1e-9
_POSTERIORS_TYPE = "ARRAY<DOUBLE>"


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: sorted domains, their log priors, and the per-domain log likelihood of each hashed word."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, text: bytes) -> np.ndarray:
        """Return the probability of each domain given the full text, or the priors if the text has no words.

        Words violate the naive Bayes independence assumption, so the log likelihood of n words is divided by sqrt(n).
        """
        log_likelihood = np.zeros(len(self.domains))
        n_words = 0
        for span in iter_bounded_spans(text):
            word_hashes = _hash_words(span)
            log_likelihood += np.einsum(
                "ij->j", self.log_likelihoods.take(word_hashes, axis=0)
            )
            n_words += len(word_hashes)
        logits = self.log_priors + log_likelihood / math.sqrt(max(n_words, 1))
        odds = np.exp(logits - logits.max())
        odds[odds < _NEGLIGIBLE_ODDS] = 0
        return odds / odds.sum()


def fit_domain_classifier(
    labelled_df: DataFrame,
    label_col: str,
    max_rows: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DomainClassifier:
    """Fit a classifier on rows with a non-null domain in ``label_col``.

    The training sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total.
    """
    labels = labelled_df.select(
        "doc_id", F.col(label_col).cast("string").alias("label")
    )
    examples = sample_examples(labelled_df, labels, max_rows, max_bytes)
    doc_counts = examples.population or {UNLABELLED: 1}
    word_counts = {domain: np.zeros(1 << WORD_BITS) for domain in doc_counts}
    for text, domain in zip(examples.texts, examples.labels):
        for span in iter_bounded_spans(text):
            np.add.at(word_counts[domain], _hash_words(span), 1.0)
    count_matrix = np.stack(list(word_counts.values()))
    # Smooth each domain towards the corpus-wide word distribution, so that unseen words favour no domain.
    corpus_counts = count_matrix.sum(axis=0) + 1
    domain_freqs = count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    likelihoods = (
        1 - _SMOOTHING
    ) * domain_freqs + _SMOOTHING * corpus_counts / corpus_counts.sum()
    domain_sizes = np.array(list(doc_counts.values()), np.float64)
    return DomainClassifier(
        tuple(doc_counts),
        np.log(domain_sizes / domain_sizes.sum()),
        np.log(likelihoods).T.copy(),
    )


def domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier, label_col: str | None = None
) -> Column:
    """Return the posteriors of each row's full ``text``, in the order of ``classifier.domains``.

    Null text is treated as empty. Rows with a known domain in ``label_col`` skip inference and get a one-hot vector.
    """
    classifier_bc = documents.sparkSession.sparkContext.broadcast(classifier)
    domains = list(classifier.domains)
    label = (F.col(label_col) if label_col else F.lit(None)).cast("string")
    has_known_label = label.isin(domains).eqNullSafe(True)
    unlabelled_text = F.when(~has_known_label, F.col("text"))
    predicted = map_texts(
        documents,
        lambda text: classifier_bc.value.posteriors(text) if text else None,
        _POSTERIORS_TYPE,
        unlabelled_text,
    )
    one_hot = F.transform(
        F.lit(domains), lambda domain: (domain == label).cast("double")
    )
    return F.coalesce(
        predicted,
        F.when(has_known_label, one_hot),
        F.lit(classifier.posteriors(b"").tolist()),
    )


def _hash_words(span: bytes) -> np.ndarray:
    return top_bits(Words(span).stem_hashes(), WORD_BITS)
