"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are stored
slot by slot, one bit per language, so the bitwise AND of an n-gram's slots gives all languages that contain it. The
predicted language is the one with the most hits after correcting for expected false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.columns import with_struct_fields
from marketspark.llm.sampling import sample_evenly_by_label, label_counts
from marketspark.llm.words import ngram_hashes, iter_bounded_spans
from marketspark.llm.workers import add_package_to_worker_path, map_texts
from marketspark.session import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (3, 5)
SLOT_BITS = 21
N_HASHES = 2
DOCUMENTS_PER_LANGUAGE = 5000
# Minimum frequency for adding an n-gram to a language's filter, relative to its highest frequency in any language.
# Quotations and boilerplate in other languages would otherwise put every n-gram in every filter.
MIN_RELATIVE_FREQUENCY = 0.3
MIN_SCORE = 0.2

_NGRAM_BATCH_SIZE = 1 << 21
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``l % 8`` of ``slots[s, l // 8]`` is slot ``s`` for ``languages[l]``."""

    languages: tuple[str, ...]
    slots: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        return (self._popcounts(self.slots) / len(self.slots)) ** N_HASHES

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram hash."""
        slot_bits = len(self.slots).bit_length() - 1
        matches = np.uint8(255)
        for shift in _slot_shifts(slot_bits):
            matches = matches & self.slots.take(
                (hashes >> np.uint64(shift)).view(np.int64) & (1 << slot_bits) - 1,
                axis=0,
            )
        return matches

    def identify(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and its score: the estimated fraction of the text's n-grams in its filter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        hits = np.zeros(len(self.languages))
        ngram_count = 0
        for hashes in _ngram_hashes(text):
            hits += self._popcounts(self.masks(hashes))
            ngram_count += len(hashes)
        fp_rates = self.false_positive_rates
        scores = (hits / max(ngram_count, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        best = int(scores.argmax())
        return self.languages[best], min(max(float(scores[best]), 0.0), 1.0)

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        counts = [np.bincount(lane, minlength=256) @ _BYTE_TO_BITS for lane in masks.T]
        return np.concatenate(counts)[: len(self.languages)]


def has_letter(text: bytes) -> bool:
    """Return whether ``text`` contains a letter in any script."""
    return any(map(str.isalpha, text.decode(errors="replace")))


def fit_language_filters(
    documents: DataFrame,
    label_col: str = "lang",
    documents_per_language: float = DOCUMENTS_PER_LANGUAGE,
    slot_bits: int = SLOT_BITS,
) -> LanguageFilters:
    """Build the filters from the full text of about ``documents_per_language`` rows per non-null ``label_col`` value.

    Pass ``math.inf`` to use all rows. N-gram counting and filter construction run on the executors; only the final
    ``2**slot_bits`` bits per language are collected to the driver.
    """
    if not 3 <= slot_bits <= 64 // N_HASHES:
        raise ValueError(f"slot_bits must lie between 3 and {64 // N_HASHES}")
    add_package_to_worker_path(documents.sparkSession)
    examples = documents.select(
        "doc_id", "text", F.col(label_col).cast("string").alias("label")
    ).dropna(subset="label")
    doc_counts = label_counts(examples)
    languages = tuple(doc_counts)
    n_lanes = math.ceil(len(doc_counts) / 8)
    bitset = np.zeros((n_lanes << slot_bits) // 8, "<i8")
    if languages:
        language_idx = F.array_position(F.lit(list(languages)), F.col("label")) - 1
        sample = sample_evenly_by_label(examples, doc_counts, documents_per_language)
        sample = sample.select(
            language_idx.alias("language"), F.col("text").cast("binary")
        )
        slot_mask = (1 << slot_bits) - 1
        slots = [
            F.shiftrightunsigned("gram", shift).bitwiseAND(slot_mask)
            for shift in _slot_shifts(slot_bits)
        ]
        bit_positions = F.array(
            *(slot * 8 * n_lanes + F.col("language") for slot in slots)
        )
        nonzero_words = (
            _select_frequent_ngrams(sample, len(languages))
            .select(F.explode(bit_positions).alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
            .toArrow()
        )
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return LanguageFilters(
        languages, bitset.view(np.uint8).reshape(1 << slot_bits, n_lanes)
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted only from the full ``text``.

    Text that is null or has no letters gets ``und`` and 0, as do all rows if the filters contain no languages. Ties
    are broken by language sort order. All rows and columns are preserved, except that existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    filters_bc = documents.sparkSession.sparkContext.broadcast(filters)
    prediction = map_texts(
        documents,
        lambda text: filters_bc.value.identify(text),
        "STRUCT<lang_pred: STRING, score: DOUBLE>",
    )
    return with_struct_fields(documents, prediction)


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows whose predicted language is in ``wanted`` with a score of at least ``min_score``.

    ``wanted`` defaults to all languages in ``filters``. Matching rows are returned unchanged.
    """
    predictions = identify_languages(
        documents.select("text", F.struct("*").alias("row")), filters
    )
    is_target_language = F.col("lang_pred").isin(
        list(filters.languages if wanted is None else wanted)
    )
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select("row.*")


def _select_frequent_ngrams(sample: DataFrame, n_languages: int) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language BIGINT, gram BIGINT, n BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("language").sum("n").collect())
    total = F.get(
        F.lit([totals.get(i, 1) for i in range(n_languages)]),
        F.col("language").cast("int"),
    )
    frequency = F.col("n") / total
    relative_frequency = frequency / F.max(frequency).over(Window.partitionBy("gram"))
    return counts.withColumn("relative", relative_frequency).filter(
        F.col("relative") >= MIN_RELATIVE_FREQUENCY
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: dict[int, list[np.ndarray]] = {}
    n_buffered = 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffer:
            language, hashes = buffer.popitem()
            ngrams, counts = np.unique(
                np.concatenate(hashes).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            for hashes in _ngram_hashes(text.as_py() or b""):
                buffer.setdefault(language, []).append(hashes)
                n_buffered += len(hashes)
                if n_buffered > _NGRAM_BATCH_SIZE:
                    yield from flush_counts()
                    n_buffered = 0
    yield from flush_counts()


def _ngram_hashes(text: bytes) -> Iterator[np.ndarray]:
    return (ngram_hashes(span, NGRAM_SIZES) for span in iter_bounded_spans(text))


def _slot_shifts(slot_bits: int) -> list[int]:
    """Return the shift for each hash function. Each uses a disjoint bit range of one 64-bit hash, high bits first."""
    return [64 - slot_bits * i for i in range(1, N_HASHES + 1)]
