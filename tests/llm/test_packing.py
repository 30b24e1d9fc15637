"""Tests for sequence packing: exact token round trips, and plans checked against a brute-force subset search."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketspark.llm import packing, queries
from marketspark.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows, table

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "Word",
    "ΟΣ",
    "İ.",
    *"Jé\u030c\u0338 \n\xa0\x1c.,'=!7😀",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.CORPUS_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.CORPUS_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    return TextEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_expected_pieces(tokenizer_path, records, capacity):
    texts = [text or "" for _, text, *_ in records]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    for (doc_id, *_), encoding in zip(records, encodings, strict=True):
        ids = [*encoding.ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                ids[start : start + capacity]
            ), pack_token_ids(ids[start : start + capacity])


def get_validated_sequence_sizes(packed_pieces):
    """Assert that the pieces in each sequence are contiguous and return the token count per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_pieces, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces, strict=True)
        assert offsets == (0, *accumulate(lengths))[:-1]
    return [sum(pieces[-1]) for pieces in sequences.values()]


def test_sample_packing_is_lossless_and_near_optimal(spark, folders, path):
    records = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(folders, "documents")
    ]
    expected = sorted(
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(path, records, 4096)
    )
    packed_pieces = queries.packed_pieces(spark, folders["sample"]).toArrow()
    assert (
        rows(packed_pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sizes = get_validated_sequence_sizes(packed_pieces)
    assert max(sizes) <= 4096 and len(sizes) <= math.ceil(sum(sizes) / 4096) + 1


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=10).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, text):
    encoder, reference_tokenizer = encoders
    assert encoder.encode(text.encode()) == pack_token_ids(
        reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_best_fit_combination_is_optimal(lengths, capacity):
    best_fit = packing.find_best_fit_combination(Counter(lengths), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert best_fit <= Counter(lengths) and sum(best_fit.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert (
        sum(
            repeats
            for _, repeats in packing.plan_sequences(Counter([5, 4, 4, 3, 2, 2]), 10)
        )
        == 2
    )


def test_plan_for_billions_of_pieces_is_compact_and_complete():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) // length for length in range(1, 513)}
    plan = list(packing.plan_sequences(histogram, 512))
    assigned_counts = Counter()
    for combination, repeats in plan:
        assigned_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert assigned_counts == histogram and len(plan) < 2000


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, path):
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, make_edge_case_records())),
        path,
        capacity=64,
    )
    packed_df = packing.pack(with_conflicting_columns(pieces_df), capacity=64)
    expected = list(compute_expected_pieces(path, make_edge_case_records(), 64))
    assert Counter(
        rows(packed_df.filter("rank = 'mine' AND run = 'mine'"), *pieces_df.columns)
    ) == Counter(expected)
    assert max(get_validated_sequence_sizes(packed_df)) == 64

    unpacked = Counter()
    for _, ids, doc_ids, offsets in packing.assemble_sequences(packed_df).collect():
        bounds = zip(doc_ids, offsets, [*offsets[1:], 64], strict=True)
        unpacked.update(
            (doc_id, bytes(ids[4 * start : 4 * end])) for doc_id, start, end in bounds
        )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark, path):
    assert (
        rows(packing.pack(packing.tokenize_and_split(documents(spark, []), path))) == []
    )
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack(
            table(spark, "doc_id BIGINT, piece INT, length BIGINT", [(1, 0, 9)]),
            capacity=8,
        )
