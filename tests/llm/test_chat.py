"""Exact round-trip tests for chat formatting. The conversation turns are synthetic."""

from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marketspark.llm import queries
from marketspark.llm.chat import ChatEncoder, ChatTemplate, format_conversations
from marketspark.llm.chat_audit import conversation_digests
from marketspark.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import rows, table

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
FRAGMENTS = [
    "<|turn|>",
    "<|text|>",
    "<|end|>",
    "<|endoftext|>",
    "</s>",
    "[INST]",
    "<",
    "|end|>",
    *"\\ \n\ré😀a",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
EQUIVALENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module", params=EQUIVALENT_TOKENIZER_FILES)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def both_encoders():
    return [
        ChatEncoder(resolve_tokenizer_path(name), ChatTemplate())
        for name in EQUIVALENT_TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def encoder(path):
    return ChatEncoder(path, ChatTemplate())


def compute_expected_digests(records):
    def sort_key(record):
        conv_id, turn, role, text = record
        return conv_id is not None, conv_id, turn is None, turn, role or "", text or ""

    conversations = {}
    for conv_id, _, role, text in sorted(records, key=sort_key):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_sample_conversations_round_trip(spark, folders):
    records = [
        tuple(row.values()) for row in read_sample_rows(folders, "conversations")
    ]
    digests_df = queries.chat_digests(
        queries.read_table(spark, folders["sample"], "conversations")
    )
    assert rows(digests_df, *DIGEST_COLUMNS) == list(compute_expected_digests(records))


@settings(max_examples=200)
@given(st.lists(st.tuples(st.just("assistant") | TEXTS, TEXTS), max_size=4))
def test_markers_are_escaped_and_loss_mask_selects_assistant_text(encoder, turns):
    encoded = encoder.encode(turns)
    template = encoder.template
    assert template.parse(encoded["text"]) == turns
    assert not any(
        control_token in encoded["text"] for control_token in template.reserved
    )
    special_tokens = encoder.tokenizer.special
    assert [
        special_tokens[token_id]
        for token_id in encoded["input_ids"]
        if token_id in special_tokens
    ] == [*template.markers] * len(turns)
    loss_text = encoder.tokenizer.decode(
        list(compress(encoded["input_ids"], encoded["loss_mask"]))
    )
    assert template.unescape(loss_text) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_train_turn_end_includes_end_marker_in_loss_mask(path):
    encoder = ChatEncoder(path, ChatTemplate(train_turn_end=True))
    encoded = encoder.encode([("user", "hi"), ("assistant", " ok")])
    assert (
        encoder.tokenizer.decode(encoded["input_ids"][encoded["loss_mask"]].tolist())
        == " ok<|end|>"
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "'s", "'ll", "12", "語", "\u2003", " " * 31]),
        max_size=12,
    ).map("".join)
)
@example(" " * 1_100_000 + "k" * 1_100_000)
def test_json_and_tiktoken_files_produce_identical_encodings(both_encoders, text):
    from_json, from_tiktoken = (
        encoder.encode([("user", "hi"), ("assistant", text)])
        for encoder in both_encoders
    )
    assert all(
        np.array_equal(from_json[field], from_tiktoken[field]) for field in from_json
    )


def test_edge_cases_and_split_conversations_preserve_all_turns_and_tokens(
    spark, path, encoder
):
    long_conversation = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(-300, 700)
    ]
    edge_cases = [
        (2, 0, None, None),
        (2, 1, "user", "b"),
        (2, 1, "assistant", "a"),
        (2, None, "assistant", "last"),
    ] * 2
    records = [
        *long_conversation,
        *edge_cases,
        (None, 0, "assistant", ""),
        (3, 0, "assistant", "very long " * 20_000),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, records)),
        path,
        max_chars=2000,
    )
    assert rows(conversation_digests(formatted_df), *DIGEST_COLUMNS) == list(
        compute_expected_digests(records)
    )

    parts = rows(
        formatted_df.filter("conv_id = 1"),
        "section",
        "part",
        "is_whole",
        "text",
        "input_ids",
    )
    assert len({part[0] for part in parts}) == 4 and not any(
        part[2] or len(part[3]) > 2000 for part in parts
    )
    assert [token_id for part in parts for token_id in part[4]] == encoder.encode(
        row[2:] for row in long_conversation
    )["input_ids"].tolist()


def test_empty_input_returns_no_rows(spark):
    assert rows(queries.chat_digests(table(spark, TURNS_SCHEMA, []))) == []
