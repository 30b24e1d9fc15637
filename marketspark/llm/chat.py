"""Chat formatting with offset-aligned loss masks.

A conversation is rendered as a single string and tokenized once, so its tokens match those the model will see. The
loss mask is then built by binary-searching the token offsets for each turn's character span.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketspark.llm.offsets import load_offset_tokenizer
from marketspark.llm.workers import add_package_to_worker_path
from marketspark.session import materialize

MAX_CHARS = 1 << 19
TURNS_PER_SECTION = 256

FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int32(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "token_starts": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
    }
)

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Each marker is a single token. Roles and texts are escaped by doubling backslashes and inserting one after the first
    character of every marker and ``reserved`` string. This prevents turn injection, and ``unescape`` restores the
    original exactly. The loss covers the texts of ``trained_roles`` and, with ``train_turn_end``, their end markers.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    # Control strings used by common chat formats.
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The strings that delimit a turn."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs, returning the string and the sorted character spans included in the loss."""
        rendered, loss_spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            rendered.append(header + self.escape(text) + self.turn_end)
            start = length + len(header)
            length = length + len(rendered[-1])
            if role in self.trained_roles:
                loss_spans.append(
                    (
                        start,
                        length if self.train_turn_end else length - len(self.turn_end),
                    )
                )
        return "".join(rendered), loss_spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a string produced by ``render`` back into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.markers + self.reserved
        )
        return re.compile("|".join([r"\\", *patterns]))


class ChatEncoder:
    """Pairs a chat template with a tokenizer that includes its markers. The tokenizer's special tokens are escaped too."""

    def __init__(self, tokenizer_path: str, template: ChatTemplate) -> None:
        self.tokenizer = load_offset_tokenizer(tokenizer_path, template.markers)
        special_tokens = [
            token
            for token in self.tokenizer.special.values()
            if token not in template.markers
        ]
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )

    def encode(self, turns: Iterable[tuple[str, str]]) -> dict[str, object]:
        """Render and tokenize turns, returning the text, token ids, loss mask and per-token character offsets."""
        text, loss_spans = self.template.render(turns)
        ids, starts, ends = self.tokenizer.encode(text)
        return {
            "text": text,
            "input_ids": ids,
            "loss_mask": span_overlap_mask(starts, ends, loss_spans),
            "token_starts": starts,
            "token_ends": ends,
        }


def span_overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span. Token offsets must be in ascending order."""
    bounds = np.array([span for span in spans if span[0] < span[1]], np.int64).reshape(
        -1, 2
    )
    start_indices = np.searchsorted(ends, bounds[:, 0], side="right")
    stop_indices = np.searchsorted(starts, bounds[:, 1], side="left")
    mask = np.zeros(len(starts), bool)
    for start, stop in zip(start_indices, stop_indices):
        mask[start:stop] = True
    return mask


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_chars: int = MAX_CHARS,
) -> DataFrame:
    """Render and tokenize (``conv_id``, ``turn``, ``role``, ``text``) rows into ``FORMATTED_SCHEMA``.

    Each conversation yields one row flagged ``is_whole``, unless it may exceed ``max_chars``. In that case it is split
    at turn boundaries, which does not affect tokenization, into rows ordered by ``section`` and ``part``. Sections are
    ranges of turn numbers and are distributed across tasks. A single turn is never split.

    A null role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by role and text,
    and null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input yields an empty result.
    """
    add_package_to_worker_path(turns_df.sparkSession)
    encoder = turns_df.sparkSession.sparkContext.broadcast(
        ChatEncoder(tokenizer_path, template)
    )
    marker_chars = len("".join(template.markers))
    turns_df = turns_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    size = F.sum(
        F.octet_length("role").cast("long") + F.octet_length("text") + marker_chars
    )
    sizes_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        size.alias("size")
    )
    oversized_df = materialize(sizes_df.where(F.col("size") > max_chars))
    is_whole = F.col("size").isNull()
    section = F.when(is_whole, 0).otherwise(
        F.coalesce(F.expr(f"turn div {TURNS_PER_SECTION}"), F.lit(2**63 - 1))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        buffer, n_chars = [], 0
        for (conv_id, section_id, is_unsplit), section_rows in groupby(
            rows, lambda row: row[:3]
        ):
            for part, chunk in enumerate(
                _chunk_turns((row[3:] for row in section_rows), marker_chars, max_chars)
            ):
                metadata = {
                    "conv_id": conv_id,
                    "section": section_id,
                    "part": part,
                    "is_whole": is_unsplit,
                }
                buffer.append(metadata | encoder.value.encode(chunk))
                n_chars += len(buffer[-1]["text"])
                if n_chars > MAX_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
                    buffer, n_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)

    return (
        turns_df.join(
            oversized_df, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
        )
        .withColumns({"section": section, "is_whole": is_whole})
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "section", "is_whole", "role", "text")
        .mapInArrow(encode_partition, from_arrow_schema(FORMATTED_SCHEMA))
    )


def _chunk_turns(
    turns: Iterable[tuple[str, str]], marker_chars: int, max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    chunk, n_chars = [], 0
    for role, text in turns:
        turn_chars = len(role) + len(text) + marker_chars
        if chunk and n_chars + turn_chars > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append((role, text))
        n_chars += turn_chars
    yield chunk
