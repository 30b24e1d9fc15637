"""Compute digests of formatted conversations from their text and loss masks alone, to validate against the source."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marketspark.llm.chat import ChatTemplate
from marketspark.llm.workers import add_package_to_worker_path

DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
    }
)

_COUNT_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_tokens",
    "n_loss_tokens",
)
_HASHED_COLUMNS = ("turns", "loss")
_DECODED_PART_SCHEMA = pa.schema(
    [
        *DIGEST_SCHEMA,
        ("section", pa.int64()),
        ("part", pa.int32()),
        *((name, pa.binary()) for name in _HASHED_COLUMNS),
    ]
)
_BATCH_ROWS = 4096


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one ``DIGEST_SCHEMA`` row per conversation in the output of ``format_conversations``.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text of the tokens selected by the loss mask. Unsplit conversations are hashed before the
    shuffle. SHA-256 cannot be parallelised, so the parts of a split one are hashed incrementally, in bounded memory.
    """
    add_package_to_worker_path(formatted_df.sparkSession)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)
            )
            yield pa.RecordBatch.from_pylist(
                [_decode_part(row, template) for row in rows], _DECODED_PART_SCHEMA
            )

    return (
        formatted_df.mapInArrow(decode_batches, from_arrow_schema(_DECODED_PART_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(_merge_parts, from_arrow_schema(DIGEST_SCHEMA))
    )


def masked_texts(
    text: str, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    """Return the substring of ``text`` for each contiguous run of tokens where ``mask`` is true."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [
        text[starts[first] : ends[stop - 1]]
        for first, stop in boundaries.reshape(-1, 2)
    ]


def _decode_part(
    row: dict[str, pa.Scalar], template: ChatTemplate
) -> dict[str, object]:
    text = row["text"].as_py()
    mask, starts, ends = (
        row[name].values.to_numpy(zero_copy_only=False)
        for name in ("loss_mask", "token_starts", "token_ends")
    )
    turns = template.parse(text)
    loss_text = "".join(map(template.unescape, masked_texts(text, mask, starts, ends)))
    content = {
        "turns": "".join(f"{role}\n{message}\n" for role, message in turns).encode(),
        "loss": loss_text.encode(),
    }
    if row["is_whole"].as_py():
        content = {
            f"{name}_sha256": sha256(data).hexdigest() for name, data in content.items()
        }
    counts = dict(
        zip(
            _COUNT_COLUMNS,
            (len(turns), len(loss_text), len(text), len(mask), int(mask.sum())),
        )
    )
    return (
        {name: row[name].as_py() for name in ("conv_id", "section", "part")}
        | counts
        | content
    )


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for _, parts in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("conv_id"),
    ):
        hashers, counts = {name: sha256() for name in _HASHED_COLUMNS}, dict.fromkeys(
            _COUNT_COLUMNS, 0
        )
        for part in parts:
            counts = {name: total + part[name] for name, total in counts.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name] or b"")
        digests = {
            f"{name}_sha256": part[f"{name}_sha256"] or hasher.hexdigest()
            for name, hasher in hashers.items()
        }
        buffer.append({"conv_id": part["conv_id"]} | counts | digests)
        if len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, DIGEST_SCHEMA)
            buffer = []
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, DIGEST_SCHEMA)
