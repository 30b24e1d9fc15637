"""Load Hugging Face ``tokenizers`` files on the driver and tokenize text on the executors."""

from __future__ import annotations

import os
import string
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from marketspark.llm.words import iter_spans
from marketspark.llm.workers import map_texts

ID_BYTES = 4

_PUNCTUATION = string.punctuation.encode()
# Byte-level vocabularies map each byte to its Latin-1 character; space and non-printable bytes map to U+0100 and up.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]
# About 80 MB per Python worker.
_MAX_CACHED_WORDS = 450_000
_MAX_CACHED_WORD_BYTES = 40
_PROBE_TEXT = "It's a Probe,  naïve\tand SHORT!!\n(x=12.5) tokenizers' café... end."


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes UTF-8 text as token ids packed as little-endian uint32, without adding special tokens.

    A tokenizer that lowercases, drops whitespace and splits punctuation from letters encodes each word independently
    of its context. Results from such tokenizers are cached per word; any other tokenizer is called once per text.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of the full text."""
        if self._word_ids is None:
            return _pack_ids(_encode_full_text(self._tokenizer, text))
        return b"".join(
            [b"".join(self._word_ids.of_each(span)) for span in iter_spans(text)]
        )

    def count(self, text: bytes) -> int:
        """Return the number of tokens in the full text."""
        if self._word_ids is None:
            return len(_encode_full_text(self._tokenizer, text))
        return sum(sum(self._word_counts.of_each(span)) for span in iter_spans(text))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_untruncated_tokenizer(self._definition)

    @cached_property
    def _word_ids(self) -> _WordCache | None:
        cache = _WordCache(self._tokenizer, _pack_ids)
        probe = _PROBE_TEXT.encode()
        return (
            cache
            if b"".join(cache.of_each(probe))
            == _pack_ids(_encode_full_text(self._tokenizer, probe))
            else None
        )

    @cached_property
    def _word_counts(self) -> _WordCache:
        return _WordCache(self._tokenizer, len)


def load_untruncated_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, disabling any configured truncation and padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[TextEncoder]:
    """Broadcast an encoder so executors need no access to ``path``. Workers reuse it and its cache across tasks."""
    return spark.sparkContext.broadcast(TextEncoder(path))


def token_count(documents: DataFrame, tokenizer_path: str) -> Column:
    """Return the number of tokens in each row's ``text``, or 0 if it is null."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    return map_texts(documents, lambda text: encoder.value.count(text), "BIGINT")


class _WordCache(dict):
    """Bounded per-word cache of ``summarize(token_ids)``. Summaries must be additive over the parts of a word."""

    def __init__(
        self, tokenizer: Tokenizer, summarize: Callable[[list[int]], bytes | int]
    ) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._summarize = summarize
        self._merge = tokenizer.model.tokenize

    def of_each(self, span: bytes) -> Iterator:
        return map(self.__getitem__, span.split())

    def __missing__(self, word: bytes) -> bytes | int:
        stem = word.rstrip(_PUNCTUATION)
        normalized_stem = (
            stem.lower() if stem.isalpha() else _normalize_alphabetic_stem(stem)
        )
        if not normalized_stem:
            summary = self._summarize(_encode_full_text(self._tokenizer, word))
        elif normalized_stem == word:
            symbols = (
                word.decode()
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            summary = self._summarize([token.id for token in self._merge(symbols)])
        else:
            summary = self[normalized_stem] + self[word[len(stem) :]]
            # Case and punctuation variants are cheap to derive, so cache only the frequent ones, which appear early.
            if len(self) > _MAX_CACHED_WORDS // 4:
                return summary
        if len(self) >= _MAX_CACHED_WORDS:
            for _ in range(_MAX_CACHED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = summary
        return summary


def _normalize_alphabetic_stem(stem: bytes) -> bytes | None:
    """Return ``stem`` lowercased if it is in NFC form and alphabetic before and after lowercasing, otherwise None.

    Stems containing a capital sigma are left to the tokenizer, which does not convert it to word-final sigma.
    """
    text = stem.decode(errors="replace")
    can_lowercase = (
        text.isalpha()
        and text.lower().isalpha()
        and "Σ" not in text
        and unicodedata.is_normalized("NFC", text)
    )
    return text.lower().encode() if can_lowercase else None


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
