"""Tokenizers that return token ids together with their character offsets in the text.

A character that is split across multiple tokens is included in the span of each one.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken

from marketspark.llm.tokens import load_untruncated_tokenizer

END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace. Possessive
# quantifiers and matching whitespace 64 characters at a time prevent a regex stack overflow on very long runs.
WORD_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|(?:\s{64}(?=\s\s))*+\s+(?!\S)|\s"


class JsonTokenizer:
    """A tokenizer loaded from any ``tokenizers`` JSON file, with ``special_tokens`` added to its ``special`` tokens."""

    def __init__(self, path: str, special_tokens: Sequence[str]) -> None:
        self._tokenizer = load_untruncated_tokenizer(
            Path(path).read_text(encoding="utf-8")
        )
        self._tokenizer.add_special_tokens(list(special_tokens))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.special = {
            token_id: token.content
            for token_id, token in added_tokens.items()
            if token.special
        }

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and their start (inclusive) and end (exclusive) character offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
            .reshape(-1, 2)
            .T.copy()
        )
        return np.array(encoding.ids, np.int32), starts, ends

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._tokenizer.decode(list(ids), skip_special_tokens=False)


class RankTokenizer:
    """A byte-level BPE tokenizer loaded from a rank file.

    ``END_OF_TEXT`` and ``special_tokens`` are registered as ``special``, with ids following the base vocabulary.
    Concatenating the tokens' bytes reproduces the text, so offsets are the cumulative sum of the token lengths.
    """

    def __init__(
        self, path: str, special_tokens: Sequence[str], pattern: str = WORD_PATTERN
    ) -> None:
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        self.special = dict(
            enumerate(
                dict.fromkeys([END_OF_TEXT, *special_tokens]), max(ranks.values()) + 1
            )
        )
        special_ids = {token: token_id for token_id, token in self.special.items()}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_ids
        )
        vocab = ranks | {
            token.encode(): token_id for token, token_id in special_ids.items()
        }
        self._n_bytes = np.zeros(self._encoding.n_vocab, np.int32)
        self._n_bytes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and their start (inclusive) and end (exclusive) character offsets."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        n_bytes = self._n_bytes[ids]
        ends = np.cumsum(n_bytes, dtype=np.int32)
        if text.isascii():
            return ids, ends - n_bytes, ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80, dtype=np.int32
        )
        return ids, cumulative_chars[ends - n_bytes] - 1, cumulative_chars[ends - 1]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(list(ids))


def load_offset_tokenizer(
    path: str, special_tokens: Sequence[str]
) -> JsonTokenizer | RankTokenizer:
    """Load a ``.tiktoken`` or JSON tokenizer. For the same vocabulary, ``.tiktoken`` is several times faster."""
    return (
        RankTokenizer(path, special_tokens)
        if Path(path).suffix == ".tiktoken"
        else JsonTokenizer(path, special_tokens)
    )
