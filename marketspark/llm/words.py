"""Byte-level text utilities: split long texts into spans, and hash words and n-grams with NumPy."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

SPAN_BYTES = 1 << 20

_SPACE = ord(" ")
_WHITE_SPACE = re.compile(rb"\s")
_CHARACTER_START = re.compile(rb"(?=[^\x80-\xbf])")
# ASCII digits, punctuation and control characters are word separators. All non-ASCII bytes are preserved.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
).lower()
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def iter_spans(text: bytes, boundary: re.Pattern = _WHITE_SPACE) -> Iterator[bytes]:
    """Split ``text`` at ``boundary`` (whitespace by default) into spans of about ``SPAN_BYTES`` to bound memory use."""
    start = 0
    while start < len(text):
        boundary_match = boundary.search(text, start + SPAN_BYTES)
        end = boundary_match.end() if boundary_match else len(text)
        yield text[start:end]
        start = end


def iter_bounded_spans(text: bytes) -> Iterator[bytes]:
    """Like ``iter_spans``, but split oversized spans between characters to handle scripts without whitespace."""
    for span in iter_spans(text):
        yield from (
            iter_spans(span, boundary=_CHARACTER_START)
            if len(span) > 2 * SPAN_BYTES
            else [span]
        )


def ngram_hashes(span: bytes, sizes: Sequence[int]) -> np.ndarray:
    """Return 64-bit hashes of the byte n-grams of each size (up to 8) in the lowercased, single-space-padded words."""
    normalized = np.frombuffer(_normalize_letters(span), np.uint8)
    keep_mask = normalized != _SPACE
    keep_mask[:-1] |= keep_mask[1:]
    keep_mask[-1] = True
    windows = _windows(normalized[keep_mask].tobytes()).copy()
    return _mix_bits(
        np.concatenate(
            [
                windows[: max(len(windows) - size + 1, 0)] & _LOW_BYTE_MASKS[size]
                for size in sizes
            ]
        )
    )


class Words:
    """Vectorised hashing of the lowercased words in a span."""

    def __init__(self, span: bytes) -> None:
        normalized = _normalize_letters(span)
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0]
        self._windows = _windows(normalized)[1:]
        self._ends = boundaries[1::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._masks = _LOW_BYTE_MASKS.take(self._lengths, mode="clip")
        self._heads = self._windows[boundaries[::2]] & self._masks

    def stem_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the first 8 bytes of each word."""
        return _mix_bits(self._heads)

    def hashes(self, prefix_sizes: Sequence[int]) -> np.ndarray:
        """Return 64-bit hashes of each word (from its length, first and last 8 bytes) and its prefixes (<= 8 bytes)."""
        suffixes = (
            self._windows[self._ends - np.minimum(self._lengths, 8)] & self._masks
        )
        word_keys = _mix_bits(self._heads + self._lengths.view(np.uint64)) ^ suffixes
        prefixes = (
            self._heads[self._lengths >= size] & _LOW_BYTE_MASKS[size]
            for size in prefix_sizes
        )
        return _mix_bits(np.concatenate([word_keys, *prefixes]))


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top ``n_bits`` of each hash as an index into a table of ``2**n_bits`` buckets."""
    return (hashes >> np.uint64(64 - n_bits)).view(np.int64)


def _normalize_letters(span: bytes) -> bytes:
    lowercased = (
        span if span.isascii() else span.decode(errors="replace").lower().encode()
    )
    return b" " + lowercased.translate(_LETTERS_ONLY) + b" "


def _windows(text: bytes) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(text), "<u8", text + bytes(7), strides=(1,))


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    keys = keys * _GOLDEN_RATIO_MULTIPLIER
    keys ^= keys >> np.uint64(32)
    keys *= _GOLDEN_RATIO_MULTIPLIER
    return keys
