"""Words and word-window fingerprints of whole Arrow text batches, computed with NumPy.

A batch of texts is one byte buffer with offsets, so words are found for all of its texts at once
and no Python string is made.  Fingerprints are 64-bit; equal word sequences always get equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in runs of about this many bytes: memory does not follow the batch size, and arrays stay in cache.
RUN_BYTES = 1 << 16

_BYTE = np.arange(256, dtype=np.uint8)
_WHITE = np.isin(_BYTE, list(b" \t\n\v\f\r"))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER_OR_DIGIT = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | ((_BYTE >= 48) & (_BYTE <= 57)) | (_BYTE >= 128)


@dataclass(frozen=True)
class WordKind:
    """Which bytes belong to words, and the byte that each one counts as."""

    inside: np.ndarray
    value: np.ndarray


# Runs of anything but ASCII white space, unchanged.
WHITE_SPACE_WORDS = WordKind(~_WHITE, _BYTE)
# Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lowered.
PLAIN_WORDS = WordKind(_LETTER_OR_DIGIT, np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1
_KEPT_POWERS = 1 << 17  # more than a run of texts needs; those of a long text are made anew


@lru_cache(2)
def _first_powers(base: int) -> np.ndarray:
    return _make_powers(base, _KEPT_POWERS)


def _make_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _first_powers(base)[:n] if n <= _KEPT_POWERS else _make_powers(base, n)


def _range_sums(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial fingerprint of codes[start:end] for each pair, wherever it stands."""
    sums = np.empty(len(codes) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return (sums[end] - sums[start]) * _power(pow(_BASE, -1, 1 << 64), len(codes) + 1)[start]


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte runs start:end."""
    return mix(_range_sums(_BYTE_CODE[data], start, end) + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some neighbouring rows: row i has words first[i] to first[i + 1]."""

    row: int
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    code: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The row of each word, from 0."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and fingerprints of all runs of ``n`` words within one row."""
        ends = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.code)) + n <= ends)
        return at, self.spans(at, at + n)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the word runs start:end."""
        return mix(_range_sums(self.code, start, end) + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offset of each row in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Neighbouring rows low:high of about ``size`` bytes together; a longer row stands alone."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


def split_words(column: pa.Array, kind: WordKind, size: int = RUN_BYTES) -> Iterator[Words]:
    """The words of a text column, a run of rows of about ``size`` bytes at a time."""
    data, offsets = text_bytes(column)
    for low, high in runs(offsets, size):
        own = kind.value[data[offsets[low]:offsets[high]]]
        edges = offsets[low:high + 1] - offsets[low]
        inside = np.zeros(len(own) + 2, dtype=bool)
        inside[1:-1] = kind.inside[own]
        start = inside[1:-1] & ~inside[:-2]
        end = inside[1:-1] & ~inside[2:]
        cut = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(own))]  # words never cross rows
        start[cut] |= inside[1:-1][cut]
        end[cut - 1] |= inside[1:-1][cut - 1]
        start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
        yield Words(low, np.searchsorted(start, edges), start, end, own, fingerprints(own, start, end))
