"""Words of whole Arrow text columns as 64-bit hashes, found with numpy instead of per-word objects.

Texts are taken as UTF-8 bytes. Every separator is an ASCII byte, so words in any script are found
without decoding. A-Z hash like a-z unless asked otherwise; other letters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked off in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MULTIPLIERS = np.random.default_rng(17).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64; kept for the usual piece size."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = max(n, PIECE_BYTES * 2)
        have = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
        if n <= PIECE_BYTES * 2:
            _powers[int(base)] = have
    return have[:n]


@dataclass
class Piece:
    """Some neighbouring rows of a column: ``hashes`` of all their words in order.

    Row ``first + i`` owns the words ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def owner(self, width: int = 1) -> np.ndarray:
        """Row (from 0) of each run of ``width`` words; -1 where the run leaves its row."""
        counts = np.diff(self.bounds)
        owner = np.repeat(np.arange(self.rows), counts)
        if width > 1 and len(owner):
            end = np.repeat(self.bounds[1:], counts)
            owner[np.arange(len(owner)) + width > end] = -1
        return owner

    def runs(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on (runs may cross rows; see ``owner``)."""
        n = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        total = np.zeros(n, np.uint64)
        for i in range(width):
            total += padded[i:i + n] * _MULTIPLIERS[i]
        return mix(total)


def _word_hashes(data: np.ndarray, edges: np.ndarray, separators: bytes, values: np.ndarray) -> tuple:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads = edges[:-1][edges[:-1] < edges[1:]]
    starts[heads] = word[heads]
    tails = edges[1:][edges[:-1] < edges[1:]] - 1
    ends[tails] = word[tails]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = (sums[last + 1] - sums[first]) * _power(_INVERSE, len(data))[first]
    return mix(hashes), np.searchsorted(first, edges)


_as_written = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_letters = _as_written.copy()
_letters[0x41:0x5B] = _letters[0x61:0x7B]


def pieces(column: pa.Array, separators: bytes, fold_case: bool = True) -> Iterator[Piece]:
    """The column's words, some rows at a time; null texts have none. ``fold_case`` makes A-Z count as a-z."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        last = min(last, len(column))
        edges = offsets[first:last + 1]
        if edges[-1] > edges[0]:
            hashes, bounds = _word_hashes(data[edges[0]:edges[-1]], edges - edges[0], separators,
                                          _letters if fold_case else _as_written)
        else:
            hashes, bounds = np.zeros(0, np.uint64), np.zeros(last - first + 1, np.int64)
        yield Piece(first, hashes, bounds)
        first = last
