"""Shingle sets of whole texts: their size, a fingerprint of the set, and a bottom-k sketch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from civiq.llm.wordhash import WHITE_SPACE, Piece, mix, pieces

SHINGLE_WORDS = 5


def distinct_shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, ascending within the row, and the rows' bounds.

    A row of fewer than ``SHINGLE_WORDS`` words has its whole sequence as one shingle; a row
    without words has none.
    """
    counts = np.diff(piece.bounds)
    full = piece.owner(SHINGLE_WORDS)
    hashes = piece.runs(SHINGLE_WORDS)[full >= 0]
    rows = full[full >= 0]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        # The length takes part, so that a short text never equals the start of another.
        whole = [mix(np.array([hash(tuple(piece.hashes[piece.bounds[r]:piece.bounds[r + 1]].tolist()))
                               & ((1 << 64) - 1)], np.uint64))[0] for r in short]
        hashes, rows = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([rows, short])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(piece.rows + 1))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values, modulo 2**64."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]
