"""Words of whole Arrow string columns as numpy arrays, without a loop over rows.

Every function works on a column at once: bytes are classified with a lookup
table, word borders found from the class changes, and words and word windows
hashed with vectorised arithmetic modulo 2^64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes hashed at a time; bounds the scratch arrays, of which a worker keeps two, whatever a text's length.
SEGMENT = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS = {}


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > _POWERS.get("n", 0):
        n = max(n, SEGMENT)
        _POWERS.update(n=n, up=_powers(_BASE, n), down=_powers(_INVERSE, n))
    return _POWERS["up"], _POWERS["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """Words of a column: byte ranges in ``data`` and each row's range of words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # row i has words row[i] .. row[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(out):
            first = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, first + SEGMENT, "right")))
            part = self.data[first : self.end[j - 1]]
            up, down = _scales(len(part) + 1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[part] * up[: len(part)], out=sums[1:])
            a, b = self.start[i:j] - first, self.end[i:j] - first
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its rows' offsets into them; null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words between white space in each row; ``lower`` folds A-Z first."""
    data, offsets = column_bytes(column)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    n = len(data)
    separator = np.zeros(256, dtype=bool)
    separator[list(WHITE_SPACE)] = True
    white = separator[data]
    inner = offsets[(offsets > 0) & (offsets < n)]
    before = np.ones(n, dtype=bool)
    before[1:] = white[:-1]
    before[inner] = True
    after = np.ones(n, dtype=bool)
    after[:-1] = white[1:]
    after[inner - 1] = True
    start = np.flatnonzero(before & ~white)
    end = np.flatnonzero(after & ~white) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``size`` words from each position on (positions up to len - size)."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for j, k in enumerate(np.random.default_rng(size * 1000 + seed).integers(1, 1 << 63, size, dtype=np.uint64)):
        out += words[j : j + n] * (k * np.uint64(2) + np.uint64(1))
    return mix(out)


def window_starts(row: np.ndarray, size: int) -> np.ndarray:
    """Whether a window of ``size`` words from each position stays inside its row."""
    inside = np.ones(row[-1], dtype=bool)
    for back in range(1, size):
        inside[np.maximum(row[1:] - back, row[:-1])[row[1:] > row[:-1]]] = False
    return inside[: max(0, row[-1] - size + 1)]
