"""Compact binary blocks of integer columns, for shuffles of very many hashes.

A row per hash costs tens of bytes in a shuffle.  Here the sorted hashes that
one task sends to one bucket travel as a single binary value: differences,
byte planes, then zstd, which is two to five bytes for each.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time inside a task.
SLICE_BYTES = 8 << 20

_CODEC = pa.Codec("zstd", compression_level=1)


def pack(*columns: np.ndarray) -> bytes:
    """Equally long integer arrays as one compressed value."""
    n = len(columns[0])
    planes = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(n, -1).T.tobytes() for c in columns)
    return n.to_bytes(8, "little") + _CODEC.compress(planes, asbytes=True)


def unpack(block: bytes, *dtypes) -> list[np.ndarray]:
    """The arrays of ``pack``, given their types."""
    n = int.from_bytes(block[:8], "little")
    widths = [np.dtype(t).itemsize for t in dtypes]
    if not n:
        return [np.zeros(0, t) for t in dtypes]
    raw = np.frombuffer(_CODEC.decompress(block[8:], decompressed_size=n * sum(widths)), np.uint8)
    out, at = [], 0
    for t, w in zip(dtypes, widths, strict=True):
        out.append(np.ascontiguousarray(raw[at : at + n * w].reshape(w, n).T).view(t).reshape(n))
        at += n * w
    return out


def differences(ordered: np.ndarray) -> np.ndarray:
    """Steps between sorted values, the first from zero; ``np.cumsum`` restores them."""
    return np.diff(ordered, prepend=ordered.dtype.type(0))


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to ``limit`` or less, or one larger row."""
    ends = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + limit, "right")))
        yield low, high
        low = high


def release_memory() -> None:
    """Hand freed memory back to the system.

    Python workers live on after a task, beside those of the next stages; what
    their allocators keep for later would count against the executor.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
