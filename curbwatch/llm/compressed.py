"""Arrays of numbers in few bytes, for table cells that hold many of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CODEC = "zstd"
LENGTH_BYTES = 8


def compressed(values: np.ndarray) -> bytes:
    """The number of values, then their lowest bytes, the next ones and so on: small and equal numbers shrink well."""
    by_place = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(LENGTH_BYTES, "little") + pa.compress(by_place.tobytes(), codec=CODEC, asbytes=True)


def expanded(cell: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(cell[:LENGTH_BYTES], "little"), np.dtype(kind).itemsize
    by_place = pa.decompress(cell[LENGTH_BYTES:], n * size, codec=CODEC, asbytes=True)
    return np.frombuffer(by_place, np.uint8).reshape(size, n).T.copy().view(kind).reshape(n)


def compressed_ascending(values: np.ndarray) -> bytes:
    """For unsigned numbers in ascending order, of which only the steps are kept."""
    return compressed(np.diff(values, prepend=values.dtype.type(0)))


def expanded_ascending(cell: bytes, kind: type) -> np.ndarray:
    return np.cumsum(expanded(cell, kind), dtype=kind)
