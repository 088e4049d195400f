"""Words of a text and hashes of word sequences, as NumPy arrays.

Words are maximal runs of characters other than ASCII white space, which is what
``bytes.split`` yields. A missing text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multiplier of the polynomial over word hashes, and the multipliers of the
# published splitmix64 finaliser.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8").split() if isinstance(text, str) else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of ``length`` consecutive words; empty for fewer words."""
    if len(hashes) < length:
        return hashes[:0]
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for i in range(length):
        out *= STEP
        out += hashes[i : i + len(out)]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` from one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, size), -1)
    return np.cumsum(edges[:-1]) > 0


def repeated(values: np.ndarray) -> np.ndarray:
    """Which entries have an equal entry elsewhere in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
