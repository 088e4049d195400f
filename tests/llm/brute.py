"""Plain Python versions of what the corpus operators compute, for small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def repetition(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = text.split("\n")
    dup = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed


def contamination(text: str | None, items: list[tuple], window: int = 13) -> tuple:
    words = PLAIN_WORD.findall(lower(text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        item_words = PLAIN_WORD.findall(lower(item or ""))
        n = min(window, len(item_words))
        grams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in grams:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return (
        len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words),
    )


def repeats_removed(docs: list[tuple], window: int = 20) -> dict:
    """By doc_id: words, removed words and digest of the kept ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(lower(text or ""))
    if len(words) < 2:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(zip(words, words[1:]))


def near_duplicates(docs: list[tuple]) -> dict:
    """By doc_id: set size, smallest doc_id of its component, and whether it is that one."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if len(sets[b]) * 80 > 100 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())
