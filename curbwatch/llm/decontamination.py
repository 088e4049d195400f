"""Removal of benchmark passages from training documents.

Test items are normalised to words and joined in one generalised suffix automaton.
A document's words are streamed through it, which gives for each word the longest
run ending there that some item contains. Runs of a whole window (or of a whole
shorter item) are hits. Documents whose hits cover too much are dropped, and long
hits are cut out of the others.

Words are ASCII letters and digits and all characters beyond ASCII; ASCII letters
are lower-cased.

An automaton holds a bounded number of item words and is sent to the executors. A
benchmark of more words takes several automata, one pass over the documents each.

Defined results: a document or item without text has no words and no hits; rows
repeated in the benchmark count once per ``item_id``, and items without an id
count under an empty one; an empty benchmark hits nothing. Document columns that
bear the names of ``HIT_FIELDS`` are replaced, and dropped by ``remove_benchmark``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.words import hash_words, window_hashes
from curbwatch.llm.workers import forget_vocabularies

WINDOW = 13
COVERAGE_PERCENT = 5
MAX_SPAN_WORDS = 50
AUTOMATON_WORDS = 1_000_000
# Documents taken from a batch at a time.
TAKEN = 1_000

# ASCII letters become lower case, other ASCII characters than digits become spaces.
ASCII_WORDS = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)
)
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

HIT_FIELDS = {
    "benchmark_words": "bigint",
    "benchmark_spans": "array<struct<first:bigint,last:bigint>>",
    "benchmark_items": "array<string>",
    # The text without long hits, where there are any.
    "benchmark_free_text": "string",
}


def normal_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(ASCII_WORDS).split() if isinstance(text, str) else []


class Automaton:
    """Suffix automaton of several word sequences, with the items behind each hit."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self.extend(state, word)
        # Item ids by the state that stands for a whole window, or a whole short item.
        self.windows: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item_id, words in items:
            length, state = min(window, len(words)), 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= length:
                    if length == window:
                        self.windows.setdefault(self.suffix(state, length), set()).add(item_id)
                    elif at == length:
                        self.short.setdefault(self.suffix(state, length), (length, set()))[1].add(item_id)
        self.shortest = min((min(window, len(words)) for _, words in items), default=0)
        starts = [window_hashes(hash_words(words), self.shortest) for _, words in items]
        self.starts = np.unique(np.concatenate(starts)) if starts else np.zeros(0, np.uint64)

    def extend(self, last: int, word: bytes) -> int:
        """Add a word behind the sequence that ends in ``last``; the new end."""
        known = self.next[last].get(word)
        if known is not None and self.size[known] == self.size[last] + 1:
            return known
        if known is not None:
            return self.split(last, word, known)
        end = self.add({}, self.size[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = end
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            exact = self.size[target] == self.size[at] + 1
            self.link[end] = target if exact else self.split(at, word, target)
        else:
            self.link[end] = 0
        return end

    def add(self, following: dict[bytes, int], size: int) -> int:
        self.next.append(following)
        self.size.append(size)
        self.link.append(0)
        return len(self.size) - 1

    def split(self, at: int, word: bytes, target: int) -> int:
        """Give the shorter sequences of ``target`` reached from ``at`` a state of their own."""
        copy = self.add(dict(self.next[target]), self.size[at] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a longer match."""
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans (first, last word) of all hits in ``words``, and their items."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        # Every hit starts like a piece of an item: without one there is no need to stream.
        if not self.shortest:
            return spans, found
        starts = window_hashes(hash_words(words), self.shortest)
        at = np.minimum(np.searchsorted(self.starts, starts), len(self.starts) - 1)
        if not (self.starts[at] == starts).any():
            return spans, found
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            longest = 0
            if length >= self.window:
                found |= self.windows[self.suffix(state, self.window)]
                longest = self.window
            up = state if self.short else 0
            while up:
                size, items = self.short.get(up, (0, ()))
                if size and size <= length:
                    found.update(items)
                    longest = max(longest, size)
                up = self.link[up]
            if longest:
                spans.append((at - longest + 1, at))
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def automata(items: DataFrame, window: int) -> Iterator[Automaton]:
    """Automata over all items, each of a bounded number of words."""
    block, words = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id or "", normal_words(text)))
        words += len(block[-1][1])
        if words >= AUTOMATON_WORDS:
            yield Automaton(block, window)
            block, words = [], 0
    yield Automaton(block, window)


def replaced(batch: pa.RecordBatch, columns: dict[str, list]) -> pa.RecordBatch:
    """The batch with new values in some columns; the others pass untouched."""
    for name, values in columns.items():
        at = batch.schema.get_field_index(name)
        batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
    return batch


def find_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the columns of ``HIT_FIELDS``: number of words, hit spans, item ids, text without long hits."""
    found = docs.drop(*HIT_FIELDS).withColumns(
        {
            "benchmark_words": F.lit(0).cast("bigint"),
            "benchmark_spans": F.array().cast(HIT_FIELDS["benchmark_spans"]),
            "benchmark_items": F.array().cast(HIT_FIELDS["benchmark_items"]),
            "benchmark_free_text": F.lit(None).cast("string"),
        }
    )
    schema = found.schema
    for automaton in automata(items, window):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def streamed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            forget_vocabularies()
            for batch in (whole.slice(start, TAKEN) for whole in batches for start in range(0, whole.num_rows, TAKEN)):
                before = (batch[name].to_pylist() for name in ("benchmark_spans", "benchmark_items"))
                rows = []
                for text, spans, ids in zip(batch["text"].to_pylist(), *before):
                    words = normal_words(text)
                    new_spans, new_ids = shared.value.hits(words)
                    spans = merged([*new_spans, *((span["first"], span["last"]) for span in spans)])
                    long = [(first, last) for first, last in spans if last - first >= MAX_SPAN_WORDS]
                    spans = [{"first": first, "last": last} for first, last in spans]
                    rows.append((len(words), spans, sorted(new_ids.union(ids)), cut_spans(text, long) if long else None))
                yield replaced(batch, dict(zip(HIT_FIELDS, zip(*rows))))

        found = found.mapInArrow(streamed, schema)
    return found


def hit_words() -> F.Column:
    """Number of words inside hit spans."""
    return F.aggregate("benchmark_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated() -> F.Column:
    """Whether hits cover at least the share of words that condemns a document."""
    return (hit_words() > 0) & (hit_words() * 100 >= F.col("benchmark_words") * COVERAGE_PERCENT)


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    places = [match.span() for match in WORD.finditer(text)]
    out, at = [], 0
    for first, last in spans:
        out.append(text[at : places[first][0]])
        at = places[last][1]
    return "".join([*out, text[at:]])


def remove_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated documents, and without long hits in the others."""
    clean = find_hits(docs, items, window).where(~is_contaminated())
    return clean.withColumn("text", F.coalesce("benchmark_free_text", "text")).drop(*HIT_FIELDS)
