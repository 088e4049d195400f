"""Removal of word sequences that occur earlier in the corpus, by doubling lengths.

Comparing every window of the full length would move the whole corpus. Instead,
each window is first represented by one short window inside it, the one with the
smallest hash, so equal windows choose alike and neighbours share a choice. Only
windows whose choice is repeated somewhere are looked at again with twice the
length, and so on until the full length decides. Text that is not repeated drops
out at the first, cheapest level.

A level compares hashes by one shuffle. Before it, each batch of documents keeps
one row per hash to be compared, so a passage that a third of all documents share
does not gather in one task.

Defined results: "earlier" means a smaller ``doc_id``, or an earlier start in one
document. Missing ids come first. Rows that share an id are told apart by text order
and count as following each other. A missing text has no words. An empty table gives
an empty table; columns beside ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.words import covered, hash_words, mix, window_hashes, words_of

WINDOW_WORDS = 20
FIRST_LENGTH = 10
# Places number the words of all rows that share a doc_id: the row, then the word.
ROW_STEP = 1 << 40
NO_ID = -(1 << 63)

LEVEL_SCHEMA = "bucket bigint, doc_id bigint, place bigint, times int"


def chosen(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For each full window, the start of its inner window with the smallest hash."""
    values = window_hashes(hashes, length)
    size = max(0, len(hashes) - window + 1)
    best, at = values[:size].copy(), np.arange(size)
    for shift in range(1, window - length + 1):
        smaller = values[shift : shift + size] < best
        best[smaller] = values[shift : shift + size][smaller]
        at[smaller] = np.flatnonzero(smaller) + shift
    return at


def level_rows(text: str | None, places: np.ndarray | None, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of one text's windows of ``length`` that are to be compared.

    ``places`` are the starts that were repeated at half the length, or None at first.
    """
    hashes = hash_words(words_of(text))
    if len(hashes) < window:
        return np.zeros(0, np.int64), hashes[:0]
    open_windows = np.arange(len(hashes) - window + 1)
    if places is not None:
        repeated = np.zeros(len(hashes), bool)
        repeated[places] = True
        open_windows = open_windows[repeated[chosen(hashes, length // 2, window)]]
    starts = open_windows if length == window else np.unique(chosen(hashes, length, window)[open_windows])
    return starts, window_hashes(hashes, length)[starts]


def first_of_each(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    """A batch's rows in order, where only the first row of a hash goes to its bucket.

    The others are known to be repeated; they get buckets of their own.
    """
    order = np.lexsort((places, ids))
    hashes, ids, places = hashes[order], ids[order], places[order]
    _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), bool)
    later[first] = False
    spread = mix(ids.astype(np.uint64) * np.uint64(ROW_STEP + 1) + places.astype(np.uint64))
    times = np.where(later, 0, counts[inverse])
    bucket = np.where(later, spread, hashes).astype(np.int64)
    return pd.DataFrame({"bucket": bucket, "doc_id": ids, "place": places, "times": times.astype(np.int32)})


def compare(docs: DataFrame, length: int, window: int) -> DataFrame:
    """Rows of one level; ``times`` is 0 where an earlier equal window is known already."""
    first = "places" not in docs.columns

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, ids, places = [], [], []
            before = [None] * len(batch) if first else batch["places"]
            for doc_id, row, text, known in zip(batch["doc_id"], batch["row"], batch["text"], before):
                if known is not None:
                    known = known[known // ROW_STEP == row] % ROW_STEP
                starts, values = level_rows(text, known, length, window)
                hashes.append(values)
                ids.append(np.full(len(starts), doc_id))
                places.append(starts + row * ROW_STEP)
            if hashes:
                yield first_of_each(np.concatenate(hashes), np.concatenate(ids), np.concatenate(places))

    return docs.mapInPandas(compared, LEVEL_SCHEMA)


def by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, first_length: int = FIRST_LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (one space between words).

    ``window`` is ``first_length`` doubled any number of times.
    """
    numbered = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").withColumn(
        "row", F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) - 1
    )
    length, candidates = first_length, numbered
    bucket = Window.partitionBy("bucket")
    while length < window:
        rows = compare(candidates, length, window)
        repeated = rows.withColumn("all", F.sum("times").over(bucket)).where("times = 0 or all > 1")
        candidates = numbered.join(by_document(repeated), "doc_id")
        length *= 2
    if length != window:
        raise ValueError(f"{window} is not {first_length} doubled")
    rows = compare(candidates, window, window)
    order = F.row_number().over(bucket.orderBy("doc_id", "place"))
    later = rows.withColumn("order", order).where("times = 0 or order > 1")

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, row, text, places in zip(batch["doc_id"], batch["row"], batch["text"], batch["places"]):
                words, removed = words_of(text), 0
                size = len(words)
                if places is not None:
                    starts = places[places // ROW_STEP == row] % ROW_STEP
                    gone = covered(starts, window, size)
                    removed = int(gone.sum())
                    words = [word for word, out in zip(words, gone.tolist()) if not out]
                rows.append((doc_id, size, removed, b" ".join(words).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    result = numbered.join(by_document(later), "doc_id", "left").mapInPandas(
        kept, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
