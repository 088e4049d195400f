"""Quality rules that reject texts made of repetition.

For several n-gram lengths, the share of a text's characters that lie inside
repeated word n-grams is measured, and the same for repeated lines. Texts with a
larger share than the limit for a length are rejected. Word hashes are combined
into rolling n-gram hashes in NumPy, one text at a time.

Defined results: a missing, empty or blank text has zero words and fails the
base rules; repeated rows are judged alike; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from curbwatch.llm.words import covered, hash_words, repeated, window_hashes, words_of

# Largest share of characters inside repeated n-grams, by n-gram length, and inside
# repeated lines: the limits published with the MassiveText corpus.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20

MEASURES_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, ngram_char_share array<double>, "
    "line_char_share double"
)


def code_points(word: bytes) -> int:
    return len(word) if word.isascii() else len(word.decode("utf-8"))


def measure(text: str | None) -> tuple:
    """The measures and verdicts of one text, in the order of ``MEASURES_SCHEMA``."""
    words = words_of(text)
    lengths = np.fromiter(map(code_points, words), np.int64, len(words))
    total = int(lengths.sum())
    hashes = hash_words(words)

    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split("\n") if words else ():
        if line in seen:
            inside = sum(map(code_points, words_of(line)))
            dup_lines += inside > 0
            dup_line_chars += inside
        seen.add(line)

    shares, repeat_words = [], 0
    for length in sorted({WINDOW, *NGRAM_LIMITS}):
        starts = np.flatnonzero(repeated(window_hashes(hashes, length)))
        inside = covered(starts, length, len(words))
        if length == WINDOW:
            repeat_words = int(inside.sum())
        if length in NGRAM_LIMITS:
            shares.append(float(lengths[inside].sum() / total) if total else 0.0)
    line_share = dup_line_chars / total if total else 0.0

    failed = len(words) < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * len(words)
    kept = not failed and line_share <= LINE_LIMIT and all(
        share <= limit for share, limit in zip(shares, NGRAM_LIMITS.values())
    )
    symbols = sum(text.count(chr(c)) for c in SYMBOLS) if isinstance(text, str) else 0
    return len(words), total, symbols, dup_lines, repeat_words, failed, kept, shares, line_share


def repetition_measures(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``); other columns are ignored."""
    names = [column.split()[0] for column in MEASURES_SCHEMA.split(", ")]

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, *measure(text)) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    return docs.select("doc_id", "text").mapInPandas(measured, MEASURES_SCHEMA)
