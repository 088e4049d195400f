"""Quality classifier: perplexity under a word model of trusted text.

A bigram model with interpolated modified Kneser-Ney smoothing is trained on all
trusted documents but a tenth. Every document is scored, and rejected if its
perplexity exceeds a high quantile of the held-out trusted documents in its language.

The vocabulary is that of the trusted text and grows with it. The probability of a pair
that was not seen there is a product of one factor for each word, so a document's score
is a sum: a value for each of its words, and one for each pair that was seen. These
values lie in shards by a hash of the word or pair, and there is a shard for each split
of the input. Documents ask the shards for them, packed as arrays; only the values of the
most frequent words and pairs are sent to every task, which spares asking for those.

On disk, the pairs and what is asked about them are larger than the texts. So arrays are
compressed, each step's shuffle files and tables go once the next one is stored, and the
documents are scored in parts.

Defined results: a document without words has no perplexity and is rejected. Rows
that share a ``doc_id`` are judged as one document, rows without one too. Languages
without held-out trusted documents are held to the quantile of all languages; with no
trusted text at all, nothing with words is rejected. A missing label is no trust.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.compressed import compressed, compressed_ascending, expanded, expanded_ascending
from curbwatch.llm.words import STEP, hash_words, mix, words_of
from curbwatch.llm.workers import forget_vocabularies
from curbwatch.session import new_work_dir, passing_work_dir, write_and_free

HELD_OUT_PERCENT = 10
# Share of held-out trusted documents that are kept.
KEPT_QUANTILE = 0.995
BROADCAST_ROWS = 4_000_000
# Words and pairs whose values every task holds.
COMMON = 1_000_000
# Characters of text that a task turns into numbers at a time.
SLICE = 2_000_000
# Parts in which documents are scored, one after the other; what they ask takes disk for one part only.
SCORED_PARTS = 2
NO_ID = -(1 << 63)

# Stands before the first and after the last word of a text.
EDGE = 0
# A shard's keys differ in their lower 40 bits, but for one in a million; the upper ones choose the shard.
KEY_BYTES = 5
KEY_BITS = np.uint64(8 * KEY_BYTES)

# ``words`` holds the distinct words of the pairs, ``first`` and ``second`` hold places in it.
PAIRS_COLUMNS = ["shard", "words", "first", "second", "counts"]
PAIRS_SCHEMA = "shard int, words binary, first binary, second binary, counts binary"


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in parts of about ``SLICE`` characters, so long texts do not add up in memory."""
    for batch in batches:
        before = batch["text"].str.len().fillna(0).cumsum()
        for _, part in batch.groupby(before // SLICE):
            yield part


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that groups keys by shard, and each shard's number and place in it."""
    shard = ((keys >> KEY_BITS) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    numbers, starts = np.unique(shard[order], return_index=True)
    return order, [(int(n), slice(a, b)) for n, a, b in zip(numbers, starts, [*starts[1:], len(keys)])]


def shortened(keys: np.ndarray) -> np.ndarray:
    return keys & ((np.uint64(1) << KEY_BITS) - np.uint64(1))


def to_bytes(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // KEY_BYTES, 8), np.uint8)
    out[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BYTES)
    return out.view("<u8").ravel()


def joined(parts: Iterable[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def places_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``searchsorted``, but in the order of the keys: far faster for many keys, as it walks through memory once."""
    order = np.argsort(keys)
    places = np.empty(len(keys), np.int64)
    places[order] = np.searchsorted(known, keys[order])
    return places


def word_pairs(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts and of each text's end, those before them, and their number by text."""
    edge = np.array([EDGE], np.uint64)
    hashed = [hash_words(words) for words in map(words_of, texts)]
    hashed = [(np.concatenate([edge, words]), np.concatenate([words, edge])) if len(words) else (words, words) for words in hashed]
    first, second = (np.concatenate(side) for side in zip(*hashed))
    return first, second, np.array([len(words) for words, _ in hashed], np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * STEP + second)


def added_up(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, and the sum of each one's counts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new], np.bincount(np.cumsum(new) - 1, counts[order]).astype(np.uint32)


def pairs_row(shard: int, first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple:
    """Pairs in order as a row of ``PAIRS_COLUMNS``."""
    words, places = np.unique(np.concatenate([first, second]), return_inverse=True)
    before, after = np.split(places.astype(np.uint32), 2)
    return shard, compressed_ascending(words), compressed_ascending(before), compressed(after), compressed(counts)


def pairs_of(row: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, the places of each pair's two words among them, and the pairs' counts."""
    words, before = expanded_ascending(row.words, np.uint64), expanded_ascending(row.first, np.uint32)
    return words, before, expanded(row.second, np.uint32), expanded(row.counts, np.uint32)


def count_pairs(docs: DataFrame, shards: int) -> DataFrame:
    """One row per shard: its distinct pairs in order, and how often each occurs."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_vocabularies()
        for batch in slices(batches):
            first, second, _ = word_pairs(batch["text"])
            columns = added_up(first, second, np.ones(len(first)))
            order, places = by_shard(pair_keys(*columns[:2]), shards)
            columns = [values[order] for values in columns]
            rows = [pairs_row(shard, *(values[at] for values in columns)) for shard, at in places]
            yield pd.DataFrame(rows, columns=PAIRS_COLUMNS)

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(words[before], words[after], counts) for words, before, after, counts in map(pairs_of, rows.itertuples())]
        row = pairs_row(rows["shard"].iloc[0], *added_up(*map(np.concatenate, zip(*parts))))
        del parts
        forget_vocabularies()
        return pd.DataFrame([row], columns=PAIRS_COLUMNS)

    return docs.select("text").mapInPandas(packed, PAIRS_SCHEMA).groupBy("shard").applyInPandas(summed, PAIRS_SCHEMA)


def smoothing(pair_counts: DataFrame) -> tuple[np.ndarray, float, int]:
    """What is taken off the counts 0, 1, 2 and more, off the contexts of a word, and the number of pairs."""

    def few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for counts in batch["counts"]:
                times = np.bincount(np.minimum(expanded(counts, np.uint32), 5), minlength=6)
                yield pd.DataFrame({"times": range(1, 6), "n": times[1:]})

    rows = pair_counts.select("counts").mapInPandas(few, "times int, n bigint").groupBy("times").agg(F.sum("n").alias("n"))
    n = dict.fromkeys(range(1, 6), 0) | {row.times: row.n for row in rows.collect()}
    share = n[1] / max(1, n[1] + 2 * n[2])
    discounts = np.array([0.0] + [k - (k + 1) * share * n[k + 1] / max(1, n[k]) for k in (1, 2, 3)])
    return np.clip(discounts, [0, 0.1, 0.1, 0.1], [0, 1, 2, 3]), max(share, 0.1), sum(n.values())


def sums_in(cells: Iterable[bytes]) -> np.ndarray:
    """Three rows, with a column for each word of all cells."""
    return np.concatenate([np.zeros((3, 0), np.float32), *(expanded(cell, np.float32).reshape(3, -1) for cell in cells)], axis=1)


def word_sums(pair_counts: DataFrame, discounts: np.ndarray, shards: int) -> DataFrame:
    """For each shard, the sums over all shards for the words it keeps, and for those words in its pairs that others keep.

    The sums are a word's occurrences before another, what discounting takes off them,
    and the number of different words before it. A shard knows the words in its pairs,
    so ``words`` is only given for those it keeps; the others follow ``by_shard``.
    """

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, before, after, counts = pairs_of(row)
                sums = [np.bincount(before, counts, len(words)), np.bincount(before, discounts[np.minimum(counts, 3)], len(words))]
                sums = np.stack([*sums, np.bincount(after, minlength=len(words))]).astype(np.float32)
                order, parts = by_shard(words, shards)
                rows = [
                    (keeper, row.shard, compressed_ascending(words[order[at]]), compressed(sums[:, order[at]].ravel()))
                    for keeper, at in parts
                ]
                yield pd.DataFrame(rows, columns=["keeper", "shard", "words", "sums"])

    def answered(rows: pd.DataFrame) -> pd.DataFrame:
        asked_for = [expanded_ascending(cell, np.uint64) for cell in rows["words"]]
        words, places = np.unique(np.concatenate(asked_for), return_inverse=True)
        sums = np.stack([np.bincount(places, part) for part in sums_in(rows["sums"])]).astype(np.float32)
        ends = np.cumsum([len(part) for part in asked_for])
        keeper = int(rows["keeper"].iloc[0])
        out = [(keeper, keeper, compressed_ascending(words), compressed(sums.ravel()))]
        for shard, at in zip(rows["shard"], np.split(places, ends[:-1])):
            out.append((shard, keeper, None, compressed(sums[:, at].ravel())))
        return pd.DataFrame(out, columns=["shard", "keeper", "words", "sums"])

    parts = pair_counts.mapInPandas(asked, "keeper int, shard int, words binary, sums binary")
    return parts.groupBy("keeper").applyInPandas(answered, "shard int, keeper int, words binary, sums binary")


def model_values(pair_counts: DataFrame, shards: int) -> tuple[DataFrame, float]:
    """The values of all words and pairs by shard, and the log probability of an unknown word.

    A word's value is what it adds to that of an unknown word, a pair's what it adds to
    those of its words. The most frequent ones are given a second time, with whole keys.
    """
    discounts, share, n_pairs = smoothing(pair_counts)

    def valued(pairs: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        own = told["words"].notna()
        words = joined((expanded_ascending(cell, np.uint64) for cell in told["words"][own]), np.uint64)
        sums = sums_in(told["sums"][own])
        keys, times = [words], [sums[0]]
        values = [np.log(sums[1] / sums[0]) + np.log(sums[2] / share)]
        answers = dict(zip(told["keeper"][~own], told["sums"][~own]))
        for row in pairs.itertuples():
            words, before, after, counts = pairs_of(row)
            order, parts = by_shard(words, shards)
            sums = np.empty((3, len(words)), np.float32)
            sums[:, order] = sums_in(answers[keeper] for keeper, _ in parts)
            unseen = sums[1][before] * (sums[2][after] / (n_pairs + share))
            keys.append(pair_keys(words[before], words[after]))
            values.append(np.log1p((counts - discounts[np.minimum(counts, 3)]) / unseen))
            times.append(counts)
        keys, values = np.concatenate(keys), np.concatenate(values).astype(np.float32)
        common = np.argsort(-np.concatenate(times).astype(np.float64), kind="stable")[: max(1, COMMON // shards)]
        order = np.argsort(shortened(keys))
        shard = int((pairs if len(pairs) else told)["shard"].iloc[0])
        ordered = compressed_ascending(shortened(keys)[order]), compressed(values[order])
        row = (shard, *ordered, keys[common].tobytes(), values[common].tobytes())
        return pd.DataFrame([row], columns=["shard", "keys", "values", "common_keys", "common_values"])

    schema = "shard int, keys binary, values binary, common_keys binary, common_values binary"
    told = word_sums(pair_counts, discounts, shards).groupBy("shard")
    values = pair_counts.groupBy("shard").cogroup(told).applyInPandas(valued, schema)
    return values, float(np.log(share / (n_pairs + share)))


def common_values(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The whole keys of the most frequent words and pairs in order, and their values."""
    rows = model.select("common_keys", "common_values").collect()
    common = np.frombuffer(b"".join(row.common_keys for row in rows), np.uint64)
    values = np.frombuffer(b"".join(row.common_values for row in rows), np.float32)
    order = np.argsort(common)
    # A last entry that no key is placed behind.
    return np.append(common[order], np.uint64(2**64 - 1)), np.append(values[order], np.float32(0))


def log_probabilities(docs: DataFrame, model: DataFrame, shared: Broadcast, unknown: float, shards: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_ends`` and ``log_p``, the sum over the document's words and ends.

    A batch of documents sends one row to each shard and gets one back, so the number
    of rows does not grow with documents times shards. ``shared`` holds the ``common_values``.
    """
    sent = "shard int, batch bigint, owners binary, sizes binary, keys binary"
    back = "batch bigint, doc_ids binary, owners binary, sizes binary, log_p binary"

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What the common values give is added up here and leaves as sums, below the shards' numbers."""
        forget_vocabularies()
        common, values = shared.value
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches), task << 32):
            first, second, sizes = word_pairs(batch["text"])
            keys = np.stack([second, pair_keys(first, second)], axis=1).ravel()
            owners = np.repeat(np.arange(len(sizes), dtype=np.uint32), 2 * sizes)
            at = places_in(common, keys)
            local = common[at] == keys
            sums = sizes * unknown + np.bincount(owners[local], values[at[local]], len(sizes))
            doc_ids = batch["doc_id"].fillna(NO_ID).to_numpy(np.int64)
            rows = [(-1 - task, number, doc_ids.tobytes(), compressed(sizes.astype(np.uint32)), sums.tobytes())]
            keys, owners = keys[~local], owners[~local]
            order, places = by_shard(keys, shards)
            keys, owners = keys[order], owners[order]
            for shard, at in places:
                own, n = np.unique(owners[at], return_counts=True)
                rows.append((shard, number, compressed_ascending(own), compressed(n.astype(np.uint32)), to_bytes(keys[at])))
            yield pd.DataFrame(rows, columns=["shard", "batch", "owners", "sizes", "keys"])

    def scored(key: tuple, documents: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        known = joined((*(expanded_ascending(cell, np.uint64) for cell in model["keys"]), [np.uint64(2**64 - 1)]), np.uint64)
        values = joined((*(expanded(cell, np.float32) for cell in model["values"]), [np.float32(0)]), np.float32)
        out = []
        for row in documents.itertuples():
            if key[0] < 0:
                out.append((row.batch, row.owners, b"", row.sizes, row.keys))
                continue
            keys, sizes = from_bytes(row.keys), expanded(row.sizes, np.uint32)
            at = places_in(known, keys)
            found = np.where(known[at] == keys, values[at], 0)
            sums = np.add.reduceat(found, np.cumsum(sizes, dtype=np.int64) - sizes)
            out.append((row.batch, b"", row.owners, b"", compressed(sums.astype(np.float32))))
        return pd.DataFrame(out, columns=["batch", "doc_ids", "owners", "sizes", "log_p"])

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up what all shards say about one batch of documents."""
        own = rows["doc_ids"].str.len() > 0
        head = rows[own].iloc[0]
        log_p = np.frombuffer(head.log_p, np.float64).copy()
        for row in rows[~own].itertuples():
            log_p[expanded_ascending(row.owners, np.uint32)] += expanded(row.log_p, np.float32)
        sizes = expanded(head.sizes, np.uint32).astype(np.int64)
        ends = np.minimum(sizes, 1)
        return pd.DataFrame({"doc_id": np.frombuffer(head.doc_ids, np.int64), "n_words": sizes - ends, "n_ends": ends, "log_p": log_p})

    parts = docs.select("doc_id", "text").mapInPandas(packed, sent).groupBy("shard")
    scores = parts.cogroup(model.select("shard", "keys", "values").groupBy("shard")).applyInPandas(scored, back)
    sums = scores.groupBy("batch").applyInPandas(summed, "doc_id bigint, n_words bigint, n_ends bigint, log_p double")
    totals = sums.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in ("n_words", "n_ends", "log_p")))
    return totals.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def scores_of(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``log_probabilities`` of all documents under the model of the training text, stored."""
    spark, shards = docs.sparkSession, max(1, docs.rdd.getNumPartitions())
    scores = new_work_dir(spark, "scores")
    with passing_work_dir(spark, "model-values") as model_dir:
        with passing_work_dir(spark, "pair-counts") as pairs_dir:
            pair_counts = write_and_free(count_pairs(training, shards), pairs_dir)
            values, unknown = model_values(pair_counts, shards)
            model = write_and_free(values, model_dir)
        shared = spark.sparkContext.broadcast(common_values(model))
        part_of = F.pmod(F.xxhash64("doc_id"), F.lit(SCORED_PARTS))
        for part in range(SCORED_PARTS):
            found = log_probabilities(docs.where(part_of == part), model, shared, unknown, shards)
            stored = write_and_free(found, scores, "append")
    return stored


def quality_verdicts(docs: DataFrame, labels: DataFrame, kept_quantile: float = KEPT_QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``n_words``, ``perplexity`` and ``kept`` per document.

    ``labels`` names trusted documents by ``doc_id`` and a ``quality`` of 1.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    if trusted.count() <= BROADCAST_ROWS:
        trusted = F.broadcast(trusted)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(100)) < HELD_OUT_PERCENT
    training = docs.select("doc_id", "text").join(trusted.where(~held_out), "doc_id", "left_semi")
    scores = scores_of(docs, training)
    perplexity = F.when(F.col("n_words") > 0, F.exp(-F.col("log_p") / (F.col("n_words") + F.col("n_ends"))))
    languages = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"))
    same = languages["doc_id"].eqNullSafe(scores["doc_id"])
    judged = languages.join(scores, same).select(languages["doc_id"], "lang", "n_words", perplexity.alias("perplexity"))

    reference = judged.where(held_out).join(trusted, "doc_id", "left_semi")
    quantile = F.percentile_approx("perplexity", kept_quantile, 10_000).alias("highest")
    limits = {row.lang: row.highest for row in reference.rollup("lang").agg(quantile).collect()}
    general = limits.pop(None, None) or float("inf")
    limit = F.lit(general)
    for lang, highest in limits.items():
        limit = F.when(F.col("lang") == lang, F.lit(highest if highest is not None else general)).otherwise(limit)
    return judged.withColumn("kept", F.coalesce(F.col("perplexity") <= limit, F.lit(False)))
