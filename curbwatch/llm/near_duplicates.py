"""Groups of near-duplicate documents by banded MinHash, odd sketches and full sets.

A document is its set of two-word shingles. Documents with equal sets are one node.
MinHash values in bands propose pairs of nodes; the same values, folded into a
bitmap of parities (an odd sketch), sort out most pairs below the similarity by the
number of differing bits; a parity bitmap of the whole set rules out more; and the full
sets decide. Links are merged into components.

A bucket can hold a third of all nodes, so its pairs are not all built. First each
node is compared with the most similar leader of its buckets, which merges almost
everything that belongs together. Then only nodes outside their bucket's largest
component are compared with nodes of other components: the most similar one of each
component, then all that are left. No pair between components is skipped.

Two sets of the lowest linked similarity, 0.8, share no band with probability 3e-6,
and the sketch passes over such a pair less than once in a million.

Defined results: a document without words or text has an empty set and is linked
with nothing. Rows that share a ``doc_id`` count as one document with several
texts. Rows without one join the group of an equal text, but never represent it. An
empty table gives an empty table; columns beside ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.words import STEP, hash_words, mix, window_hashes
from curbwatch.llm.workers import forget_vocabularies
from curbwatch.session import new_work_dir

SHINGLE_WORDS = 2
MIN_PERCENT = 80
BANDS, BAND_ROWS = 32, 5
SKETCH_BITS = 512
# Bits of the parity bitmap of a whole set. Bitmaps never differ in more bits than the
# sets do in shingles, which rules pairs out for certain.
PARITY_BITS = 1024
# Two sketches of sets at the lowest linked similarity differ in 57 bits on average, with
# a standard deviation of 8.5. Pairs beyond five deviations are left out.
MAX_DIFFERENT_BITS = 100

SIGNATURE_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>, "
    "sketch array<bigint>, parity array<bigint>"
)
ORDERS = np.random.default_rng(20).integers(0, 1 << 32, (2, BANDS * BAND_ROWS, 1), np.uint32)
FACTORS, SHIFTS = ORDERS[0] | np.uint32(1), ORDERS[1]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    words = text.encode("utf-8").lower().split() if isinstance(text, str) else []
    return np.unique(window_hashes(hash_words(words), min(SHINGLE_WORDS, max(1, len(words)))))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of many orders."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full((len(FACTORS), 1), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        values = short[start : start + 4096] * FACTORS + SHIFTS
        smallest = np.minimum(smallest, values.min(axis=1, keepdims=True))
    return smallest[:, 0].astype(np.uint64)


def parities(hashes: np.ndarray, size: int) -> np.ndarray:
    """A bitmap of which places an odd number of the hashes falls on."""
    odd = np.bincount((hashes % np.uint64(size)).astype(np.int64), minlength=size) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signature(text: str | None) -> tuple:
    """Set size, set digest, band buckets, odd sketch and parity bitmap of one text."""
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, None, [], [], []
    samples = min_hashes(shingles)
    buckets = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, BAND_ROWS).T:
        buckets = buckets * STEP + column
    sketch = parities(mix(samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))), SKETCH_BITS)
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return len(shingles), digest, mix(buckets).astype(np.int64), sketch, parities(shingles, PARITY_BITS)


def signatures(docs: DataFrame) -> DataFrame:
    names = [column.split()[0] for column in SIGNATURE_SCHEMA.split(", ")]

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_vocabularies()
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            yield pd.DataFrame([(i, *signature(t)) for i, t in zip(ids, batch["text"])], columns=names)

    return docs.select("doc_id", "text").mapInPandas(signed, SIGNATURE_SCHEMA)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared work folder and read back, so lost machines cost no recomputation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def different_bits(column: str, size: int) -> Column:
    """Number of bits in which a bitmap of nodes a and b differs."""
    a, b = F.col(f"a_{column}"), F.col(f"b_{column}")
    return reduce(lambda x, y: x + y, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(size // 64)))


def may_link() -> Column:
    """Whether sizes and bitmaps of nodes a and b leave a link possible."""
    small, large = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    most = (F.col("a_size") + F.col("b_size")) * (100 - MIN_PERCENT)
    return (
        (small * 100 >= large * MIN_PERCENT)
        & (different_bits("sketch", SKETCH_BITS) <= MAX_DIFFERENT_BITS)
        & (different_bits("parity", PARITY_BITS) * (100 + MIN_PERCENT) <= most)
    )


def side(nodes: DataFrame, name: str) -> DataFrame:
    """Node columns under the name of one side of a pair; a bucket stays."""
    return nodes.select(*(F.col(c).alias(c if c == "bucket" else f"{name}_{c}") for c in nodes.columns))


def leader_pairs(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Each node with the most similar leader, or smallest node, of its buckets."""
    leaders = members.groupBy("bucket").agg(F.min("node").alias("a_node"))
    pairs = side(members, "b").join(leaders, "bucket").where("a_node < b_node").select("a_node", "b_node").distinct()
    near = pairs.join(side(facts, "a"), "a_node").join(side(facts, "b"), "b_node").where(may_link())
    best = F.min_by("a_node", different_bits("sketch", SKETCH_BITS))
    return near.groupBy("b_node").agg(best.alias("a_node")).select("a_node", "b_node")


def open_pairs(members: DataFrame, facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs that share a bucket and may link but lie in different components.

    One node of each pair is outside its bucket's largest component.
    """
    labelled = members.join(labels, "node")
    sizes = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("label", "n").alias("main"), F.count("*").alias("labels"))
    mixed = stored(labelled.join(largest.where("labels > 1"), "bucket").join(facts, "node"), "mixed-buckets")
    outside = side(mixed.where("label != main"), "a")
    pairs = outside.join(side(mixed, "b"), "bucket").where("a_label != b_label").where(may_link())
    bits = different_bits("sketch", SKETCH_BITS)
    return pairs.groupBy("a_node", "b_node", "b_label").agg(F.min(bits).alias("bits"))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a_node", "b_node")).alias("doc_id")).distinct()

    def with_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": sets})

    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    sets = stored(texts.mapInPandas(with_sets, "node bigint, shingles binary"), "shingle-sets")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a"], batch["b"]):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both > 0 and 100 * both >= MIN_PERCENT * (len(a) + len(b) - both))
            yield batch.loc[keep, ["a_node", "b_node"]]

    sides = pairs.select("a_node", "b_node")
    for name in "ab":
        own = sets.select(F.col("node").alias(f"{name}_node"), F.col("shingles").alias(name))
        sides = sides.join(own, f"{name}_node")
    return sides.mapInPandas(linked, "a_node bigint, b_node bigint")


def merged_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) with each linked group under its smallest label.

    Every step takes the smallest label of the neighbours and then that label's own
    label, so long chains shorten by half each time.
    """
    own = [labels.select(F.col("node").alias(f"{s}_node"), F.col("label").alias(s)) for s in "ab"]
    edges = links.join(own[0], "a_node").join(own[1], "b_node").where("a != b")
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = stored(edges.select(both.alias("e")).select("e.a", "e.b").distinct(), "label-links")
    groups = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("group"))
    while True:
        groups = stored(groups, "label-groups")
        of = groups.select(F.col("a").alias("b"), F.col("group").alias("near"))
        nearest = edges.join(of, "b").groupBy("a").agg(F.min("near").alias("near"))
        lower = groups.join(nearest, "a").select("a", F.least("group", "near").alias("b"), "group")
        jump = lower.join(of, "b", "left").select("a", F.least("b", "near").alias("next"), "group")
        jump = stored(jump, "label-groups")
        if jump.where("next != group").isEmpty():
            break
        groups = jump.select("a", F.col("next").alias("group"))
    found = groups.select(F.col("a").alias("label"), "group")
    return labels.join(found, "label", "left").select("node", F.coalesce("group", "label").alias("label"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (its smallest ``doc_id``) and ``kept``."""
    signed = stored(signatures(docs), "signatures")
    nodes = signed.where("set_digest is not null").groupBy("set_digest").agg(F.min("doc_id").alias("node"))
    distinct = signed.withColumnRenamed("doc_id", "node").join(nodes, ["set_digest", "node"])
    placed = distinct.select(F.explode("buckets").alias("bucket"), "node")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(placed.join(shared, "bucket"), "shared-buckets")
    facts = distinct.select("node", F.col("n_shingles").alias("size"), "sketch", "parity")

    labels = stored(members.select("node", F.col("node").alias("label")).distinct(), "labels")
    pairs = stored(leader_pairs(members, facts), "pairs")
    labels = stored(merged_labels(labels, confirmed(pairs, docs)), "labels")
    pairs = open_pairs(members, facts, labels)
    best = stored(pairs.groupBy("a_node", "b_label").agg(F.min_by("b_node", "bits").alias("b_node")), "pairs")
    labels = stored(merged_labels(labels, confirmed(best, docs)), "labels")
    pairs = stored(open_pairs(members, facts, labels), "pairs")
    labels = merged_labels(labels, confirmed(pairs, docs))

    grouped = nodes.join(labels, "node", "left").select("set_digest", F.coalesce("label", "node").alias("group"))
    component = F.coalesce("group", "doc_id")
    return signed.join(grouped, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
