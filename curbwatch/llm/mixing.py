"""Mixing sources to target weights, in Spark expressions alone.

The mix has a given size and divides it over the sources by weight. No source is repeated
more than a given number of times; what exceeds that goes to the others by weight.

The mix is dealt in blocks of equally many words. Sainte-Laguë's method gives the blocks to
the sources by highest quotients (a source's target over 1, 3, 5, ...), and a source's
blocks to its shards likewise, so all numbers are integers and add up. Few quotients are
looked at: a source's number of blocks is known but for a small span around its share.

A shard's documents stand in an order drawn by the seed. Its blocks are taken from that row of
words, from the start and as often around as they reach, so documents are taken whole
but for the last one. The same seed and documents give the same mix on any cluster.

Defined results: a document without words, or text, has size 0 and gives none; a source
without weight gives none; a missing source is a source; repeated rows are taken like any
others; an empty table gives an empty mix. Texts are counted whole, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.session import new_work_dir

# Size of the mix as a share of all documents, and how often a source may be repeated.
SHARE, REPEATS = 1.5, 2
# Small blocks let small sources come near their target; their number costs nothing.
BLOCK_WORDS = 8
# Documents of a shard, about: they are put in order in one task.
SHARD_DOCS = 5_000
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(value: Column) -> Column:
    return value.cast("bigint")


def targets(sources: DataFrame, share: float = SHARE, repeats: float = REPEATS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each.

    Targets are a common level times the weight, up to the limit of the source. Each
    guess that only the sources soonest full are at their limit gives a level, and
    the right guess gives the highest. Takes one task, with a row per source.
    """
    limit = F.col("source_size") * float(repeats)
    weighed = sources.where("weight > 0").withColumn("limit", limit)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    full = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    total = sources.agg((F.coalesce(F.sum("source_size"), F.lit(0)) * float(share)).alias("total"))
    levels = weighed.crossJoin(F.broadcast(total)).withColumn("level", (F.col("total") - full) / others)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("limit", "level", "total")


def apportioned(parties: DataFrame, within: list[str], names: list[str], votes: str, seats: str) -> DataFrame:
    """``names`` and ``won``: the ``seats`` of each group ``within``, given out by highest quotients of ``votes``.

    With n parties and m seats, no party's number is further from its share than half a
    seat and n/2m of the share. Only seats in that span are compared: about four a party.
    """
    group = Window.partitionBy(*within)
    share = F.col(seats) * F.col(votes) / F.sum(votes).over(group)
    span = F.count("*").over(group) / (2 * F.col(seats))
    contested = (
        parties.where((F.col(seats) > 0) & (F.col(votes) > 0))
        .withColumns({"share": share, "span": span})
        .withColumn("sure", F.greatest(F.lit(0), whole(F.floor(F.col("share") * (1 - F.col("span")) - 0.5))))
        .withColumn("left", F.col(seats) - F.sum("sure").over(group))
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, whole(F.ceil(F.col("share") * (1 + F.col("span")) + 0.5)))))
    )
    best = group.orderBy((F.col(votes) / (2 * F.col("seat") - 1)).desc(), *names)
    ranked = contested.withColumn("rank", F.row_number().over(best))
    taken = F.count(F.when(F.col("rank") <= F.col("left"), 1))
    return ranked.groupBy(*names).agg((F.first("sure") + taken).alias("won"))


def mix(
    docs: DataFrame, weights: DataFrame, size: Column | None = None,
    share: float = SHARE, repeats: int = REPEATS, block: int = BLOCK_WORDS, seed: int = SEED,
) -> DataFrame:
    """How much of every document the mix takes.

    ``weights`` has a ``weight`` per ``source``. ``size`` measures a document, in words by
    default. Columns: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, and
    ``taken``, repeats counted: the document as often as it fits, then its start.
    """
    measure = F.regexp_count("text", F.lit(WORD)) if size is None else size
    # A struct makes a missing source equal to itself in joins.
    columns = docs.select(
        "doc_id", F.struct("source").alias("source"), whole(F.coalesce(measure, F.lit(0))).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    sized = stored(columns, "sizes")

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    weighted = sizes.join(weights.select(F.struct("source").alias("source"), F.col("weight").cast("double").alias("weight")), "source", "left")
    found = targets(weighted, share, repeats).select("source", "target")
    blocks = whole(F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block))
    by_source = apportioned(found.withColumn("blocks", blocks), [F.lit(0)], ["source"], "target", "blocks")
    shards = whole(F.ceil(F.col("n_docs") / SHARD_DOCS))
    # Stored, so that its size is known: a short list of sources is sent to all tasks, a long one is joined.
    sources = stored(sizes.withColumn("shards", shards).join(found, "source", "left").join(by_source, "source", "left"), "sources")

    placed = sized.join(sources.select("source", "source_size", "target", "shards"), "source")
    placed = placed.withColumn("shard", F.pmod("draw", "shards")).drop("shards")
    shard_sizes = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    dealt = shard_sizes.join(sources.select("source", "won"), "source")
    by_shard = apportioned(dealt, ["source"], ["source", "shard"], "shard_size", "won")

    drawn = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(drawn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = shard_sizes.join(by_shard, ["source", "shard"]).select(
        "source", "shard", "shard_size", F.least(F.col("won") * block, F.col("shard_size") * repeats).alias("words")
    )
    rounds = whole(F.floor(F.col("words") / F.col("shard_size")))
    part = F.greatest(F.lit(0), F.least("size", F.col("words") % F.col("shard_size") - F.col("before")))
    taken = F.coalesce(rounds * F.col("size") + part, F.lit(0))
    return placed.withColumn("before", before).join(wanted, ["source", "shard"], "left").select(
        "doc_id", "source.source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), whole(taken).alias("taken")
    )
