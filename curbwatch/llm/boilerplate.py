"""Removal of boilerplate: lines that stand on many different sites.

A HyperLogLog sketch per line estimates the number of distinct sites it occurs on;
partial sketches are merged by the aggregation. Lines whose estimate is too close to
the threshold to decide are counted exactly. The earliest copy of a boilerplate line
stays, so no content leaves the corpus.

Lines are compared without surrounding spaces. Their length does not matter: menu entries
are short. Blank lines are layout and stay.

Defined results: a missing text stays missing, and so do repeated rows, which are
changed alike. Lines from a row without ``source`` add no site. Among rows that
share a ``doc_id``, or lack one (they come last), a hash of the text gives the order. An
input column named like one of ``ADDED`` is replaced, one of ``JOINED`` dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.session import new_work_dir

MIN_SITES = 10
# Relative standard deviation of the sketches. Lines whose estimate lies between half and
# twice the threshold, ten deviations away at least, are counted exactly.
DEVIATION = 0.05
# Tasks that the places of one line are dealt over: a third of all rows may repeat a line.
SPREAD = 16
ADDED = ("n_lines", "n_removed_lines")
JOINED = ("boilerplate_row", "boilerplate_lines")


def row_key() -> Column:
    """Identifies a row by its content, so that ids may be missing or shared."""
    return F.xxhash64("doc_id", "text")


def line_places(docs: DataFrame) -> DataFrame:
    """Every line that is not blank: its hash, site and place."""
    lines = docs.select("doc_id", "source", row_key().alias("row_key"), F.posexplode(F.split("text", "\n", -1)))
    line = F.trim("col")
    return lines.where(line.rlike(r"\S")).select(
        F.xxhash64(line).alias("line_hash"), F.pmod("row_key", F.lit(SPREAD)).alias("share"),
        "source", "doc_id", "row_key", F.col("pos").alias("line_no"),
    )


def copies_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The places of the ``wanted`` lines; a line's places are dealt over several tasks."""
    shares = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint")))
    return lines.join(wanted.withColumn("share", shares), ["line_hash", "share"])


def widespread(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line_hash`` and ``first`` place of the lines that occur on at least ``min_sites`` sites.

    A line with fewer occurrences than that needs no sketch.
    """
    often = lines.groupBy("line_hash").agg(F.count("source").alias("n")).where(F.col("n") >= min_sites)
    # The smallest id, then the first row and line with it; the minimum is a plain aggregate.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "line_no")
    sketched = copies_of(lines, often.select("line_hash")).groupBy("line_hash").agg(
        F.approx_count_distinct("source", DEVIATION).alias("sites"), F.min(place).alias("first")
    )
    near = sketched.where(F.col("sites").between(min_sites / 2, 2 * min_sites)).select("line_hash")
    pairs = copies_of(lines, near).select("line_hash", "source").distinct()
    exact = pairs.groupBy("line_hash").agg(F.count("source").alias("exact_sites"))
    sites = F.coalesce("exact_sites", "sites")
    return sketched.join(exact, "line_hash", "left").where(sites >= min_sites).select("line_hash", "first")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with later copies of boilerplate lines cut from ``text``, and both counts."""
    path = new_work_dir(docs.sparkSession, "line-places")
    line_places(docs).write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    later = copies_of(lines, widespread(lines, min_sites)).where(
        (F.col("row_key") != F.col("first.row_key")) | (F.col("line_no") != F.col("first.line_no"))
    )
    gone = later.groupBy(F.col("row_key").alias(JOINED[0])).agg(F.collect_set("line_no").alias(JOINED[1]))
    split = F.split("text", "\n", -1)
    kept = F.filter(split, lambda line, i: ~F.array_contains(JOINED[1], i))
    return (
        docs.drop(*ADDED, *JOINED)
        .join(gone, row_key() == F.col(JOINED[0]), "left")
        .withColumns(
            {
                "n_lines": F.coalesce(F.size(split), F.lit(0)).cast("bigint"),
                "n_removed_lines": F.coalesce(F.size(JOINED[1]), F.lit(0)).cast("bigint"),
                "text": F.when(F.col(JOINED[1]).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
            }
        )
        .drop(*JOINED)
    )
