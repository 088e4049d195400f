"""Compaction of the tables that streams fill, while readers see the same rows.

Every micro-batch leaves a few small files. A compaction writes the rows of many loads
as one merged load and then adds an entry to the table's list of versions, which makes
readers take the merged load instead of the others. The entry is one file that appears at
once, so a run that stops halfway changes nothing that readers see.

Loads that a stream may still repeat, its newest, are left alone: streams go on as if
nothing had happened. One compaction of a table runs at a time.

Replaced loads are deleted if this process wrote them, as a long-running stream's own
process has; those of earlier processes are hidden from readers and listed by
``replaced_loads`` for whoever cleans the storage.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.streaming import drone_state, drone_stream
from curbwatch.streaming.loads import (
    KEY_SCHEMA,
    MERGED,
    VERSION_SCHEMA,
    current_version,
    read_loads,
    versions_folder,
    write_load,
    written_here,
)

TARGET_BYTES = 128 << 20


@dataclass(frozen=True)
class Layout:
    """How a table is stored: its columns, folders, order, and what adds its rows up, if anything does."""

    schema: str
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None


ARCHIVE = Layout(drone_stream.ARCHIVE_SCHEMA, ("topic_part",), ("topic_part", "topic", "msg_offset"))
FEED = Layout(drone_stream.FEED_SCHEMA, (), ("topic_part", "msg_offset"))
KEYS = Layout(KEY_SCHEMA, ("topic_part",), ("topic_part", "topic", "msg_offset"))
STATUS = Layout(drone_state.STATUS_SCHEMA, (), ("drone_id",), drone_state.latest_status)
HOURS = Layout(drone_state.HOURLY_SCHEMA, (), ("drone_id", "window_start"), drone_state.added_hours)


def stored_files(spark: SparkSession, target: str) -> DataFrame:
    """``folder``, ``load`` and ``bytes`` of every data file of a table."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(target)
    )
    return listed.select(
        F.regexp_extract("path", r"^(.*)/", 1).alias("folder"),
        F.regexp_extract("path", "load_batch=([^/]+)/", 1).alias("load"),
        F.col("length").alias("bytes"),
    )


def replaced_loads(spark: SparkSession, target: str) -> list[str]:
    """Folders that are still stored though merged loads have taken their place."""
    _, _, replaced = current_version(spark, target)
    folders = stored_files(spark, target).where(F.col("load").isin(replaced)).select("folder").distinct()
    return sorted(row.folder for row in folders.collect())


def settled(loads: list[str]) -> set[str]:
    """The loads that no stream can repeat: a stream repeats its newest at most."""
    newest: dict[str, str] = {}
    for load in loads:
        stream = load.rpartition("-")[0]
        newest[stream] = max(load, newest.get(stream, ""))
    return {load for load in loads if load.startswith(MERGED) or load != newest[load.rpartition("-")[0]]}


def publish(spark: SparkSession, target: str, version: int, merged: list[str], replaced: list[str]) -> None:
    """Make a version current. Its entry is a single file, so it is there whole or not at all."""
    entry = spark.createDataFrame([(version, merged, replaced)], VERSION_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(versions_folder(target))


def delete_own(spark: SparkSession, target: str) -> None:
    """Delete replaced loads that this process has written."""
    for folder in replaced_loads(spark, target):
        load = folder.rpartition("load_batch=")[2]
        if (target, load) in written_here:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def compact(spark: SparkSession, target: str, layout: Layout, target_bytes: int = TARGET_BYTES) -> None:
    """Merge a table's small loads into files of about ``target_bytes``, if that makes them fewer."""
    version, merged, replaced = current_version(spark, target)
    # One row per load since the last compaction.
    stored = stored_files(spark, target).groupBy("load").agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.count_distinct("folder").alias("folders")
    )
    sizes = {row.load: row for row in stored.collect()}
    current = [load for load in sizes if load not in replaced and (not load.startswith(MERGED) or load in merged)]
    small = sorted(load for load in settled(current) if sizes[load].bytes < target_bytes / 2 * sizes[load].files)
    pieces = max(1, math.ceil(sum(sizes[load].bytes for load in small) / target_bytes))
    # A piece may end in one folder and go on in the next.
    most = pieces + max((sizes[load].folders for load in small), default=1) - 1
    if sum(sizes[load].files for load in small) > most:
        rows = read_loads(spark, target, layout.schema).where(F.col("load_batch").isin(small)).drop("load_batch")
        rows = layout.combine(rows) if layout.combine else rows
        ordered = rows.repartitionByRange(pieces, *layout.order).sortWithinPartitions(*layout.order)
        new = f"{MERGED}{version + 1:08d}"
        write_load(ordered, target, new, *layout.partitions)
        kept = [load for load in merged if load not in small]
        publish(spark, target, version + 1, [*kept, new], [*(load for load in replaced if load in sizes), *small])
    delete_own(spark, target)


@dataclass(frozen=True)
class StreamTable:
    """A table that readers see, the folders it is stored in, and the stream that fills it."""

    folders: dict[str, Layout]
    read: Callable[[SparkSession, str], DataFrame]
    start: Callable


STREAM_TABLES = {
    "archive": StreamTable({"": ARCHIVE}, drone_stream.read_deduplicated_archive, drone_stream.start_deduplicated_archive),
    "alert_feed": StreamTable(
        {"": FEED}, drone_stream.read_alert_feed,
        lambda records, *places: drone_stream.start_alert_feed(drone_stream.routed_alerts(records), *places),
    ),
    "drone_status": StreamTable(
        {"/increments": STATUS, "/keys": KEYS}, drone_state.read_drone_status, drone_state.start_drone_status
    ),
    "drone_hours": StreamTable(
        {"/increments": HOURS, "/keys": KEYS}, drone_state.read_hourly_counts, drone_state.start_hourly_counts
    ),
}


def compact_stream_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compact the four drone tables below ``root``: visible rows, and data files before and after."""

    def files(name: str) -> int:
        return sum(stored_files(spark, f"{root}/{name}{part}").count() for part in STREAM_TABLES[name].folders)

    def compacted(name: str) -> tuple[str, int, int, int]:
        table, before = STREAM_TABLES[name], files(name)
        for part, layout in table.folders.items():
            compact(spark, f"{root}/{name}{part}", layout)
        return name, table.read(spark, f"{root}/{name}").count(), before, files(name)

    # Side by side, as merging a small table keeps few cores busy.
    with ThreadPoolExecutor(len(STREAM_TABLES)) as pool:
        rows = list(pool.map(compacted, STREAM_TABLES))
    return spark.createDataFrame(rows, "table_name string, visible_rows bigint, files_before bigint, files_after bigint")
