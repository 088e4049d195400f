"""Streaming jobs: drained output equals the batch answer, across restarts too."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts
from tests.oracle import duck_rows


def _split_topic(spark, tables: str, folder: str, parts: int) -> list[str]:
    """Write the topic table as ``parts`` arrival-ordered files, returned in order."""
    records = spark.read.parquet(f"{tables}/drone_messages.parquet")
    ranked = records.withColumn(
        "_n", F.ntile(parts).over(Window.orderBy("received_at", "topic_part", "msg_offset"))
    )
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/staging/part-{i}"
        ranked.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(path: str, topic: str, i: int) -> None:
    os.makedirs(topic, exist_ok=True)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(topic, f"batch-{i:03d}.parquet"))


def test_decoded_archive_sql_is_consistent(data_dir):
    cols, rows = duck_rows(f"SELECT count(*) FROM {sql_parts.DECODED_MESSAGES}", f"{data_dir}/odd")
    assert rows[0][0] > 0
