"""Compaction leaves what readers see as it is, whenever it runs and wherever it stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from curbwatch.streaming import compaction


def visible(spark, root: str) -> dict:
    return {n: sorted(map(str, t.read(spark, f"{root}/{n}").collect())) for n, t in compaction.STREAM_TABLES.items()}


def test_replaced_loads_of_other_processes_stay_but_are_hidden(spark, scratch, monkeypatch):
    layout = compaction.Layout("n bigint", order=("n",))
    for number in range(4):
        compaction.write_load(spark.range(5).select(F.col("id").alias("n")), f"{scratch}/t", f"load-a-{number:08d}")
    monkeypatch.setattr(compaction, "written_here", set())
    compaction.compact(spark, f"{scratch}/t", layout)
    assert compaction.read_loads(spark, f"{scratch}/t", "n bigint").count() == 20
    left = compaction.replaced_loads(spark, f"{scratch}/t")
    assert [folder[-8:] for folder in left] == ["00000000", "00000001", "00000002"]
