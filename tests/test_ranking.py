"""The bucketed per-group top-k against a brute-force ranking."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from curbwatch.operators.ranking import top_k, top_k_per_group


def _brute(rows, k):
    by = {}
    for g, item, n in rows:
        by.setdefault(g, []).append((item, n))
    out = set()
    for g, items in by.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        for rank, (item, n) in enumerate(items[:k], start=1):
            out.add((g, rank, item, n))
    return out


def test_hot_group_ties_and_short_groups(spark):
    rng = random.Random(4)
    # Made-up counts: group "hot" holds most rows, many with tied counts.
    rows = [("hot", f"p{i:04d}", rng.randint(1, 20)) for i in range(3000)]
    rows += [("small", f"q{i}", rng.randint(1, 5)) for i in range(2)]
    rows += [(None, "n1", 7), (None, "n2", 7)]
    df = spark.createDataFrame(rows, "g string, item string, n int")
    for k in (1, 3, 10):
        got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], k, "item", spread=8)
        assert {(r.g, r.rank, r.item, r.n) for r in got.collect()} == _brute(rows, k)


def test_global_top_k(spark):
    df = spark.createDataFrame([(f"x{i}", i % 7) for i in range(50)], "item string, n int")
    got = [(r.rank, r.item) for r in top_k(df, [F.col("n").desc(), F.col("item").asc()], 4).orderBy("rank").collect()]
    expected = sorted(((f"x{i}", i % 7) for i in range(50)), key=lambda x: (-x[1], x[0]))[:4]
    assert got == [(i + 1, item) for i, (item, _) in enumerate(expected)]
