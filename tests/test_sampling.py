"""Sampling queries: rates within bounds, repeatable, and uniform over distinct values."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from curbwatch.operators import domains


def test_domain_draw_ignores_value_frequency(spark):
    # Made-up tickets: code '1' on 97 rows, codes '2' to '4' on one row each.
    rows = [("1",)] * 97 + [("2",), ("3",), ("4",)]
    tickets = spark.createDataFrame(rows, "violation_code string")
    picks = Counter(
        domains.domain_sample(tickets, "code", k=1, seed=s).first().value_1 for s in range(80)
    )
    assert set(picks) == {"1", "2", "3", "4"}
    assert max(picks.values()) < 45


def test_domain_draw_sizes(spark):
    tickets = spark.createDataFrame([("1",), ("2",), (None,)], "violation_code string")
    assert domains.domain_sample(tickets, "code", k=5, seed=1).count() == 2
    assert domains.domain_sample(tickets.where(F.lit(False)), "code", k=1, seed=1).count() == 0
