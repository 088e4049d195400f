"""Patrol planning and vehicle records agree with their reference SQL."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from curbwatch.operators import patrols
from tests.oracle import assert_same

QUERIES = {
    "vehicle_prior_tickets": (patrols.vehicle_prior_tickets_job, patrols.VEHICLE_PRIOR_TICKETS_SQL),
    "patrol_timetable": (patrols.patrol_timetable_job, patrols.PATROL_TIMETABLE_SQL),
    "violation_map": (patrols.violation_map_job, patrols.VIOLATION_MAP_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name, tables):
    job, sql = QUERIES[name]
    assert assert_same(job(spark, f"{data_dir}/{tables}"), sql, f"{data_dir}/{tables}") > 0


def test_map_cells_are_exact(spark):
    good = ["40.29", "-74.005", "-74.00", "0", "-0.001", "90", "-90.000", "007.999999999999999999999999999999999999999999"]
    bad = ["90.0001", "-91", "", " 1", "1e1", "+5", ".5", "5.", "9" * 50, None]
    frame = spark.createDataFrame([(text,) for text in good + bad], "t string")
    cells = [row[0] for row in frame.select(patrols.hundredths(frame.t, 90)).collect()]
    assert cells == [math.floor(Fraction(text) * 100) if abs(Fraction(text)) <= 90 else None for text in good] + [None] * len(bad)
