"""Drone topic queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from curbwatch.operators import messages as m
from tests.oracle import assert_same


def test_parameters_change_results_as_stated(spark, data_dir):
    tables = f"{data_dir}/odd"
    records = spark.read.parquet(f"{tables}/drone_messages.parquet")
    checks = [
        (m.drone_alert_sessions(records, gap_minutes=10), m.DRONE_ALERT_SESSIONS_SQL.replace("INTERVAL 30 MINUTE", "INTERVAL 10 MINUTE")),
        (m.drone_idle_gaps(records, threshold_minutes=120), m.DRONE_IDLE_GAPS_SQL.replace("INTERVAL 60 MINUTE", "INTERVAL 120 MINUTE")),
        (m.late_message_report(records, threshold_seconds=60), m.LATE_MESSAGE_REPORT_SQL.replace("> 300", "> 60")),
        (m.violation_hotspots(records, k=5), m.VIOLATION_HOTSPOTS_SQL.replace("LIMIT 20", "LIMIT 5")),
        (m.latest_alerts_per_drone(records, k=1), m.LATEST_ALERTS_PER_DRONE_SQL.replace("rank <= 3", "rank <= 1")),
    ]
    for df, sql in checks:
        assert_same(df, sql, tables)
