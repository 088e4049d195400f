"""Jobs that join tickets and drone messages or run a whole half of the system."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import messages, simulation


def alerts(spark, *stamps: str):
    """Made-up battery alerts of one drone."""
    rows = [
        ("1", f"lowBattery, , ,{stamp},1,1 Main St,1", "drones", 0, i, None) for i, stamp in enumerate(stamps)
    ]
    schema = "key string, value string, topic string, topic_part int, msg_offset bigint, received_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_session_over_midnight_counts_on_both_days(spark):
    records = alerts(spark, "2020-03-01_23:50", "2020-03-02_00:05", "2020-03-02_09:00")
    rows = messages.drone_session_summary(records).orderBy("day").collect()
    assert [(r.sessions, r.session_minutes, r.incident_minutes) for r in rows] == [(1, [10], 10), (2, [5, 0], 5)]


def test_clock_change_of_the_session_zone_does_not_split_sessions(spark):
    records = alerts(spark, "2020-03-08_01:50", "2020-03-08_02:10", "2020-03-08_03:05")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = messages.drone_session_summary(records).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.session_minutes for r in rows] == [[20, 0]]


def test_simulated_traffic_has_the_stated_mix(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    runs = 200
    rows = simulation.drone_traffic_simulation_job(spark, tables, runs).persist()
    assert rows.select("run", "image_id").distinct().count() == rows.count() == runs * 501
    image = F.col("image_id")
    kinds = {r.message_type: r["count"] for r in rows.groupBy("message_type").count().collect()}
    assert kinds["violation"] == runs * 167
    assert rows.where((image % 3 != 0) & (image % 7 == 0)).count() == kinds["imageNotClear"]
    free = kinds["lowBattery"] + kinds["normal"]
    assert abs(kinds["lowBattery"] - 0.19 * free) < 5 * (free * 0.19 * 0.81) ** 0.5
    per_drone = [r["count"] for r in rows.groupBy("drone_id").count().collect()]
    expected = runs * 501 / 100
    assert len(per_drone) == 100 and all(abs(n - expected) < 5 * (expected * 0.99) ** 0.5 for n in per_drone)
    codes = spark.read.parquet(f"{tables}/parking_tickets.parquet").where("violation_code IS NOT NULL")
    used = {r[0] for r in rows.select("violation_code").distinct().collect()}
    assert used == {r[0] for r in codes.select("violation_code").distinct().collect()} | {" "}
    decoded = messages.decode_messages(
        rows.selectExpr("value", "'drones' AS topic", "0 AS topic_part", "run * 1000 + image_id AS msg_offset")
    )
    assert decoded.where("is_valid AND event_time IS NOT NULL").count() == rows.count()


def test_simulation_without_tickets_leaves_places_and_codes_empty(spark, data_dir, scratch):
    tickets = spark.read.parquet(f"{data_dir}/sf0.001/parking_tickets.parquet").limit(0)
    tickets.write.parquet(f"{scratch}/parking_tickets.parquet")
    row = simulation.drone_traffic_simulation_job(spark, scratch, 1).where("image_id = 3").first()
    assert (row.message_type, row.violation_code, row.location) == ("violation", "", "")
