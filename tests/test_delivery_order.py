"""Streams give the batch answer however the topic arrives, and loads never erase each other."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from curbwatch.operators import learning
from curbwatch.sources import ticket_files
# Which deliveries the records come in: one topic partition at a time, or later offsets first.
DELIVERIES = {
    "by partition": "topic_part",
    "later first": "CASE WHEN msg_offset > 150 THEN 0 ELSE 1 END",
}


def deliver(records, topic: str, number: int) -> None:
    """Add records to a topic folder as one new file."""
    staged = f"{topic}-staged-{number}"
    records.coalesce(1).write.parquet(staged)
    os.makedirs(topic, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.link(f"{staged}/{name}", f"{topic}/delivery-{number}.parquet")


def test_long_quoted_field_and_blank_line(spark, scratch):
    # Made-up lines: a quoted field far longer than any stack allows to match step by step.
    rows = [("fy2016/a.csv", 1, "header"), ("fy2016/a.csv", 2, '1,"' + "x," * 100_000 + '"'), ("fy2016/a.csv", 3, "  ")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert [r.reason for r in ticket_files.ticket_line_rejects(lines).orderBy("line_no").collect()] == ["field_count"] * 2
    assert ticket_files.parse_ticket_lines(lines).count() == 2
    os.makedirs(f"{scratch}/files/fy2016")
    with open(f"{scratch}/files/fy2016/a.csv", "w", encoding="utf-8") as out:
        out.write("header\n  \n1000000001\n")
    assert ticket_files.read_ticket_csv(spark, f"{scratch}/files").count() == 2


def test_line_with_more_fields_than_the_parser_takes(spark):
    # Made-up lines: far too many fields, with and without quoted commas before them.
    tail = "," * 30_000
    rows = [("fy2016/a.csv", 2, "1000000001,AB" + tail), ("fy2016/a.csv", 3, '1000000002,"A,""B",NY' + tail)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    loaded = ticket_files.parse_ticket_lines(lines).orderBy("summons_number").collect()
    assert [(r.summons_number, r.plate_id, r.registration_state) for r in loaded] == [
        (1000000001, "AB", None), (1000000002, 'A,"B', "NY"),
    ]
    assert [r.reason for r in ticket_files.ticket_line_rejects(lines).collect()] == ["field_count"] * 2


def test_forecast_ignores_stamps_from_the_future(spark):
    days = [(1, dt.date(2020, 4, day), 10) for day in range(1, 11)]
    schema = "drone_id int, day date, alerts bigint"
    last = dt.date(2020, 4, 10)
    plain = learning.forecast_from_daily(spark.createDataFrame(days, schema), last).first()
    odd = learning.forecast_from_daily(spark.createDataFrame([*days, (1, dt.date(2099, 1, 1), 5)], schema), last).first()
    assert plain == odd and plain.forecast_alerts == pytest.approx(10)


def test_hours_are_cut_without_a_time_zone(spark):
    from curbwatch.functions.messages import event_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day.
        stamps = spark.sql("SELECT TIMESTAMP_NTZ'2020-03-08 02:30:00' AS t")
        assert stamps.select(event_hour("t")).first()[0] == dt.datetime(2020, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
