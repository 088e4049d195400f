"""Decoding and encoding of wire messages on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbwatch.functions.messages import encode_message, location_label
from curbwatch.operators import messages

# Made-up wire values covering the decoding rules.
EDGE_VALUES = [
    "normal,21,Offence 2,2020-04-01_10:11,1,12W 4 St,42",
    "violation,38,Offence 3,2020-04-01_10:11,3,7W 5 St,5",
    "imageNotClear, , ,2020-04-01_10:12,7,9Main St N,17",
    "lowBattery, , ,2020-04-01_10:12,8,9Main St N,100",
    "violation,19,No Standing, Bus Stop,2020-04-01_10:13,9,1W 6 St,8",
    "normal,21,Offence 2,2020-04-01_10:14,10,,",
    "LowBattery, , ,2020-04-01_10:15,11,1W 6 St,3",
    "normal,21,Offence 2,yesterday,x,1W 6 St,3",
    "lowBattery",
    "garbage,1",
]


def _records(spark, values):
    return spark.createDataFrame(
        [("k", v, "drone-data", 0, i, dt.datetime(2020, 4, 1, 11)) for i, v in enumerate(values)],
        "key string, value string, topic string, topic_part int, msg_offset bigint, received_at timestamp_ntz",
    )


def test_decoding_rules(spark):
    rows = messages.archive_rows(_records(spark, EDGE_VALUES)).orderBy("msg_offset").collect()
    assert [r.is_valid for r in rows] == [True] * 8 + [False, False]
    comma = rows[4]
    assert comma.violation_description == "No Standing, Bus Stop" and comma.drone_id == "8"
    assert (rows[5].location, rows[5].drone_id) == ("", "")
    assert rows[7].event_time is None and rows[7].image_id == "x"
    assert rows[0].event_time == dt.datetime(2020, 4, 1, 10, 11)
    assert rows[8].message_type == "lowBattery" and rows[8].violation_code is None
    assert rows[9].message_type == "garbage" and rows[9].drone_id is None


def test_quarantine_reasons(spark):
    out = dict(
        (r.msg_offset, r.reason)
        for r in messages.malformed_message_quarantine(_records(spark, EDGE_VALUES + [None])).collect()
    )
    assert out == {
        5: "bad_drone_id", 6: "unknown_type", 7: "bad_stamp", 8: "too_few_fields", 9: "too_few_fields",
        10: "null_value",
    }


def test_encode_then_decode_round_trips(spark):
    # Made-up observations, one with a comma in its description and NULL parts.
    obs = spark.createDataFrame(
        [
            ("violation", "19", "No Standing, Bus Stop", dt.datetime(2026, 1, 5, 7, 8, 59), 3, "9", "Main St, [N]", 17),
            ("lowBattery", None, None, dt.datetime(2026, 1, 5, 7, 9), 4, None, "Oak Ave", 5),
            ("normal", None, "x", dt.datetime(2026, 2, 1, 0, 0), 1, "1", None, 100),
        ],
        "message_type string, violation_code string, violation_description string, event_time timestamp_ntz, "
        "image_id bigint, house_number string, street_name string, drone_id int",
    )
    wire = obs.select(
        encode_message("message_type", "violation_code", "violation_description", "event_time",
                       "image_id", "house_number", "street_name", "drone_id").alias("value")
    )
    values = [r.value for r in wire.collect()]
    assert values[0] == "violation,19,No Standing, Bus Stop,2026-01-05_07:08,3,9Main St N,17"
    assert values[1] == "lowBattery, , ,2026-01-05_07:09,4,Oak Ave,5"
    assert values[2] == "normal,,x,2026-02-01_00:00,1,1,100"
    decoded = messages.archive_rows(_records(spark, values)).orderBy("msg_offset").collect()
    assert [d.violation_description for d in decoded] == ["No Standing, Bus Stop", " ", "x"]
    assert [d.drone_id for d in decoded] == ["17", "5", "100"]


def test_location_labels_can_collide(spark):
    df = spark.createDataFrame([("1", "12 Ave"), ("11", "2 Ave"), ("9", "Main St, [N]")], "h string, s string")
    assert [r[0] for r in df.select(location_label("h", "s")).collect()] == ["112 Ave", "112 Ave", "9Main St N"]


def test_usable_messages_drop_copies_and_bad_drones(spark):
    values = EDGE_VALUES[:2] + ["normal,1,a,2020-04-01_10:11,1,L,0", "normal,1,a,2020-04-01_10:11,1,L,017"]
    recs = _records(spark, values)
    doubled = recs.unionByName(recs.where(F.col("msg_offset") == 0))
    usable = messages.usable_messages(doubled).orderBy("msg_offset").collect()
    assert [u.drone_id for u in usable] == [42, 5, 17]


def test_split_passes_clean_records_unchanged(spark, scratch):
    recs = _records(spark, EDGE_VALUES)
    passing = messages.split_malformed_messages(recs.unionByName(recs), f"{scratch}/q")
    assert passing.columns == recs.columns
    assert sorted(r.msg_offset for r in passing.collect()) == [0, 1, 2, 3, 4]
    assert spark.read.parquet(f"{scratch}/q").count() == 5
