"""Properties: decoding undoes encoding; report counts add up to the rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbwatch.functions.messages import encode_message
from curbwatch.operators import messages, reports

TYPES = ["violation", "normal", "imageNotClear", "lowBattery"]
# Field text without commas (only descriptions may hold them) or line breaks.
plain = st.text(st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=12)
described = st.text(st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=20)

observation = st.tuples(
    st.sampled_from(TYPES),
    st.one_of(st.none(), plain),
    st.one_of(st.none(), described),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.integers(min_value=1, max_value=10**9),
    st.one_of(st.none(), plain),
    st.one_of(st.none(), plain),
    st.integers(min_value=1, max_value=100),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(observation, min_size=1, max_size=60))
def test_decode_undoes_encode(spark, batch):
    # Made-up observations generated for the property.
    schema = (
        "message_type string, violation_code string, violation_description string, event_time timestamp_ntz, "
        "image_id bigint, house_number string, street_name string, drone_id int"
    )
    obs = spark.createDataFrame(batch, schema).withColumn("obs_id", F.monotonically_increasing_id())
    wire = obs.select(
        "obs_id",
        encode_message("message_type", "violation_code", "violation_description", "event_time",
                       "image_id", "house_number", "street_name", "drone_id").alias("value"),
    )
    records = wire.select(
        F.lit("k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("topic_part"),
        F.col("obs_id").alias("msg_offset"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    decoded = {r.msg_offset: r for r in messages.archive_rows(records).collect()}
    for o in obs.collect():
        d = decoded[o.obs_id]
        alert = o.message_type in ("imageNotClear", "lowBattery")
        assert d.is_valid and d.message_type == o.message_type
        assert d.violation_code == (" " if alert else (o.violation_code or ""))
        assert d.violation_description == (" " if alert else (o.violation_description or ""))
        assert d.event_time == o.event_time.replace(second=0, microsecond=0)
        assert d.image_id == str(o.image_id) and d.drone_id == str(o.drone_id)
        label = ((o.house_number or "") + (o.street_name or "")).translate({ord(c): None for c in ",[]"})
        assert d.location == label


def test_state_report_counts_add_up(spark, data_dir):
    tickets = spark.read.parquet(f"{data_dir}/odd/parking_tickets.parquet")
    states = reports.violation_reports(tickets, reports=["state"])
    assert states.agg(F.sum("ticket_count")).first()[0] == tickets.count()


def _csv_line(values) -> str:
    import csv
    import io

    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(
        ["" if v is None else v for v in values]
    )
    return out.getvalue()


def _as_int(text, bits):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


# Control characters are left out: Spark's CSV parser drops NUL inside fields.
field_text = st.text(st.characters(blacklist_categories=("Cs", "Cc")), min_size=1, max_size=10)
int_text = st.one_of(st.integers(min_value=-(2**40), max_value=2**40).map(str), st.sampled_from(["x", "1.5", " 7", "+3"]))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.data())
def test_csv_parse_matches_python_csv(spark, data):
    from curbwatch.schema import TICKET_FIELDS
    from curbwatch.sources import ticket_files

    rows = []
    for _ in range(data.draw(st.integers(min_value=1, max_value=25))):
        row = []
        for _, _, kind in TICKET_FIELDS:
            row.append(data.draw(st.one_of(st.none(), int_text if kind != "string" else field_text)))
        rows.append(row)
    # Made-up lines: a header, then one generated ticket per line.
    lines = [("fy2016/gen.csv", 1, "header")] + [
        ("fy2016/gen.csv", i + 2, _csv_line(r)) for i, r in enumerate(rows)
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = ticket_files.parse_ticket_lines(df).collect()
    assert len(parsed) == len(rows)
    expected = []
    for r in rows:
        typed = []
        for value, (_, _, kind) in zip(r, TICKET_FIELDS):
            if kind == "string":
                typed.append(value)
            else:
                typed.append(_as_int(value, 64 if kind == "bigint" else 32))
        expected.append(tuple(typed) + (2016,))
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted((tuple(p) for p in parsed), key=key) == sorted(expected, key=key)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("ab,_:-0123456789 ")) , max_size=40),
                          st.text(max_size=30)), min_size=1, max_size=80))
def test_any_wire_text_decodes_without_error(spark, values):
    # Made-up wire values, most of them malformed.
    records = spark.createDataFrame(
        [("k", v, "t", 0, i, None) for i, v in enumerate(values)],
        "key string, value string, topic string, topic_part int, msg_offset bigint, received_at timestamp_ntz",
    )
    rows = {r.msg_offset: r for r in messages.archive_rows(records).collect()}
    for i, v in enumerate(values):
        r = rows[i]
        assert r.is_valid == (v is not None and v.count(",") >= 6)
        assert r.message_type == (None if v is None else v.split(",")[0])
        if r.is_valid:
            parts = v.split(",")
            assert (r.minute_stamp, r.image_id, r.location, r.drone_id) == tuple(parts[-4:])
            assert r.violation_description == ",".join(parts[2:-4])
        else:
            assert r.drone_id is None and r.event_time is None
