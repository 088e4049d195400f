"""Strict parsers of dates, clock times, integers and stamps, on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbwatch.functions.columns import decimal_integer, digits_in_range
from curbwatch.functions.dates import clock_minute_of_day, parse_mdy, parse_ymd8
from curbwatch.functions.messages import stamp_to_time, time_to_stamp


def _apply(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_month_day_year_dates(spark):
    values = ["12/31/2015", "02/29/2016", "02/29/2015", "02/30/2015", "2/3/2015", "13/45/2015",
              "2015-03-04", "00/00/0000", "01/01/0000", "12/31/2015\n", " 12/31/2015", "", None]
    expected = [dt.date(2015, 12, 31), dt.date(2016, 2, 29)] + [None] * 11
    assert _apply(spark, values, parse_mdy) == expected


def test_year_month_day_dates(spark):
    values = ["20150110", "88888888", "0", "20150230", "2015011", "00000101", None]
    assert _apply(spark, values, parse_ymd8) == [dt.date(2015, 1, 10)] + [None] * 6


def test_clock_times(spark):
    values = ["1200A", "0000A", "1200P", "0000P", "1259A", "0130P", "0736A", "1159P",
              "1300P", "0960A", "9999A", "08 2P", "2315", "0130P\n", "0130p", None]
    expected = [0, 0, 720, 720, 59, 810, 456, 1439] + [None] * 8
    assert _apply(spark, values, clock_minute_of_day) == expected


def test_decimal_integers(spark):
    values = ["14", "-3", "+5", " 5", "5 ", "1.0", "x", "2147483647", "2147483648", "", None]
    expected = [14, -3, 5, None, None, None, None, 2147483647, None, None, None]
    assert _apply(spark, values, lambda c: decimal_integer(c, "int")) == expected
    assert _apply(spark, ["8000000000"], lambda c: decimal_integer(c, "bigint")) == [8000000000]


def test_digit_ranges(spark):
    values = ["1", "100", "017", "0", "101", "-5", "5 ", "", "99999999999999999999999", None]
    expected = [True, True, True, False, False, False, False, False, False, False]
    assert _apply(spark, values, lambda c: digits_in_range(c, 1, 100)) == expected


def test_stamps_round_trip(spark):
    values = ["2026-01-05_04:30", "2026-02-30_10:00", "2026-01-05_24:00", "yesterday", "2026",
              "2026-01-05 04:30", "2026-01-05_04:30\r", "", None]
    expected = [dt.datetime(2026, 1, 5, 4, 30)] + [None] * 8
    assert _apply(spark, values, stamp_to_time) == expected
    times = [dt.datetime(2026, 3, 8, 2, 30, 59), dt.datetime(2020, 1, 1, 0, 0)]
    assert _apply(spark, times, time_to_stamp, "timestamp_ntz") == ["2026-03-08_02:30", "2020-01-01_00:00"]
