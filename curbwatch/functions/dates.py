"""Strict readers for the date and time texts of a ticket.

Ticket dates and times are stored as raw text and are often broken. Each reader
returns NULL unless the text has exactly the documented shape and names a real
calendar date or clock time; all of them are built-in expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.columns import as_column

MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
YMD8_PATTERN = r"^[0-9]{8}\z"
CLOCK_PATTERN = r"^([0-9]{2})([0-9]{2})([AP])\z"


def parse_mdy(text: Column | str) -> Column:
    """``MM/DD/YYYY`` text as a DATE, NULL unless it is exactly that and a real date."""
    c = as_column(text)
    return F.when(
        c.rlike(MDY_PATTERN) & (F.substring(c, 7, 4) != F.lit("0000")),
        F.try_to_date(c, "MM/dd/yyyy"),
    )


def parse_ymd8(text: Column | str) -> Column:
    """``yyyyMMdd`` text as a DATE; fillers such as ``88888888`` or ``0`` give NULL."""
    c = as_column(text)
    return F.when(
        c.rlike(YMD8_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000")),
        F.try_to_date(c, "yyyyMMdd"),
    )


def clock_minute_of_day(text: Column | str) -> Column:
    """Minutes after midnight of an ``hhmm`` + ``A``/``P`` time, else NULL.

    Hours run 00 to 12. Hour 12 or 00 is midnight with ``A`` and noon with
    ``P``; any other ``P`` hour adds twelve.
    """
    c = as_column(text)
    hour = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(c, CLOCK_PATTERN, 2).try_cast("int")
    half = F.regexp_extract(c, CLOCK_PATTERN, 3)
    hour_24 = (
        F.when((hour == 12) | (hour == 0), F.when(half == "A", F.lit(0)).otherwise(F.lit(12)))
        .otherwise(hour + F.when(half == "P", F.lit(12)).otherwise(F.lit(0)))
    )
    valid = c.rlike(CLOCK_PATTERN) & hour.between(0, 12) & minute.between(0, 59)
    return F.when(valid, hour_24 * 60 + minute).cast("int")


def ticket_time(issue_date: Column | str, violation_time: Column | str) -> Column:
    """The issue day at the minute of the violation time, zone-free; NULL if either is unreadable."""
    day = parse_mdy(issue_date).cast("timestamp_ntz")
    return day + F.make_dt_interval(mins=clock_minute_of_day(violation_time))


def fiscal_year_window(fiscal_year: Column | str) -> tuple[Column, Column]:
    """First and last day of a fiscal year: July 1 of the year before to June 30."""
    y = as_column(fiscal_year)
    return F.make_date(y - 1, F.lit(7), F.lit(1)), F.make_date(y, F.lit(6), F.lit(30))
