"""Parsing of one ticket CSV line into the 51 typed ticket columns.

Fields are split at commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside becomes one. Spark's own CSV parser does this
(``from_csv`` with ``escape='"'``); every field is first read as text, so that a
bad number nulls only its own field and the rest of the row is kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.columns import as_column, decimal_integer
from curbwatch.schema import TICKET_FIELDS

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Spark's parser gives up on a line with more fields than 20,480.
MOST_COMMAS = 20_000
# All 51 fields as text, the schema every line is read with.
_TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for _, name, _ in TICKET_FIELDS)
# Quoted text; a doubled quote is the end of one match and the start of the next. Removing
# these leaves only separators.
_QUOTED_FIELD = r'"[^"]*"'


def commas(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def first_fields(line: Column, count: int) -> Column:
    """A line up to its ``count``-th comma outside double quotes."""

    def add(state: Column, part: Column) -> Column:
        outside, left = state["outside"], state["left"]
        cut = F.when(outside & (commas(part) >= left), F.call_function("substring_index", part, F.lit(","), left)).otherwise(part)
        quote = F.when(state["first"], F.lit("")).otherwise(F.lit('"'))
        return F.when(left <= 0, state).otherwise(
            F.struct(
                F.concat(state["text"], quote, cut).alias("text"), (left - F.when(outside, commas(part)).otherwise(0)).alias("left"),
                (~outside).alias("outside"), F.lit(False).alias("first"),
            )
        )

    start = F.struct(F.lit("").alias("text"), F.lit(count).alias("left"), F.lit(True).alias("outside"), F.lit(True).alias("first"))
    return F.aggregate(F.split(line, '"', -1), start, add, lambda state: state["text"])


def parsed_line(line: Column | str) -> Column:
    """The 51 fields of a CSV line as one struct of text values; further fields are ignored."""
    text = as_column(line)
    short = F.when(commas(text) > MOST_COMMAS, first_fields(text, len(TICKET_FIELDS))).otherwise(text)
    return F.from_csv(short, _TEXT_SCHEMA, CSV_OPTIONS)


def typed_fields(parsed: Column) -> list[Column]:
    """The 51 typed ticket columns from a struct of their text values."""
    columns = []
    for _, name, kind in TICKET_FIELDS:
        text = parsed.getField(name)
        value = text if kind == "string" else decimal_integer(text, kind)
        columns.append(value.alias(name))
    return columns


def field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line, counting commas outside quoted fields."""
    unquoted = F.regexp_replace(as_column(line), _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def bad_integer_field(parsed: Column) -> Column:
    """True when an integer column's field is non-empty but not a decimal integer in range.

    ``parsed`` is the struct of text fields made by :func:`parsed_line`.
    """
    checks = []
    for _, name, kind in TICKET_FIELDS:
        if kind == "string":
            continue
        text = parsed.getField(name)
        checks.append(text.isNotNull() & decimal_integer(text, kind).isNull())
    return F.coalesce(reduce(lambda a, b: a | b, checks), F.lit(False))
