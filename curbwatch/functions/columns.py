"""Small helpers shared by the column-function modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_integer(text: Column | str, kind: str = "int") -> Column:
    """Text read as an integer of ``kind`` when it is a decimal integer in range.

    Only an optional sign and digits are accepted; blanks, fractions or
    out-of-range values give NULL (a plain cast would trim blanks).
    """
    c = as_column(text)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(kind))


def digits_in_range(text: Column | str, low: int, high: int) -> Column:
    """True when text is only the digits 0-9 and its value lies in [low, high]."""
    c = as_column(text)
    value = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("decimal(38,0)"))
    return F.coalesce(value.between(low, high), F.lit(False))


def once_per_row(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    The optimizer may copy a projected expression into every filter above it
    and into every column that reads it; for a line split or a parsed record
    that would repeat the same string work many times per row. A one-element
    ``explode`` is a generator, which filters are never pushed below and
    projections never inline, so the value is computed once where it is made.
    """
    return df.withColumn(name, F.explode(F.array(value)))
