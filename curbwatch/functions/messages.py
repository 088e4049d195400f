"""Encoding and decoding of drone messages as column expressions.

A drone message travels as one unquoted line of seven comma-joined fields:
``type,code,description,stamp,image,location,drone``. Descriptions may hold
commas, which the wire format does not escape, so decoding takes the first two
fields from the left, the last four from the right, and rejoins whatever lies
between as the description. Alerts carry one space as code and description.

Every function here is a built-in Spark expression, so the same code decodes a
batch table and a streaming topic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbwatch.functions.columns import as_column, digits_in_range
from curbwatch.schema import ALERT_TYPES

STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}\z"
MIN_FIELDS = 7


def type_field(value: Column | str) -> Column:
    """The text before the first comma, or the whole value if it has none."""
    return F.substring_index(as_column(value), ",", 1)


def event_hour(event_time: Column | str) -> Column:
    """The start of a zone-free stamp's hour, cut as text so no session zone shifts it."""
    return F.concat(F.substring(as_column(event_time).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def is_alert(value: Column | str, alert_types: tuple[str, ...] = ALERT_TYPES) -> Column:
    """Exact, case-sensitive alert test on the type field; NULL values are not alerts."""
    return F.coalesce(type_field(value).isin(*alert_types), F.lit(False))


def stamp_to_time(stamp: Column | str) -> Column:
    """A ``yyyy-MM-dd_HH:mm`` stamp as a zone-free timestamp, NULL for any other text.

    A cast between text and TIMESTAMP_NTZ involves no time zone, so no session
    setting can shift the minute.
    """
    s = as_column(stamp)
    return F.when(
        s.rlike(STAMP_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000")),
        F.regexp_replace(s, "_", " ").try_cast("timestamp_ntz"),
    )


def time_to_stamp(event_time: Column | str) -> Column:
    """A timestamp cut to the minute and written as ``yyyy-MM-dd_HH:mm``, zone-free."""
    t = as_column(event_time).cast("timestamp_ntz")
    return F.regexp_replace(F.substring(t.cast("string"), 1, 16), " ", "_")


def location_label(house_number: Column | str, street_name: Column | str) -> Column:
    """House number directly followed by street name, with ',', '[' and ']' deleted.

    NULL parts count as empty. Distinct locations can share a label
    (``1`` + ``12 Ave`` and ``11`` + ``2 Ave``).
    """
    joined = F.concat(
        F.coalesce(as_column(house_number), F.lit("")),
        F.coalesce(as_column(street_name), F.lit("")),
    )
    return F.translate(joined, ",[]", "")


def encode_message(
    message_type: Column | str,
    violation_code: Column | str,
    violation_description: Column | str,
    event_time: Column | str,
    image_id: Column | str,
    house_number: Column | str,
    street_name: Column | str,
    drone_id: Column | str,
    alert_types: tuple[str, ...] = ALERT_TYPES,
) -> Column:
    """The wire text of a typed observation.

    Alerts get one space as code and description; other NULL fields become
    empty, so every message keeps seven fields.
    """
    kind = as_column(message_type)
    alert = kind.isin(*alert_types)

    def text(c: Column | str) -> Column:
        return F.coalesce(as_column(c).cast("string"), F.lit(""))

    return F.concat_ws(
        ",",
        text(kind),
        F.when(alert, F.lit(" ")).otherwise(text(violation_code)),
        F.when(alert, F.lit(" ")).otherwise(text(violation_description)),
        text(time_to_stamp(event_time)),
        text(image_id),
        location_label(house_number, street_name),
        text(drone_id),
    )


def decoded_fields(value: Column | str, parts: Column | None = None) -> dict[str, Column]:
    """Decoded message fields of a wire value, as named columns.

    ``is_valid`` is true when the value is not NULL and has at least seven
    fields. ``message_type`` is the first field whenever the value is not NULL;
    the other six fields are NULL on invalid values. ``event_time`` is the stamp
    read as a zone-free time, NULL when it is not a real ``yyyy-MM-dd_HH:mm``.
    ``parts`` may give the value already split at every comma.
    """
    v = as_column(value)
    if parts is None:
        parts = F.split(v, ",", -1)
    n = F.size(parts)
    valid = F.coalesce(v.isNotNull() & (n >= MIN_FIELDS), F.lit(False))

    def tail(offset: int) -> Column:
        return F.when(valid, F.get(parts, n - offset))

    stamp = tail(4)
    return {
        "message_type": F.get(parts, 0),
        "violation_code": F.when(valid, F.get(parts, 1)),
        "violation_description": F.when(valid, F.array_join(F.slice(parts, 3, n - 6), ",")),
        "minute_stamp": stamp,
        "image_id": tail(3),
        "location": tail(2),
        "drone_id": tail(1),
        "event_time": stamp_to_time(stamp),
        "is_valid": valid,
    }


def known_drone(drone_id: Column | str, low: int = 1, high: int = 100) -> Column:
    """True when a decoded drone id is only digits with a value in [low, high]."""
    return digits_in_range(drone_id, low, high)
