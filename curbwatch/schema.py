"""Schemas of the parking-ticket history and the drone message feed.

The ticket record has 51 fields. Yearly CSV files and stored history documents
use the original, space-separated field names; every table this library writes
uses the snake_case names below. ``fiscal_year`` is not a field of the record:
it is the yearly file a record came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 51 ticket fields in file order: (original name, our column name, type).
# The original names are those used in the yearly CSV headers and in the stored
# history documents; "int" fields are 32-bit except the summons number, which
# holds ten-digit values and is 64-bit.
TICKET_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("Summons Number", "summons_number", "bigint"),
    ("Plate ID", "plate_id", "string"),
    ("Registration State", "registration_state", "string"),
    ("Plate Type", "plate_type", "string"),
    ("Issue Date", "issue_date", "string"),
    ("Violation Code", "violation_code", "string"),
    ("Vehicle Body Type", "vehicle_body_type", "string"),
    ("Vehicle Make", "vehicle_make", "string"),
    ("Issuing Agency", "issuing_agency", "string"),
    ("Street Code1", "street_code1", "int"),
    ("Street Code2", "street_code2", "int"),
    ("Street Code3", "street_code3", "int"),
    ("Vehicle Expiration Date", "vehicle_expiration_date", "string"),
    ("Violation Location", "violation_location", "int"),
    ("Violation Precinct", "violation_precinct", "int"),
    ("Issuer Precinct", "issuer_precinct", "int"),
    ("Issuer Code", "issuer_code", "string"),
    ("Issuer Command", "issuer_command", "string"),
    ("Issuer Squad", "issuer_squad", "string"),
    ("Violation Time", "violation_time", "string"),
    ("Time First Observed", "time_first_observed", "string"),
    ("Violation County", "violation_county", "string"),
    ("Violation In Front Of Or Opposite", "violation_in_front_of_or_opposite", "string"),
    ("House Number", "house_number", "string"),
    ("Street Name", "street_name", "string"),
    ("Intersecting Street", "intersecting_street", "string"),
    ("Date First Observed", "date_first_observed", "string"),
    ("Law Section", "law_section", "int"),
    ("Sub Division", "sub_division", "string"),
    ("Violation Legal Code", "violation_legal_code", "string"),
    ("Days Parking In Effect", "days_parking_in_effect", "string"),
    ("From Hours In Effect", "from_hours_in_effect", "string"),
    ("To Hours In Effect", "to_hours_in_effect", "string"),
    ("Vehicle Color", "vehicle_color", "string"),
    ("Unregistered Vehicle?", "unregistered_vehicle", "string"),
    ("Vehicle Year", "vehicle_year", "string"),
    ("Meter Number", "meter_number", "string"),
    ("Feet From Curb", "feet_from_curb", "string"),
    ("Violation Post Code", "violation_post_code", "string"),
    ("Violation Description", "violation_description", "string"),
    ("No Standing or Stopping Violation", "no_standing_or_stopping_violation", "string"),
    ("Hydrant Violation", "hydrant_violation", "string"),
    ("Double Parking Violation", "double_parking_violation", "string"),
    ("Latitude", "latitude", "string"),
    ("Longitude", "longitude", "string"),
    ("Community Board", "community_board", "string"),
    ("Community Council", "community_council", "string"),
    ("Census Tract", "census_tract", "string"),
    ("BIN", "bin", "string"),
    ("BBL", "bbl", "string"),
    ("NTA", "nta", "string"),
)

TICKET_COLUMNS: list[str] = [name for _, name, _ in TICKET_FIELDS]
INTEGER_COLUMNS: list[str] = [name for _, name, kind in TICKET_FIELDS if kind != "string"]
ORIGINAL_NAMES: dict[str, str] = {name: original for original, name, _ in TICKET_FIELDS}

# Inclusive value range of each integer kind, used when text is read as a number.
INTEGER_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}

TICKET_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for _, name, kind in TICKET_FIELDS]
)
HISTORY_SCHEMA = T.StructType(
    TICKET_SCHEMA.fields + [T.StructField("fiscal_year", T.IntegerType(), True)]
)
HISTORY_COLUMNS: list[str] = TICKET_COLUMNS + ["fiscal_year"]

# A record on a message topic, as a bus delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("topic_part", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

# The seven fields of a drone message, in wire order.
MESSAGE_FIELDS: tuple[str, ...] = (
    "message_type",
    "violation_code",
    "violation_description",
    "minute_stamp",
    "image_id",
    "location",
    "drone_id",
)

# Columns of the decoded message archive.
ARCHIVE_COLUMNS: list[str] = [
    "topic",
    "topic_part",
    "msg_offset",
    *MESSAGE_FIELDS,
    "event_time",
    "is_valid",
    "raw_value",
]

# Message types; the two alert types are the ones routed to the dashboard.
ALERT_TYPES: tuple[str, ...] = ("imageNotClear", "lowBattery")
MESSAGE_TYPES: tuple[str, ...] = ("violation", "normal", "imageNotClear", "lowBattery")
