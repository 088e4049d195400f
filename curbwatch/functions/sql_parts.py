"""The parsing rules of :mod:`curbwatch.functions` written as portable SQL text.

Each query keeps a reference SQL statement beside its code, stating what the
query returns in plain SQL over the input tables (DuckDB dialect). These
fragments spell out the shared parsing rules once, so that every statement
applies them the same way.
"""

from __future__ import annotations


def mdy_date(c: str) -> str:
    """Strict ``MM/DD/YYYY`` text to DATE, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"AND substr({c}, 7, 4) <> '0000' "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"
    )


def ymd8_date(c: str) -> str:
    """Strict ``yyyyMMdd`` text to DATE, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') AND substr({c}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)"
    )


def clock_minute(c: str) -> str:
    """Minutes after midnight of an ``hhmm`` + ``A``/``P`` time, NULL otherwise."""
    h = f"TRY_CAST(substr({c}, 1, 2) AS INTEGER)"
    m = f"TRY_CAST(substr({c}, 3, 2) AS INTEGER)"
    half = f"substr({c}, 5, 1)"
    hour = (
        f"(CASE WHEN {h} IN (0, 12) THEN (CASE WHEN {half} = 'A' THEN 0 ELSE 12 END) "
        f"ELSE {h} + (CASE WHEN {half} = 'P' THEN 12 ELSE 0 END) END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}[AP]') AND {h} <= 12 AND {m} <= 59 "
        f"THEN CAST({hour} * 60 + {m} AS INTEGER) END)"
    )


def ticket_time(issue_date: str, violation_time: str) -> str:
    """The issue day at the minute of the violation time, NULL if either is unreadable."""
    return f"({mdy_date(issue_date)} + to_minutes({clock_minute(violation_time)}))"


def stamp_time(c: str) -> str:
    """Strict ``yyyy-MM-dd_HH:mm`` stamp to a zone-free TIMESTAMP, NULL otherwise."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}:[0-9]{{2}}') "
        f"AND substr({c}, 1, 4) <> '0000' THEN try_strptime({c}, '%Y-%m-%d_%H:%M') END)"
    )


def label(house: str, street: str) -> str:
    """House number then street name with ',', '[' and ']' removed; NULL parts empty."""
    return f"translate(coalesce({house}, '') || coalesce({street}, ''), ',[]', '')"


# Drone messages decoded by the archive rules: one row per delivered record.
DECODED_MESSAGES = f"""
(SELECT topic, topic_part, msg_offset, key, received_at, value AS raw_value,
        value IS NOT NULL AND n >= 7 AS is_valid,
        parts[1] AS message_type,
        CASE WHEN n >= 7 THEN parts[2] END AS violation_code,
        CASE WHEN n >= 7 THEN array_to_string(parts[3:n - 4], ',') END AS violation_description,
        CASE WHEN n >= 7 THEN parts[n - 3] END AS minute_stamp,
        CASE WHEN n >= 7 THEN parts[n - 2] END AS image_id,
        CASE WHEN n >= 7 THEN parts[n - 1] END AS location,
        CASE WHEN n >= 7 THEN parts[n] END AS drone_id,
        CASE WHEN n >= 7 THEN {stamp_time('parts[n - 3]')} END AS event_time
 FROM (SELECT *, string_split(value, ',') AS parts, len(string_split(value, ',')) AS n
       FROM drone_messages))
"""

# The same, each (topic, topic_part, msg_offset) once.
UNIQUE_DECODED_MESSAGES = f"""
(SELECT * FROM {DECODED_MESSAGES}
 QUALIFY row_number() OVER (PARTITION BY topic, topic_part, msg_offset ORDER BY received_at) = 1)
"""

# Valid, unique records with a real stamp and a drone id of 1 to 100.
USABLE_MESSAGES = f"""
(SELECT *, CAST(drone_id AS INTEGER) AS drone_no FROM {UNIQUE_DECODED_MESSAGES}
 WHERE is_valid AND event_time IS NOT NULL
   AND regexp_full_match(drone_id, '[0-9]+')
   AND TRY_CAST(drone_id AS DECIMAL(38, 0)) BETWEEN 1 AND 100)
"""
