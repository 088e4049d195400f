"""Batch analytics over the drone topic: decoding, delivery checks and per-drone views.

The topic table holds every delivered record; a record delivered twice appears
twice with identical columns. Most views count each ``(topic, topic_part,
msg_offset)`` once and use only usable messages: valid (seven fields or more),
with a real stamp and a drone id of 1 to 100.

Per-drone orderings (sessions, idle gaps) never sort a whole drone in one
task: rows are ordered within (drone, day) chunks, and the link between a
chunk's first row and the previous chunk's last row comes from a per-day
summary of a few rows per drone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.functions.columns import once_per_row
from curbwatch.functions.messages import decoded_fields, event_hour, known_drone, location_label, type_field
from curbwatch.operators.approx import approx_distinct
from curbwatch.operators.ranking import top_k, top_k_per_group
from curbwatch.schema import ALERT_TYPES, ARCHIVE_COLUMNS, MESSAGE_TYPES
from curbwatch.session import new_work_dir, read_history, read_messages

RECORD_KEY = ["topic", "topic_part", "msg_offset"]


def _count() -> Column:
    return F.count(F.lit(1))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` for zone-free timestamps, whatever the session's zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    seconds = (e - s).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def decode_messages(records: DataFrame) -> DataFrame:
    """Archive columns of each record, keeping ``key`` and ``received_at`` when present."""
    extra = [c for c in ("key", "received_at") if c in records.columns]
    split = once_per_row(records, "_parts", F.split("value", ",", -1))
    fields = decoded_fields("value", F.col("_parts"))
    decoded = once_per_row(
        split, "_fields", F.struct(*[fields[name].alias(name) for name in fields])
    )
    return decoded.select(
        "topic",
        "topic_part",
        "msg_offset",
        *[F.col(f"_fields.{name}").alias(name) for name in fields],
        F.col("value").alias("raw_value"),
        *extra,
    )


def archive_rows(records: DataFrame) -> DataFrame:
    """Decoded archive rows, one per delivered record, in archive column order."""
    return decode_messages(records).select(*ARCHIVE_COLUMNS)


def unique_records(records: DataFrame) -> DataFrame:
    """Each ``(topic, topic_part, msg_offset)`` once.

    A record delivered again is an exact copy of every column, so a plain
    ``distinct`` keeps one row per record: a hash aggregate that drops copies
    map-side, before the shuffle.
    """
    return records.distinct()


USABLE_COLUMNS = (
    "drone_id", "message_type", "violation_code", "violation_description", "minute_stamp",
    "image_id", "location", "event_time", "received_at",
)


def usable_messages(records: DataFrame, columns: Sequence[str] = USABLE_COLUMNS) -> DataFrame:
    """Valid records with a real stamp and a drone id of 1 to 100 (as INT), each record once.

    Records are decoded, filtered and narrowed to the record key plus
    ``columns`` before copies are dropped, so the de-duplicating shuffle
    carries only what the query uses. Copies decode identically, so dropping
    them after the filter is the same as before it.
    """
    decoded = decode_messages(records)
    usable = decoded.where(
        F.col("is_valid") & F.col("event_time").isNotNull() & known_drone("drone_id")
    ).withColumn("drone_id", F.col("drone_id").try_cast("decimal(38,0)").cast("int"))
    keep = [*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY]]
    return usable.select(*keep).distinct()


def _alerts(usable: DataFrame) -> DataFrame:
    return usable.where(F.col("message_type").isin(*ALERT_TYPES))


def message_archive_dedup(records: DataFrame) -> DataFrame:
    """Archive rows with redelivered copies removed: one row per topic record."""
    return archive_rows(unique_records(records))


def topic_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, deliveries, gaps and arrivals."""
    return (
        records.groupBy("topic", "topic_part")
        .agg(
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
            F.count_distinct("msg_offset").alias("records"),
            _count().alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn(
            "gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
        )
        .select(
            "topic", "topic_part", "min_offset", "max_offset", "records", "deliveries", "gaps",
            "first_received", "last_received",
        )
    )


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    """Topic records delivered more than once, with their number of copies."""
    return (
        records.groupBy(*RECORD_KEY)
        .agg(
            _count().alias("copies"),
            F.any_value("received_at").alias("received_at"),
            F.any_value("value").alias("value"),
        )
        .where(F.col("copies") > 1)
    )


def quarantine_reason(decoded: DataFrame) -> Column:
    """The first failed check of a decoded record, NULL when it passes them all."""
    image = F.col("image_id")
    return (
        F.when(F.col("raw_value").isNull(), F.lit("null_value"))
        .when(~F.col("is_valid"), F.lit("too_few_fields"))
        .when(~F.col("message_type").isin(*MESSAGE_TYPES), F.lit("unknown_type"))
        .when(F.col("event_time").isNull(), F.lit("bad_stamp"))
        .when(~image.rlike(r"^[0-9]+\z"), F.lit("bad_image_id"))
        .when(~known_drone("drone_id"), F.lit("bad_drone_id"))
    )


def malformed_message_quarantine(records: DataFrame) -> DataFrame:
    """Unique records that cannot serve as typed events, with the first failing reason."""
    decoded = decode_messages(unique_records(records))
    return (
        decoded.select(
            "topic", "topic_part", "msg_offset", "raw_value", quarantine_reason(decoded).alias("reason")
        ).where(F.col("reason").isNotNull())
    )


def split_malformed_messages(records: DataFrame, quarantine_target: str) -> DataFrame:
    """Append failing records to the quarantine table and return the passing ones.

    The returned records are the passing topic records unchanged (each record
    once), ready for the next step.
    """
    checked = decode_messages(unique_records(records))
    checked = checked.withColumn("reason", quarantine_reason(checked))
    (
        checked.where(F.col("reason").isNotNull())
        .select("topic", "topic_part", "msg_offset", "raw_value", "reason")
        .write.mode("append")
        .parquet(quarantine_target)
    )
    kept = [c for c in records.columns if c != "value"]
    return checked.where(F.col("reason").isNull()).select(
        *kept, F.col("raw_value").alias("value")
    ).select(*records.columns)


def alert_type_variants(records: DataFrame) -> DataFrame:
    """Type fields the exact alert test misses but that fold to an alert type.

    Folding removes surrounding spaces, tabs, carriage returns and line feeds and
    ignores case.
    """
    type_value = type_field("value")
    folded = F.lower(F.regexp_replace(type_value, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    canonical = F.lit(None).cast("string")
    for name in ALERT_TYPES:
        canonical = F.when(folded == name.lower(), F.lit(name)).otherwise(canonical)
    return (
        records.where(F.col("value").isNotNull())
        .select(*RECORD_KEY, type_value.alias("type_value"), canonical.alias("folded_type"))
        .where(F.col("folded_type").isNotNull())
        .distinct()
        .select("type_value", "folded_type")
        .where(F.col("folded_type").isNotNull() & ~F.col("type_value").isin(*ALERT_TYPES))
        .groupBy("type_value", "folded_type")
        .agg(_count().alias("records"))
    )


def drone_daily_activity(records: DataFrame) -> DataFrame:
    """Per drone and day: message counts by kind and first and last activity."""
    kind = F.col("message_type")
    return (
        usable_messages(records, ["drone_id", "message_type", "event_time"])
        .groupBy("drone_id", F.to_date("event_time").alias("day"))
        .agg(
            _count().alias("messages"),
            F.count(F.when(kind == "violation", 1)).alias("violations"),
            F.count(F.when(kind == "normal", 1)).alias("normals"),
            F.count(F.when(kind.isin(*ALERT_TYPES), 1)).alias("alerts"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def late_message_report(records: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Per drone: records, late records and the greatest lateness in whole seconds."""
    lateness = F.floor(micros_between("event_time", "received_at") / 1_000_000).cast("bigint")
    late = lateness > threshold_seconds
    return (
        usable_messages(records, ["drone_id", "event_time", "received_at"])
        .groupBy("drone_id")
        .agg(
            _count().alias("records"),
            F.count(F.when(late, 1)).alias("late_records"),
            F.max(F.when(late, lateness)).alias("max_lateness_seconds"),
        )
    )


def violation_hotspots(records: DataFrame, k: int = 20) -> DataFrame:
    """The k locations with the most violation reports, ranked 1..k."""
    counts = (
        decode_messages(records)
        .where(F.col("is_valid") & (F.col("message_type") == "violation") & (F.col("location") != ""))
        .select(*RECORD_KEY, "location")
        .distinct()
        .groupBy("location")
        .agg(_count().alias("violations"))
    )
    ranked = top_k(counts, [F.col("violations").desc(), F.col("location").asc()], k)
    return ranked.select("rank", "location", "violations")


def drone_violation_codes(records: DataFrame) -> DataFrame:
    """Violation messages per reported code and description, with reporting drones."""
    return (
        usable_messages(records, ["drone_id", "message_type", "violation_code", "violation_description"])
        .where(F.col("message_type") == "violation")
        .groupBy("violation_code", "violation_description")
        .agg(_count().alias("messages"), F.count_distinct("drone_id").alias("drones"))
    )


def latest_alerts_per_drone(records: DataFrame, k: int = 3) -> DataFrame:
    """Each drone's k most recent alerts, newest first."""
    order = [
        F.col("event_time").desc(),
        F.col("received_at").desc(),
        F.col("topic_part").desc(),
        F.col("msg_offset").desc(),
        F.col("topic").desc(),
    ]
    ranked = top_k_per_group(
        _alerts(usable_messages(records, ["drone_id", "message_type", "event_time", "received_at", "location", "image_id"])),
        ["drone_id"],
        order,
        k,
        spread_col=RECORD_KEY,
    )
    return ranked.select("drone_id", "rank", "message_type", "event_time", "location", "image_id")


def with_previous_time(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``prev_time``: the key's latest earlier-or-equal row time in time order.

    Rows are ordered within (key, day) chunks; a chunk's first row takes the
    last time of the key's previous non-empty day from a per-day summary. Ties
    get each other's time, so equal times are never a gap.
    """
    keys = list(keys)
    t = F.col(time_col)
    chunked = rows.withColumn("_day", F.to_date(t))
    local = Window.partitionBy(*keys, "_day").orderBy(t)
    chunked = chunked.withColumn("_lag", F.lag(t).over(local))
    days = (
        chunked.groupBy(*keys, "_day")
        .agg(F.max(t).alias("_day_last"))
        .withColumn(
            "_prev_day_last",
            F.lag("_day_last").over(Window.partitionBy(*keys).orderBy("_day")),
        )
        .select(*keys, "_day", "_prev_day_last")
    )
    return (
        chunked.join(days, [*keys, "_day"])
        .withColumn("prev_time", F.coalesce("_lag", "_prev_day_last"))
        .drop("_lag", "_prev_day_last")
    )


def drone_idle_gaps(records: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Silences longer than the threshold between a drone's consecutive event times."""
    times = usable_messages(records, ["drone_id", "event_time"]).select("drone_id", "event_time").distinct()
    linked = with_previous_time(times, ["drone_id"], "event_time")
    gap = micros_between("prev_time", "event_time")
    return linked.where(gap > threshold_minutes * 60 * 1_000_000).select(
        "drone_id",
        F.col("prev_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (gap / 60_000_000).cast("bigint").alias("gap_minutes"),
    )


def drone_alert_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each drone's alerts grouped into sessions split by quiet gaps over ``gap_minutes``.

    An alert opens a session when the drone's previous alert is more than the
    gap earlier; every alert belongs to the latest opening at or before it.
    Alerts are sorted within (drone, day) chunks only. One sorted pass gives
    each alert its previous alert that day and the latest opening so far that
    day; a per-day summary (first and last alert, latest opening) decides
    whether a day's first alert opens a session and carries the latest
    opening of earlier days forward. Sessions are then an ordinary aggregate.
    """
    gap = gap_minutes * 60 * 1_000_000
    t = F.col("event_time")
    alerts = (
        _alerts(usable_messages(records, ["drone_id", "message_type", "event_time"]))
        .select("drone_id", "event_time")
        .withColumn("_day", F.to_date("event_time"))
    )
    in_day = Window.partitionBy("drone_id", "_day").orderBy("event_time")
    alerts = alerts.withColumn("_lag", F.lag(t).over(in_day))
    alerts = alerts.withColumn(
        "_local_open", F.when(F.col("_lag").isNotNull() & (micros_between("_lag", t) > gap), t)
    ).withColumn(
        "_latest_local_open",
        F.max("_local_open").over(in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    by_day = Window.partitionBy("drone_id").orderBy("_day")
    days = (
        alerts.groupBy("drone_id", "_day")
        .agg(
            F.min(t).alias("_first"),
            F.max(t).alias("_last"),
            F.max("_local_open").alias("_day_local_open"),
        )
        .withColumn("_prev_last", F.lag("_last").over(by_day))
        .withColumn(
            "_first_opens",
            F.col("_prev_last").isNull() | (micros_between("_prev_last", "_first") > gap),
        )
        .withColumn(
            "_day_open",
            F.greatest("_day_local_open", F.when(F.col("_first_opens"), F.col("_first"))),
        )
        .withColumn(
            "_carried",
            F.max("_day_open").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("drone_id", "_day", "_first", "_first_opens", "_carried")
    )
    start = F.coalesce(
        "_latest_local_open", F.when(F.col("_first_opens"), F.col("_first")), "_carried"
    )
    return (
        alerts.join(days, ["drone_id", "_day"])
        .groupBy("drone_id", start.alias("session_start"))
        .agg(F.max(t).alias("session_end"), _count().alias("alerts"))
    )


def drone_session_summary(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per drone and day: its alert sessions, their minutes on that day and the share of the day.

    A session over midnight counts on each day with the minutes that fall there. A day
    holds few sessions, since they lie more than the gap apart.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    span = F.least("session_end", next_midnight) - F.greatest("session_start", midnight)
    days = F.sequence(F.to_date("session_start"), F.to_date("session_end"))
    return (
        drone_alert_sessions(records, gap_minutes)
        .withColumn("day", F.explode(days))
        .withColumn("minutes", span.cast("interval minute").cast("bigint"))
        .groupBy("drone_id", "day")
        .agg(
            _count().alias("sessions"),
            F.array_sort(F.collect_list(F.struct("session_start", "minutes")))["minutes"].alias("session_minutes"),
            F.sum("minutes").alias("incident_minutes"),
        )
        .withColumn("incident_share", F.col("incident_minutes") / 1440)
    )


def alert_rate_by_drone_10min(records: DataFrame) -> DataFrame:
    """Alerts per drone in ten-minute event-time windows, split by alert type."""
    kind = F.col("message_type")
    return (
        _alerts(usable_messages(records, ["drone_id", "message_type", "event_time"]))
        .groupBy("drone_id", F.window("event_time", "10 minutes").start.alias("window_start"))
        .agg(
            F.count(F.when(kind == "imageNotClear", 1)).alias("image_alerts"),
            F.count(F.when(kind == "lowBattery", 1)).alias("battery_alerts"),
        )
        .withColumn("alerts", F.col("image_alerts") + F.col("battery_alerts"))
    )


def messages_per_drone_hour(records: DataFrame) -> DataFrame:
    """Messages per drone, event hour and exact message type."""
    return (
        usable_messages(records, ["drone_id", "message_type", "event_time"])
        .groupBy(
            "drone_id",
            event_hour("event_time").alias("window_start"),
            "message_type",
        )
        .agg(_count().alias("messages"))
    )


def drone_status(records: DataFrame) -> DataFrame:
    """One row per drone with its latest message; ties by later arrival, then offset."""
    latest = F.max_by(
        F.struct("message_type", "location", "image_id"),
        F.struct("event_time", "received_at", "topic_part", "msg_offset"),
    )
    columns = ["drone_id", "message_type", "location", "image_id", "event_time", "received_at"]
    return (
        usable_messages(records, columns)
        .groupBy("drone_id")
        .agg(
            _count().alias("messages"),
            F.max("event_time").alias("last_event_time"),
            latest.alias("_last"),
            F.max("received_at").alias("last_received"),
        )
        .select(
            "drone_id",
            "messages",
            "last_event_time",
            F.col("_last.message_type").alias("last_type"),
            F.col("_last.location").alias("last_location"),
            F.col("_last.image_id").alias("last_image_id"),
            "last_received",
        )
    )


def alert_delivery_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per alert type: count, approximate median and 95th percentile, and exact maximum delay.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    shuffle carries small summaries instead of all delays; with ``accuracy``
    10000 the rank error is at most 0.01% of the count.
    """
    decoded = (
        decode_messages(records)
        .where(
            F.col("is_valid") & F.col("event_time").isNotNull() & F.col("message_type").isin(*ALERT_TYPES)
        )
        .select(*RECORD_KEY, "message_type", "event_time", "received_at")
        .distinct()
    )
    delay = micros_between("event_time", "received_at") / 1e6
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    return (
        decoded.groupBy("message_type")
        .agg(_count().alias("alerts"), q.alias("_q"), F.max(delay).alias("max_delay"))
        .select(
            "message_type",
            "alerts",
            F.col("_q")[0].alias("p50_delay"),
            F.col("_q")[1].alias("p95_delay"),
            "max_delay",
        )
    )


def approx_distinct_locations_per_drone(records: DataFrame) -> DataFrame:
    """Per drone, the estimated number of distinct non-empty locations."""
    return (
        usable_messages(records, ["drone_id", "location"])
        .where(F.col("location") != "")
        .groupBy("drone_id")
        .agg(approx_distinct("location").alias("distinct_locations"))
    )


def violations_at_ticketed_locations(records: DataFrame, tickets: DataFrame) -> DataFrame:
    """Drone violation locations with their report count and past tickets at that label.

    Both sides are aggregated to one row per location before the join, so the
    join moves distinct locations, not messages or tickets.
    """
    reports = (
        usable_messages(records, ["message_type", "location", "event_time"])
        .where((F.col("message_type") == "violation") & (F.col("location") != ""))
        .groupBy("location")
        .agg(_count().alias("violations"), F.min("event_time").alias("first_seen"))
    )
    history = (
        tickets.where(F.col("house_number").isNotNull() & F.col("street_name").isNotNull())
        .groupBy(location_label("house_number", "street_name").alias("location"))
        .agg(_count().alias("past_tickets"))
    )
    return reports.join(history, "location", "left").select(
        "location",
        "violations",
        F.coalesce("past_tickets", F.lit(0)).cast("bigint").alias("past_tickets"),
        "first_seen",
    )


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_messages(spark, tables_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Run :func:`{fn.__name__}` over the drone topic table in ``tables_dir``."
    return run


message_archive_dedup_job = _job(message_archive_dedup)
topic_offset_ranges_job = _job(topic_offset_ranges)
duplicate_delivery_report_job = _job(duplicate_delivery_report)
alert_type_variants_job = _job(alert_type_variants)
drone_daily_activity_job = _job(drone_daily_activity)
late_message_report_job = _job(late_message_report)
violation_hotspots_job = _job(violation_hotspots)
drone_violation_codes_job = _job(drone_violation_codes)
latest_alerts_per_drone_job = _job(latest_alerts_per_drone)
drone_idle_gaps_job = _job(drone_idle_gaps)
drone_alert_sessions_job = _job(drone_alert_sessions)
drone_session_summary_job = _job(drone_session_summary)
alert_rate_by_drone_10min_job = _job(alert_rate_by_drone_10min)
messages_per_drone_hour_job = _job(messages_per_drone_hour)
drone_status_job = _job(drone_status)
alert_delivery_delay_quantiles_job = _job(alert_delivery_delay_quantiles)
approx_distinct_locations_per_drone_job = _job(approx_distinct_locations_per_drone)


def malformed_message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing records to a quarantine table and the others to a clean topic; return the former."""
    work = new_work_dir(spark, "message-quarantine")
    passed = split_malformed_messages(read_messages(spark, tables_dir), f"{work}/quarantine")
    passed.write.parquet(f"{work}/passed")
    return spark.read.parquet(f"{work}/quarantine")


def violations_at_ticketed_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violations_at_ticketed_locations(
        read_messages(spark, tables_dir), read_history(spark, tables_dir)
    )


_U = sq.UNIQUE_DECODED_MESSAGES
_M = sq.USABLE_MESSAGES
_ALERT = "message_type IN ('imageNotClear', 'lowBattery')"

MESSAGE_ARCHIVE_DEDUP_SQL = f"""
SELECT topic, topic_part, msg_offset, message_type, violation_code, violation_description,
       minute_stamp, image_id, location, drone_id, event_time, is_valid, raw_value
FROM {_U}
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, topic_part, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS records, count(*) AS deliveries,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS gaps,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM drone_messages GROUP BY topic, topic_part
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT topic, topic_part, msg_offset, count(*) AS copies, any_value(received_at) AS received_at,
       any_value(value) AS value
FROM drone_messages GROUP BY topic, topic_part, msg_offset HAVING count(*) > 1
"""

MALFORMED_MESSAGE_QUARANTINE_SQL = f"""
SELECT topic, topic_part, msg_offset, raw_value, reason FROM (
  SELECT *, CASE
    WHEN raw_value IS NULL THEN 'null_value'
    WHEN NOT is_valid THEN 'too_few_fields'
    WHEN message_type NOT IN ('violation', 'normal', 'imageNotClear', 'lowBattery') THEN 'unknown_type'
    WHEN event_time IS NULL THEN 'bad_stamp'
    WHEN NOT regexp_full_match(image_id, '[0-9]+') THEN 'bad_image_id'
    WHEN NOT (regexp_full_match(drone_id, '[0-9]+')
              AND TRY_CAST(drone_id AS DECIMAL(38, 0)) BETWEEN 1 AND 100) THEN 'bad_drone_id'
  END AS reason FROM {_U})
WHERE reason IS NOT NULL
"""

ALERT_TYPE_VARIANTS_SQL = """
SELECT type_value, folded_type, count(*) AS records FROM (
  SELECT split_part(value, ',', 1) AS type_value,
         CASE lower(regexp_replace(split_part(value, ',', 1), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'))
           WHEN 'imagenotclear' THEN 'imageNotClear' WHEN 'lowbattery' THEN 'lowBattery' END
           AS folded_type
  FROM (SELECT * FROM drone_messages
        QUALIFY row_number() OVER (PARTITION BY topic, topic_part, msg_offset) = 1)
  WHERE value IS NOT NULL)
WHERE folded_type IS NOT NULL AND type_value NOT IN ('imageNotClear', 'lowBattery')
GROUP BY ALL
"""

DRONE_DAILY_ACTIVITY_SQL = f"""
SELECT drone_no AS drone_id, CAST(event_time AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE message_type = 'violation') AS violations,
       count(*) FILTER (WHERE message_type = 'normal') AS normals,
       count(*) FILTER (WHERE {_ALERT}) AS alerts,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM {_M} GROUP BY ALL
"""

LATE_MESSAGE_REPORT_SQL = f"""
SELECT drone_no AS drone_id, count(*) AS records,
       count(*) FILTER (WHERE lateness > 300) AS late_records,
       max(lateness) FILTER (WHERE lateness > 300) AS max_lateness_seconds
FROM (SELECT *, CAST(floor(date_diff('microsecond', event_time, received_at) / 1000000) AS BIGINT)
                  AS lateness FROM {_M})
GROUP BY ALL
"""

VIOLATION_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, location) AS INTEGER) AS rank,
       location, count(*) AS violations
FROM {_U} WHERE is_valid AND message_type = 'violation' AND location <> ''
GROUP BY location ORDER BY rank LIMIT 20
"""

DRONE_VIOLATION_CODES_SQL = f"""
SELECT violation_code, violation_description, count(*) AS messages,
       count(DISTINCT drone_no) AS drones
FROM {_M} WHERE message_type = 'violation' GROUP BY ALL
"""

LATEST_ALERTS_PER_DRONE_SQL = f"""
SELECT drone_id, rank, message_type, event_time, location, image_id FROM (
  SELECT drone_no AS drone_id,
         CAST(row_number() OVER (PARTITION BY drone_no ORDER BY event_time DESC, received_at DESC,
                                 topic_part DESC, msg_offset DESC, topic DESC) AS INTEGER) AS rank,
         message_type, event_time, location, image_id
  FROM {_M} WHERE {_ALERT})
WHERE rank <= 3
"""

DRONE_IDLE_GAPS_SQL = f"""
SELECT drone_id, prev AS gap_start, event_time AS gap_end,
       date_diff('minute', prev, event_time) AS gap_minutes
FROM (SELECT drone_id, event_time,
             lag(event_time) OVER (PARTITION BY drone_id ORDER BY event_time) AS prev
      FROM (SELECT DISTINCT drone_no AS drone_id, event_time FROM {_M}))
WHERE event_time - prev > INTERVAL 60 MINUTE
"""

DRONE_ALERT_SESSIONS_SQL = f"""
WITH a AS (SELECT drone_no AS drone_id, event_time FROM {_M} WHERE {_ALERT}),
b AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS opens
      FROM a WINDOW w AS (PARTITION BY drone_id ORDER BY event_time)),
c AS (SELECT *, sum(opens) OVER (PARTITION BY drone_id ORDER BY event_time
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT drone_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS alerts
FROM c GROUP BY drone_id, sid
"""

DRONE_SESSION_SUMMARY_SQL = f"""
WITH s AS ({DRONE_ALERT_SESSIONS_SQL}),
d AS (SELECT *, unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS midnight
      FROM s),
m AS (SELECT *, date_diff('minute', greatest(session_start, midnight),
                          least(session_end, midnight + INTERVAL 1 DAY)) AS minutes FROM d)
SELECT drone_id, CAST(midnight AS DATE) AS day, count(*) AS sessions,
       list(minutes ORDER BY session_start) AS session_minutes,
       CAST(sum(minutes) AS BIGINT) AS incident_minutes, sum(minutes) / 1440 AS incident_share
FROM m GROUP BY ALL
"""

ALERT_RATE_BY_DRONE_10MIN_SQL = f"""
SELECT drone_no AS drone_id, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       count(*) FILTER (WHERE message_type = 'imageNotClear') AS image_alerts,
       count(*) FILTER (WHERE message_type = 'lowBattery') AS battery_alerts,
       count(*) AS alerts
FROM {_M} WHERE {_ALERT} GROUP BY ALL
"""

MESSAGES_PER_DRONE_HOUR_SQL = f"""
SELECT drone_no AS drone_id, date_trunc('hour', event_time) AS window_start, message_type,
       count(*) AS messages
FROM {_M} GROUP BY ALL
"""

DRONE_STATUS_SQL = f"""
SELECT drone_no AS drone_id, count(*) AS messages, max(event_time) AS last_event_time,
       arg_max(message_type, (event_time, received_at, topic_part, msg_offset)) AS last_type,
       arg_max(location, (event_time, received_at, topic_part, msg_offset)) AS last_location,
       arg_max(image_id, (event_time, received_at, topic_part, msg_offset)) AS last_image_id,
       max(received_at) AS last_received
FROM {_M} GROUP BY ALL
"""

VIOLATIONS_AT_TICKETED_LOCATIONS_SQL = f"""
WITH v AS (SELECT location, count(*) AS violations, min(event_time) AS first_seen FROM {_M}
           WHERE message_type = 'violation' AND location <> '' GROUP BY location),
t AS (SELECT {sq.label('house_number', 'street_name')} AS location, count(*) AS past_tickets
      FROM parking_tickets WHERE house_number IS NOT NULL AND street_name IS NOT NULL
      GROUP BY ALL)
SELECT v.location, v.violations, coalesce(t.past_tickets, 0) AS past_tickets, v.first_seen
FROM v LEFT JOIN t USING (location)
"""
