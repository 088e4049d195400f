"""Where and when violations happen, to plan patrols; and each vehicle's record at the time of a ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.functions.messages import location_label
from curbwatch.operators.combined import VIOLATIONS_COMBINED_SQL, violations_combined
from curbwatch.operators.ranking import top_k_per_group
from curbwatch.operators.ticket_quality import HISTORY_CLEANED_SQL, history_cleaned
from curbwatch.session import read_history, read_messages

DRONES = 100
PRIOR_DAYS = 365
TICKET = ["plate_id", "registration_state", "summons_number", "issue_day"]


def vehicle_prior_tickets(tickets: DataFrame, days: int = PRIOR_DAYS) -> DataFrame:
    """For every ticket, the vehicle's tickets in the ``days`` before, and the day of its last one.

    Tickets are first counted per vehicle and day. A plate that stands for many vehicles
    is then a row a day in the window, however many tickets it has.
    """
    cleaned = history_cleaned(tickets).where(F.col("plate_id").isNotNull() & F.col("issue_day").isNotNull())
    # A struct makes missing states equal in the join.
    issued = cleaned.select(*TICKET).distinct().withColumn("vehicle", F.struct("plate_id", "registration_state"))
    vehicle = Window.partitionBy("vehicle").orderBy(F.unix_date("issue_day"))
    by_day = issued.groupBy("vehicle", "issue_day").agg(F.count("*").alias("n")).select(
        "vehicle", "issue_day",
        F.coalesce(F.sum("n").over(vehicle.rangeBetween(-days, -1)), F.lit(0)).alias("prior_tickets"),
        F.lag("issue_day").over(vehicle).alias("previous_issue_day"),
    )
    return issued.join(by_day, ["vehicle", "issue_day"]).select(*TICKET, "prior_tickets", "previous_issue_day")


def patrol_timetable(tickets: DataFrame, records: DataFrame, drones: int = DRONES) -> DataFrame:
    """For every hour of the week, one place for each drone: those with the most violations."""
    hour = [(F.weekday("occurred_at") + 1).alias("weekday"), F.hour("occurred_at").alias("hour")]
    places = (
        violations_combined(tickets, records)
        .where(F.col("occurred_at").isNotNull() & (F.col("location") != ""))
        .groupBy(*hour, "location")
        .agg(F.count("*").alias("violations"))
    )
    order = [F.col("violations").desc(), F.col("location")]
    best = top_k_per_group(places, ["weekday", "hour"], order, drones, "location", "drone_id")
    return best.select("weekday", "hour", "drone_id", "location", "violations")


def hundredths(text: Column, limit: int) -> Column:
    """A plain decimal number within ``limit`` of zero, times 100 and rounded down; NULL for other text.

    Works on the digits, so nothing is lost to rounding.
    """
    digits = r"^(-?)0*([0-9]*)(?:\.([0-9]+))?\z"
    part = lambda i: F.regexp_extract(text, digits, i)
    size = F.concat(part(2), F.rpad(F.substring(part(3), 1, 2), 2, "0")).try_cast("bigint")
    more = F.substring(part(3), 3, 2**31 - 1).rlike("[1-9]")
    within = (size < 100 * limit) | ((size == 100 * limit) & ~more)
    value = F.when(part(1) == "-", -size - more.cast("int")).otherwise(size).cast("int")
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & within, value)


def violation_map(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Violations of both sources per map cell of a hundredth of a degree.

    A violation without coordinates lies where most tickets of its location do: at the
    median of theirs. Rows are counted per location and cell before the join.
    """
    lat, lon = hundredths(F.col("latitude"), 90), hundredths(F.col("longitude"), 180)
    addressed = F.col("house_number").isNotNull() & F.col("street_name").isNotNull()
    located = F.when(addressed, location_label("house_number", "street_name"))
    both = lat.isNotNull() & lon.isNotNull()
    placed = tickets.select(located.alias("location"), F.when(both, lat).alias("lat"), F.when(both, lon).alias("lon"))
    # Cells keep the order of coordinates, so the median's cell is the median of the cells.
    median = lambda name: F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {name})").cast("int")
    centres = placed.where("location IS NOT NULL AND lat IS NOT NULL").groupBy("location").agg(
        median("lat").alias("centre_lat"), median("lon").alias("centre_lon")
    )
    nothing = F.lit(0).cast("bigint")
    ticketed = placed.groupBy("location", "lat", "lon").agg(F.count("*").alias("tickets")).withColumn("drone_violations", nothing)
    reports = violations_combined(tickets, records).where("source = 'drone'")
    reported = reports.groupBy("location").agg(F.count("*").alias("drone_violations")).select(
        "location", F.lit(None).cast("int").alias("lat"), F.lit(None).cast("int").alias("lon"), nothing.alias("tickets"), "drone_violations"
    )
    rows = ticketed.unionByName(reported).join(centres, "location", "left")
    moved = F.col("lat").isNull() & F.col("centre_lat").isNotNull()
    return rows.groupBy(
        F.coalesce("lat", "centre_lat").alias("lat_cell"), F.coalesce("lon", "centre_lon").alias("lon_cell")
    ).agg(
        F.sum("tickets").alias("tickets"),
        F.sum("drone_violations").alias("drone_violations"),
        F.sum(F.when(moved, F.col("tickets") + F.col("drone_violations")).otherwise(0)).alias("by_address"),
    )


def vehicle_prior_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_prior_tickets(read_history(spark, tables_dir))


def patrol_timetable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patrol_timetable(read_history(spark, tables_dir), read_messages(spark, tables_dir))


def violation_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_map(read_history(spark, tables_dir), read_messages(spark, tables_dir))


VEHICLE_PRIOR_TICKETS_SQL = f"""
WITH t AS (SELECT DISTINCT plate_id, registration_state, summons_number, issue_day
           FROM ({HISTORY_CLEANED_SQL}) WHERE plate_id IS NOT NULL AND issue_day IS NOT NULL)
SELECT *,
       count(*) OVER (PARTITION BY plate_id, registration_state ORDER BY issue_day
                      RANGE BETWEEN INTERVAL {PRIOR_DAYS} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_tickets,
       max(issue_day) OVER (PARTITION BY plate_id, registration_state ORDER BY issue_day
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_issue_day
FROM t
"""

PATROL_TIMETABLE_SQL = f"""
WITH places AS (
  SELECT CAST(isodow(occurred_at) AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour, location,
         count(*) AS violations
  FROM ({VIOLATIONS_COMBINED_SQL}) WHERE occurred_at IS NOT NULL AND location <> '' GROUP BY ALL)
SELECT weekday, hour,
       CAST(row_number() OVER (PARTITION BY weekday, hour ORDER BY violations DESC, location) AS INTEGER) AS drone_id,
       location, violations
FROM places QUALIFY drone_id <= {DRONES}
"""

_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"
VIOLATION_MAP_SQL = f"""
WITH t AS (
  SELECT CASE WHEN house_number IS NOT NULL AND street_name IS NOT NULL
              THEN {sq.label('house_number', 'street_name')} END AS location,
         CASE WHEN regexp_full_match(latitude, {_PLAIN}) THEN TRY_CAST(latitude AS DECIMAL(18, 12)) END AS y,
         CASE WHEN regexp_full_match(longitude, {_PLAIN}) THEN TRY_CAST(longitude AS DECIMAL(18, 12)) END AS x
  FROM parking_tickets),
own AS (SELECT location, y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180 AS known, y, x FROM t),
centres AS (SELECT location, quantile_disc(y, 0.5) AS cy, quantile_disc(x, 0.5) AS cx
            FROM own WHERE known AND location IS NOT NULL GROUP BY location),
everything AS (
  SELECT 1 AS ticket, location, CASE WHEN known THEN y END AS y, CASE WHEN known THEN x END AS x FROM own
  UNION ALL
  SELECT 0, location, NULL, NULL FROM ({VIOLATIONS_COMBINED_SQL}) WHERE source = 'drone')
SELECT CAST(floor(coalesce(y, cy) * 100) AS INTEGER) AS lat_cell, CAST(floor(coalesce(x, cx) * 100) AS INTEGER) AS lon_cell,
       CAST(sum(ticket) AS BIGINT) AS tickets, CAST(sum(1 - ticket) AS BIGINT) AS drone_violations,
       count(*) FILTER (WHERE y IS NULL AND cy IS NOT NULL) AS by_address
FROM everything LEFT JOIN centres USING (location) GROUP BY ALL
"""
