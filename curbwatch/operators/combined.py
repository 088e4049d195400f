"""Tickets and drone reports side by side: one violation table, and patrol coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.functions.dates import ticket_time
from curbwatch.functions.messages import location_label
from curbwatch.operators.messages import RECORD_KEY, decode_messages
from curbwatch.session import new_work_dir, read_history, read_messages

COMBINED_SCHEMA = (
    "source string, summons_number bigint, drone_id string, violation_code string, "
    "violation_description string, location string, occurred_at timestamp_ntz"
)


def violations_combined(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Every ticket and every violation reported by a drone, marked by ``source``.

    Repeated tickets stay; a drone record delivered again counts once. Times, places
    and codes that cannot be read are NULL, and their rows stay.
    """
    ticketed = tickets.select(
        F.lit("ticket").alias("source"),
        "summons_number",
        F.lit(None).cast("string").alias("drone_id"),
        "violation_code",
        "violation_description",
        F.when(
            F.col("house_number").isNotNull() & F.col("street_name").isNotNull(),
            location_label("house_number", "street_name"),
        ).alias("location"),
        ticket_time("issue_date", "violation_time").alias("occurred_at"),
    )
    texts = ["violation_code", "violation_description", "location"]
    reported = (
        decode_messages(records)
        .where(F.col("is_valid") & (F.col("message_type") == "violation"))
        .select(*RECORD_KEY, "drone_id", *texts, "event_time")
        .distinct()
        .select(
            F.lit("drone").alias("source"),
            F.lit(None).cast("bigint").alias("summons_number"),
            "drone_id",
            *[F.nullif(F.col(c), F.lit("")).alias(c) for c in texts],
            F.col("event_time").alias("occurred_at"),
        )
    )
    return ticketed.unionByName(reported)


def precinct_patrol_coverage(tickets: DataFrame, records: DataFrame) -> DataFrame:
    """Per violation precinct, the share of tickets at places that drones have reported from.

    Tickets are counted per precinct and place before the join, so a busy address is
    one row there.
    """
    patrolled = (
        decode_messages(records)
        .where(F.col("is_valid") & (F.col("location") != ""))
        .select("location", F.lit(True).alias("patrolled"))
        .distinct()
    )
    places = (
        tickets.where(F.col("house_number").isNotNull() & F.col("street_name").isNotNull())
        .groupBy("violation_precinct", location_label("house_number", "street_name").alias("location"))
        .agg(F.count("*").alias("n"))
    )
    covered = F.col("patrolled").isNotNull()
    return (
        places.join(patrolled, "location", "left")
        .groupBy("violation_precinct")
        .agg(
            F.sum("n").alias("tickets"),
            F.sum(F.when(covered, F.col("n")).otherwise(0)).alias("covered_tickets"),
            F.count(F.when(~covered, 1)).alias("uncovered_locations"),
        )
        .select(
            "violation_precinct",
            "tickets",
            "covered_tickets",
            (F.col("covered_tickets") / F.col("tickets")).alias("covered_share"),
            "uncovered_locations",
        )
    )


def violations_combined_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the combined violation table, partitioned by source, and return it."""
    target = new_work_dir(spark, "violations")
    combined = violations_combined(read_history(spark, tables_dir), read_messages(spark, tables_dir))
    combined.write.partitionBy("source").parquet(target)
    stored = spark.read.schema(COMBINED_SCHEMA).parquet(target)
    return stored.select(*combined.columns)


def precinct_patrol_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precinct_patrol_coverage(read_history(spark, tables_dir), read_messages(spark, tables_dir))


VIOLATIONS_COMBINED_SQL = f"""
SELECT 'ticket' AS source, summons_number, CAST(NULL AS VARCHAR) AS drone_id, violation_code,
       violation_description,
       CASE WHEN house_number IS NOT NULL AND street_name IS NOT NULL
            THEN {sq.label('house_number', 'street_name')} END AS location,
       {sq.ticket_time('issue_date', 'violation_time')} AS occurred_at
FROM parking_tickets
UNION ALL
SELECT 'drone', NULL, drone_id, nullif(violation_code, ''), nullif(violation_description, ''),
       nullif(location, ''), event_time
FROM {sq.UNIQUE_DECODED_MESSAGES} WHERE is_valid AND message_type = 'violation'
"""

PRECINCT_PATROL_COVERAGE_SQL = f"""
WITH t AS (SELECT violation_precinct, {sq.label('house_number', 'street_name')} AS place
           FROM parking_tickets WHERE house_number IS NOT NULL AND street_name IS NOT NULL),
p AS (SELECT DISTINCT location FROM {sq.DECODED_MESSAGES} WHERE is_valid AND location <> '')
SELECT violation_precinct, count(*) AS tickets, count(location) AS covered_tickets,
       count(location) / count(*) AS covered_share,
       count(DISTINCT place) FILTER (WHERE location IS NULL) AS uncovered_locations
FROM t LEFT JOIN p ON place = location GROUP BY violation_precinct
"""
