"""Typed patrol observations: publishing them as wire messages, and patrol summaries.

An observation is what a drone saw before it is encoded: type, code and
description, event time, image counter, location and drone. Publishing encodes
each one as the seven-field wire message keyed by its drone, so messages of one
drone stay in order on one topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.messages import encode_message
from curbwatch.session import new_work_dir, read_table
from curbwatch.sources.ticket_files import write_topic_records


def drone_messages_of(observations: DataFrame) -> DataFrame:
    """``(obs_id, key, value)``: each observation as a keyed wire message."""
    value = encode_message(
        "message_type",
        "violation_code",
        "violation_description",
        "event_time",
        "image_id",
        "house_number",
        "street_name",
        "drone_id",
    )
    return observations.select(
        "obs_id", F.col("drone_id").cast("string").alias("key"), value.alias("value")
    )


def publish_drone_messages(observations: DataFrame, topic: str, fmt: str = "parquet", **options: str) -> None:
    """Encode observations and publish them to the drone topic.

    A topic folder also keeps each message's ``obs_id``; a bus takes keys and values alone.
    """
    messages = drone_messages_of(observations)
    if fmt == "kafka":
        write_topic_records(messages, topic, fmt, **options)
    else:
        messages.write.format(fmt).options(**options).mode("append").save(topic)


def image_run_counts(observations: DataFrame) -> DataFrame:
    """Per drone: observations, patrol runs (image counter restarts at 1) and the longest run."""
    return observations.groupBy("drone_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("image_id") == 1, 1)).alias("runs"),
        F.max("image_id").alias("max_image_id"),
    )


def observation_type_daily_counts(observations: DataFrame) -> DataFrame:
    """Observations per day and message type, with how many drones were active."""
    return observations.groupBy(F.to_date("event_time").alias("day"), "message_type").agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("drone_id").alias("drones")
    )


def drone_message_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every patrol observation to a drone topic folder and return the topic's messages."""
    topic = new_work_dir(spark, "drone-topic")
    publish_drone_messages(read_table(spark, tables_dir, "patrol_observations"), topic)
    return spark.read.schema("obs_id bigint, key string, value string").parquet(topic)


def image_run_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return image_run_counts(read_table(spark, tables_dir, "patrol_observations"))


def observation_type_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_type_daily_counts(read_table(spark, tables_dir, "patrol_observations"))


DRONE_MESSAGE_PUBLISH_SQL = """
SELECT obs_id, CAST(drone_id AS VARCHAR) AS key,
       message_type || ','
       || CASE WHEN message_type IN ('imageNotClear', 'lowBattery') THEN ' '
               ELSE coalesce(violation_code, '') END || ','
       || CASE WHEN message_type IN ('imageNotClear', 'lowBattery') THEN ' '
               ELSE coalesce(violation_description, '') END || ','
       || strftime(event_time, '%Y-%m-%d_%H:%M') || ','
       || CAST(image_id AS VARCHAR) || ','
       || translate(coalesce(house_number, '') || coalesce(street_name, ''), ',[]', '') || ','
       || CAST(drone_id AS VARCHAR) AS value
FROM patrol_observations
"""

IMAGE_RUN_COUNTS_SQL = """
SELECT drone_id, count(*) AS observations, count(*) FILTER (WHERE image_id = 1) AS runs,
       max(image_id) AS max_image_id
FROM patrol_observations GROUP BY drone_id
"""

OBSERVATION_TYPE_DAILY_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS day, message_type, count(*) AS observations,
       count(DISTINCT drone_id) AS drones
FROM patrol_observations GROUP BY ALL
"""
