"""Simulated drone traffic drawn from the ticket history, for load tests of the live jobs.

Every draw is a hash of the seed, the run, the image and the field's name. A task that
runs again therefore makes the same messages, and other seeds make other traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.messages import location_label, time_to_stamp
from curbwatch.operators.domains import write_value_domains
from curbwatch.schema import ALERT_TYPES
from curbwatch.session import new_work_dir, read_history
from curbwatch.sources.ticket_files import write_topic_records

IMAGES_PER_RUN = 501
DRONES = 100
LOW_BATTERY_PERCENT = 19
# Groups in which a domain's values are numbered side by side.
GROUPS = 1024
MESSAGE_COLUMNS = [
    "run", "image_id", "message_type", "violation_code", "violation_description", "minute_stamp",
    "location", "drone_id", "value",
]


def draw(seed: int, field: str, size: int) -> Column:
    """A number from 0 to ``size - 1`` for one field of one message."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}/{field}"), "run", "image_id"), F.lit(size).cast("bigint"))


def numbered(values: DataFrame) -> DataFrame:
    """``values`` with a gapless ``place`` from 0, without sorting them in one task."""
    grouped = values.withColumn("_group", F.pmod(F.xxhash64(*values.columns), F.lit(GROUPS)))
    inside = F.row_number().over(Window.partitionBy("_group").orderBy(*values.columns))
    # One row per group, so the running total fits one task.
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("n"))
    before = sizes.select("_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (
        grouped.withColumn("_inside", inside)
        .join(before, "_group")
        .withColumn("place", F.col("_before") + F.col("_inside") - 1)
        .drop("_group", "_inside", "_before")
    )


def simulated_messages(
    spark: SparkSession, domains: str, runs: int = 1000, seed: int = 7, start: str = "2020-01-01 00:00:00"
) -> DataFrame:
    """One row per run and image, with values drawn from the domain tables under ``domains``.

    Every third image is a violation and every seventh of the others is not clear; the
    rest report a low battery or nothing special. Locations, codes and descriptions are
    equally likely however many tickets carry them; an empty domain gives empty text.
    Images are a minute apart.
    """
    image = F.col("image_id")
    kind = (
        F.when(image % 3 == 0, "violation")
        .when(image % 7 == 0, "imageNotClear")
        .when(draw(seed, "battery", 100) < LOW_BATTERY_PERCENT, "lowBattery")
        .otherwise("normal")
    )
    minute = F.make_dt_interval(mins=F.col("id").cast("int"))
    out = spark.range(runs * IMAGES_PER_RUN).select(
        (F.floor(F.col("id") / IMAGES_PER_RUN) + 1).alias("run"),
        (F.col("id") % IMAGES_PER_RUN + 1).alias("image_id"),
        time_to_stamp(F.lit(start).cast("timestamp_ntz") + minute).alias("minute_stamp"),
    )
    out = out.withColumn("message_type", kind).withColumn("drone_id", (draw(seed, "drone", DRONES) + 1).cast("int"))
    texts = {
        "location": ("location", location_label("value_1", "value_2")),
        "code": ("violation_code", F.col("value_1")),
        "description": ("violation_description", F.col("value_1")),
    }
    for domain, (column, text) in texts.items():
        values = spark.read.schema("value_1 string, value_2 string").parquet(f"{domains}/{domain}")
        size = values.count()
        if size:
            choices = numbered(values).select("place", text.alias(column))
            out = out.withColumn("place", draw(seed, domain, size)).join(choices, "place").drop("place")
        else:
            out = out.withColumn(column, F.lit(""))
    for column in ("violation_code", "violation_description"):
        out = out.withColumn(column, F.when(F.col("message_type").isin(*ALERT_TYPES), " ").otherwise(F.col(column)))
    fields = [
        "message_type", "violation_code", "violation_description", "minute_stamp", "image_id", "location", "drone_id",
    ]
    return out.withColumn("value", F.concat_ws(",", *fields)).select(*MESSAGE_COLUMNS)


def drone_traffic_simulation_job(spark: SparkSession, tables_dir: str, runs: int = 1000) -> DataFrame:
    """Simulate drone runs from the ticket history, publish their messages and return them."""
    work = new_work_dir(spark, "simulation")
    write_value_domains(read_history(spark, tables_dir), f"{work}/domains")
    simulated_messages(spark, f"{work}/domains", runs).write.parquet(f"{work}/messages")
    messages = spark.read.parquet(f"{work}/messages")
    write_topic_records(messages.select(F.col("drone_id").cast("string").alias("key"), "value"), f"{work}/topic")
    return messages
