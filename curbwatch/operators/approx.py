"""Approximate and sketch-based summaries of the ticket history.

Each summary keeps a small mergeable state per task (a HyperLogLog register
set, a quantile summary, a partial count) so only those states cross the
shuffle, whatever the size or skew of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.dates import clock_minute_of_day
from curbwatch.session import read_history


# log2 of a sketch's registers: below 1% relative standard deviation, and near exact for small sets.
SKETCH_BITS = 14


def approx_distinct(column: str) -> Column:
    """Estimated number of distinct non-NULL values, the empty string included."""
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS))


def approx_distinct_plates_by_state(tickets: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL plates per registration state (NULL state its own group)."""
    return (
        tickets.where(F.col("plate_id").isNotNull())
        .groupBy("registration_state")
        .agg(approx_distinct("plate_id").alias("distinct_plates"))
    )


def approx_plate_heavy_hitters(tickets: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """Plates on at least ``phi`` of all tickets, with their counts.

    Counts are aggregated map-side before the shuffle, which keeps one partial
    count per plate and task; the total N (NULL plates included) is a row count,
    which reads no column. The counts are
    exact, which is within any ``eps``; a plate below ``(phi - eps) N`` is never
    reported.
    """
    counts = tickets.groupBy("plate_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = tickets.select(F.count(F.lit(1))).scalar()
    return counts.where(
        F.col("plate_id").isNotNull() & (F.col("estimated_count") >= F.lit(phi) * total)
    )


def approx_violation_time_quantiles(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per violation precinct: rows, approximate median and 90th percentile minute of day.

    ``percentile_approx`` returns observed values whose rank is within
    ``1 / accuracy`` of the requested one.
    """
    minutes = tickets.select(
        "violation_precinct", clock_minute_of_day("violation_time").alias("minute_of_day")
    ).where(F.col("violation_precinct").isNotNull() & F.col("minute_of_day").isNotNull())
    q = F.percentile_approx("minute_of_day", [0.5, 0.9], accuracy)
    return (
        minutes.groupBy("violation_precinct")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "violation_precinct",
            "rows",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def approx_distinct_plates_by_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_plates_by_state(read_history(spark, tables_dir))


def approx_plate_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_plate_heavy_hitters(read_history(spark, tables_dir))


def approx_violation_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_violation_time_quantiles(read_history(spark, tables_dir))


APPROX_PLATE_HEAVY_HITTERS_SQL = """
SELECT plate_id, count(*) AS estimated_count FROM parking_tickets
GROUP BY plate_id
HAVING plate_id IS NOT NULL AND count(*) >= 0.001 * (SELECT count(*) FROM parking_tickets)
"""
