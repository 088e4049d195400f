"""Value domains of the ticket history, uniform draws from them and label collisions.

A domain is the set of distinct values seen in the history: locations (house
number and street name, both present), violation codes and violation
descriptions. Only NULL is removed; blank strings are values. Patrol drones draw
their reported locations and codes uniformly from these domains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.functions.messages import location_label
from curbwatch.operators.reports import domain_columns
from curbwatch.session import new_work_dir, read_history

DOMAINS = ("location", "code", "description")


def domain_values(tickets: DataFrame, domain: str) -> DataFrame:
    """The distinct rows ``(value_1, value_2)`` of one domain."""
    if domain == "location":
        rows = tickets.where(
            F.col("house_number").isNotNull() & F.col("street_name").isNotNull()
        ).select(F.col("house_number").alias("value_1"), F.col("street_name").alias("value_2"))
    elif domain == "code":
        rows = tickets.where(F.col("violation_code").isNotNull()).select(
            F.col("violation_code").alias("value_1"), F.lit(None).cast("string").alias("value_2")
        )
    elif domain == "description":
        rows = tickets.where(F.col("violation_description").isNotNull()).select(
            F.col("violation_description").alias("value_1"),
            F.lit(None).cast("string").alias("value_2"),
        )
    else:
        raise ValueError(f"unknown domain {domain!r}; expected one of {DOMAINS}")
    return rows.distinct()


def value_domains(tickets: DataFrame) -> DataFrame:
    """All three domains in one table ``(domain, value_1, value_2)``."""
    parts = [domain_values(tickets, d).select(F.lit(d).alias("domain"), "*") for d in DOMAINS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_value_domains(tickets: DataFrame, target: str) -> None:
    """Write each domain as its own dimension table under ``target/<domain>``."""
    for d in DOMAINS:
        domain_values(tickets, d).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{d}")


def domain_sample(tickets: DataFrame, domain: str = "location", k: int = 1, seed: int = 7) -> DataFrame:
    """``min(k, domain size)`` distinct domain rows drawn uniformly at random.

    Each distinct row gets a pseudo-random sort key ``md5(seed | value_1 |
    value_2)`` and the k smallest keys are taken: every value is equally likely
    however many tickets carry it, the same seed gives the same rows, and the
    take-ordered plan keeps only k rows per task before they meet.
    """
    values = domain_values(tickets, domain)
    draw = F.md5(
        F.concat_ws(
            "|",
            F.lit(str(seed)),
            F.coalesce("value_1", F.lit("")),
            F.coalesce("value_2", F.lit("")),
            F.col("value_2").isNull().cast("string"),
        )
    )
    order = [draw, F.col("value_1").asc_nulls_last(), F.col("value_2").asc_nulls_last()]
    return values.orderBy(*order).limit(k)


def location_label_collisions(tickets: DataFrame) -> DataFrame:
    """Message location labels shared by more than one distinct ticket location."""
    pairs = domain_values(tickets, "location")
    return (
        pairs.groupBy(location_label("value_1", "value_2").alias("label"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def value_domains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three domains as dimension tables and return them as one table."""
    target = new_work_dir(spark, "domains")
    write_value_domains(domain_columns(read_history(spark, tables_dir)), target)
    parts = [
        spark.read.parquet(f"{target}/{d}").select(F.lit(d).alias("domain"), "value_1", "value_2")
        for d in DOMAINS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def domain_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_sample(read_history(spark, tables_dir))


def location_label_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_label_collisions(read_history(spark, tables_dir))


VALUE_DOMAINS_SQL = """
SELECT DISTINCT 'location' AS domain, house_number AS value_1, street_name AS value_2
FROM parking_tickets WHERE house_number IS NOT NULL AND street_name IS NOT NULL
UNION ALL
SELECT DISTINCT 'code', violation_code, CAST(NULL AS VARCHAR) FROM parking_tickets
WHERE violation_code IS NOT NULL
UNION ALL
SELECT DISTINCT 'description', violation_description, CAST(NULL AS VARCHAR) FROM parking_tickets
WHERE violation_description IS NOT NULL
"""

DOMAIN_SAMPLE_SQL = """
SELECT value_1, value_2 FROM (
  SELECT DISTINCT house_number AS value_1, street_name AS value_2 FROM parking_tickets
  WHERE house_number IS NOT NULL AND street_name IS NOT NULL)
ORDER BY md5(concat_ws('|', '7', value_1, value_2, 'false')), value_1, value_2
LIMIT 1
"""

LOCATION_LABEL_COLLISIONS_SQL = f"""
SELECT {sq.label('house_number', 'street_name')} AS label, count(*) AS pairs
FROM (SELECT DISTINCT house_number, street_name FROM parking_tickets
      WHERE house_number IS NOT NULL AND street_name IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
"""
