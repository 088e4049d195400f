"""Grouped profiles of the ticket history: by year, date, time, place, plate and code.

Every query here is a declarative aggregate over the history table. Filters and
column choices reach the Parquet scan, counts aggregate partially before the
shuffle (so a state or precinct holding a third of all rows costs no more than
any other), and rankings go through :mod:`curbwatch.operators.ranking` so that
no hot group is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.functions.dates import clock_minute_of_day, parse_mdy, parse_ymd8
from curbwatch.operators.ranking import top_k_per_group
from curbwatch.session import read_history


def _count():
    return F.count(F.lit(1))


# Characters removed around a colour before folding: space, tab, line feed,
# vertical tab, form feed and carriage return.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def tickets_by_year_state(tickets: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Tickets per fiscal year and registration state, reading only the chosen years."""
    if years is not None:
        tickets = tickets.where(F.col("fiscal_year").isin([int(y) for y in years]))
    return tickets.groupBy("fiscal_year", "registration_state").agg(_count().alias("ticket_count"))


def tickets_per_issue_month(tickets: DataFrame) -> DataFrame:
    """Tickets per fiscal year and month of issue; unreadable dates form the NULL month."""
    month = F.trunc(parse_mdy("issue_date"), "month")
    return tickets.groupBy("fiscal_year", month.alias("issue_month")).agg(
        _count().alias("ticket_count")
    )


def hourly_violation_profile(tickets: DataFrame) -> DataFrame:
    """Tickets per hour of the recorded violation time; unparseable times form the NULL hour."""
    hour = F.floor(clock_minute_of_day("violation_time") / 60).cast("int")
    return tickets.groupBy(hour.alias("hour_of_day")).agg(_count().alias("ticket_count"))


def weekday_profile(tickets: DataFrame) -> DataFrame:
    """Tickets per fiscal year and weekday of issue, 1 = Monday to 7 = Sunday."""
    weekday = (F.weekday(parse_mdy("issue_date")) + 1).cast("int")
    return tickets.groupBy("fiscal_year", weekday.alias("weekday")).agg(
        _count().alias("ticket_count")
    )


def daily_tickets_moving_average(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Daily ticket counts with the trailing ``days``-day mean (missing days count 0).

    Each day's count is sent to itself and the following ``days - 1`` days and
    summed there: an aggregate keyed by date rather than one window over the
    whole calendar in a single task.
    """
    daily = (
        tickets.select(parse_mdy("issue_date").alias("issue_day"))
        .where(F.col("issue_day").isNotNull())
        .groupBy("issue_day")
        .agg(_count().alias("tickets"))
    )
    spread = daily.select(
        "issue_day", "tickets", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    ).select(F.date_add("issue_day", F.col("ahead")).alias("issue_day"), "tickets")
    window_sums = spread.groupBy("issue_day").agg(F.sum("tickets").alias("window_tickets"))
    return daily.join(window_sums, "issue_day").select(
        "issue_day", "tickets", (F.col("window_tickets") / F.lit(float(days))).alias("avg_7d")
    )


def month_over_month_by_code(tickets: DataFrame) -> DataFrame:
    """Monthly tickets per violation code with the change from the calendar month before."""
    monthly = (
        tickets.where(F.col("violation_code").isNotNull())
        .select("violation_code", F.trunc(parse_mdy("issue_date"), "month").alias("issue_month"))
        .where(F.col("issue_month").isNotNull())
        .groupBy("violation_code", "issue_month")
        .agg(_count().alias("tickets"))
    )
    previous = monthly.select(
        "violation_code",
        F.add_months("issue_month", 1).alias("issue_month"),
        F.col("tickets").alias("prev_tickets"),
    )
    return (
        monthly.join(previous, ["violation_code", "issue_month"], "left")
        .withColumn("prev_tickets", F.coalesce("prev_tickets", F.lit(0)).cast("bigint"))
        .select(
            "violation_code",
            "issue_month",
            "tickets",
            "prev_tickets",
            (F.col("tickets") - F.col("prev_tickets")).alias("change"),
        )
    )


def precinct_code_rollup(tickets: DataFrame) -> DataFrame:
    """Tickets per (precinct, code), per precinct and in total, as a ROLLUP."""
    rolled = tickets.rollup("violation_precinct", "violation_code").agg(
        _count().alias("ticket_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 1, "precinct").otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "violation_precinct", "violation_code", "ticket_count"
    )


def precinct_mismatch_rate(tickets: DataFrame) -> DataFrame:
    """Per violation precinct, the share of tickets written by another precinct's officers."""
    both = tickets.where(
        F.col("violation_precinct").isNotNull() & F.col("issuer_precinct").isNotNull()
    )
    other = F.sum(F.when(F.col("issuer_precinct") != F.col("violation_precinct"), 1).otherwise(0))
    return (
        both.groupBy("violation_precinct")
        .agg(_count().alias("tickets"), other.cast("bigint").alias("other_issuer"))
        .withColumn("mismatch_share", F.col("other_issuer") / F.col("tickets"))
    )


def tickets_by_color_folded(tickets: DataFrame) -> DataFrame:
    """Tickets per colour after trimming white space and upper-casing, with spelling counts.

    Upper-casing uses full Unicode case mapping. No synonyms are merged, so
    ``WH`` and ``WHITE`` stay apart.
    """
    trimmed = F.regexp_replace("vehicle_color", _EDGE_SPACE, "")
    folded = F.when(trimmed != "", F.upper(trimmed))
    return tickets.groupBy(folded.alias("folded_color")).agg(
        _count().alias("ticket_count"), F.count_distinct("vehicle_color").alias("spellings")
    )


def expired_registration_share(tickets: DataFrame) -> DataFrame:
    """Per state, the share of checkable tickets whose registration had expired."""
    dated = tickets.select(
        "registration_state",
        parse_mdy("issue_date").alias("issued"),
        parse_ymd8("vehicle_expiration_date").alias("expires"),
    ).where(F.col("issued").isNotNull() & F.col("expires").isNotNull())
    return (
        dated.groupBy("registration_state")
        .agg(
            _count().alias("checked"),
            F.sum(F.when(F.col("expires") < F.col("issued"), 1).otherwise(0))
            .cast("bigint")
            .alias("expired"),
        )
        .withColumn("expired_share", F.col("expired") / F.col("checked"))
    )


def plate_profiles(tickets: DataFrame) -> DataFrame:
    """One profile per plate: tickets, states seen, first and last issue date, top code.

    Rows are first combined per (plate, code), so even a placeholder plate on a
    tenth of all tickets reaches the final aggregate as at most one row per code.
    """
    per_code = (
        tickets.where(F.col("plate_id").isNotNull())
        .select(
            "plate_id", "violation_code", "registration_state", parse_mdy("issue_date").alias("d")
        )
        .groupBy("plate_id", "violation_code")
        .agg(
            _count().alias("n"),
            F.min("d").alias("first_issue"),
            F.max("d").alias("last_issue"),
            F.collect_set("registration_state").alias("states"),
        )
    )
    code = F.col("violation_code")
    return per_code.groupBy("plate_id").agg(
        F.sum("n").alias("tickets"),
        F.size(F.array_distinct(F.flatten(F.collect_list("states")))).cast("bigint").alias("states"),
        F.min("first_issue").alias("first_issue"),
        F.max("last_issue").alias("last_issue"),
        F.min_by(code, F.when(code.isNotNull(), F.struct((-F.col("n")).alias("n"), code))).alias(
            "top_code"
        ),
    )


def plate_state_repeat_offenders(tickets: DataFrame, min_tickets: int = 3) -> DataFrame:
    """Vehicles (plate and state together) with more than ``min_tickets`` tickets."""
    return (
        tickets.groupBy("plate_id", "registration_state")
        .agg(_count().alias("ticket_count"))
        .where(F.col("ticket_count") > min_tickets)
    )


def plate_state_switchers(tickets: DataFrame) -> DataFrame:
    """Plates ticketed under more than one registration state."""
    return (
        tickets.where(F.col("plate_id").isNotNull())
        .groupBy("plate_id")
        .agg(F.count_distinct("registration_state").alias("states"), _count().alias("tickets"))
        .where(F.col("states") > 1)
    )


def top_plates_per_state(tickets: DataFrame, k: int = 10) -> DataFrame:
    """For each state, its k most ticketed plates (ties by plate, code-point order)."""
    counts = (
        tickets.where(F.col("plate_id").isNotNull())
        .groupBy("registration_state", "plate_id")
        .agg(_count().alias("ticket_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["registration_state"],
        [F.col("ticket_count").desc(), F.col("plate_id").asc()],
        k,
        spread_col="plate_id",
    )
    return ranked.select("registration_state", "rank", "plate_id", "ticket_count")


def top_streets_per_precinct(tickets: DataFrame, k: int = 5) -> DataFrame:
    """For each violation precinct, its k most ticketed street names."""
    counts = (
        tickets.where(F.col("violation_precinct").isNotNull() & F.col("street_name").isNotNull())
        .groupBy("violation_precinct", "street_name")
        .agg(_count().alias("ticket_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["violation_precinct"],
        [F.col("ticket_count").desc(), F.col("street_name").asc()],
        k,
        spread_col="street_name",
    )
    return ranked.select("violation_precinct", "rank", "street_name", "ticket_count")


def violation_code_ranking(tickets: DataFrame) -> DataFrame:
    """Codes by ticket count with their share of all tickets; ties share a rank.

    A code's rank is one plus the number of codes with a larger count. It is
    read from the distribution of counts (how many codes have each count),
    whose running total needs one ordered pass over the distinct count values
    only, not over the codes. The total comes from a scalar subquery over the
    same per-code counts.
    """
    counts = tickets.groupBy("violation_code").agg(_count().alias("ticket_count"))
    total = counts.select(F.sum("ticket_count")).scalar()
    larger = Window.orderBy(F.col("ticket_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        counts.groupBy("ticket_count")
        .agg(_count().alias("codes"))
        .select(
            "ticket_count",
            (F.coalesce(F.sum("codes").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
        )
    )
    return counts.join(ranks, "ticket_count").select(
        "violation_code", "ticket_count", (F.col("ticket_count") / total).alias("share"), "rank"
    )


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_history(spark, tables_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = f"Run :func:`{fn.__name__}` over the history table in ``tables_dir``."
    return run


tickets_by_year_state_job = _job(tickets_by_year_state)
tickets_per_issue_month_job = _job(tickets_per_issue_month)
hourly_violation_profile_job = _job(hourly_violation_profile)
weekday_profile_job = _job(weekday_profile)
daily_tickets_moving_average_job = _job(daily_tickets_moving_average)
month_over_month_by_code_job = _job(month_over_month_by_code)
precinct_code_rollup_job = _job(precinct_code_rollup)
precinct_mismatch_rate_job = _job(precinct_mismatch_rate)
tickets_by_color_folded_job = _job(tickets_by_color_folded)
expired_registration_share_job = _job(expired_registration_share)
plate_profiles_job = _job(plate_profiles)
plate_state_repeat_offenders_job = _job(plate_state_repeat_offenders)
plate_state_switchers_job = _job(plate_state_switchers)
top_plates_per_state_job = _job(top_plates_per_state)
top_streets_per_precinct_job = _job(top_streets_per_precinct)
violation_code_ranking_job = _job(violation_code_ranking)


_ISSUED = sq.mdy_date("issue_date")

TICKETS_BY_YEAR_STATE_SQL = """
SELECT fiscal_year, registration_state, count(*) AS ticket_count
FROM parking_tickets GROUP BY ALL
"""

TICKETS_PER_ISSUE_MONTH_SQL = f"""
SELECT fiscal_year, CAST(date_trunc('month', {_ISSUED}) AS DATE) AS issue_month,
       count(*) AS ticket_count
FROM parking_tickets GROUP BY ALL
"""

HOURLY_VIOLATION_PROFILE_SQL = f"""
SELECT CAST({sq.clock_minute('violation_time')} // 60 AS INTEGER) AS hour_of_day,
       count(*) AS ticket_count
FROM parking_tickets GROUP BY ALL
"""

WEEKDAY_PROFILE_SQL = f"""
SELECT fiscal_year, CAST(isodow({_ISSUED}) AS INTEGER) AS weekday, count(*) AS ticket_count
FROM parking_tickets GROUP BY ALL
"""

DAILY_TICKETS_MOVING_AVERAGE_SQL = f"""
WITH daily AS (
  SELECT {_ISSUED} AS issue_day, count(*) AS tickets FROM parking_tickets
  WHERE {_ISSUED} IS NOT NULL GROUP BY ALL)
SELECT d.issue_day, d.tickets,
       (SELECT sum(e.tickets) FROM daily e
        WHERE e.issue_day BETWEEN d.issue_day - INTERVAL 6 DAY AND d.issue_day) / 7.0 AS avg_7d
FROM daily d
"""

MONTH_OVER_MONTH_BY_CODE_SQL = f"""
WITH m AS (
  SELECT violation_code, CAST(date_trunc('month', {_ISSUED}) AS DATE) AS issue_month,
         count(*) AS tickets
  FROM parking_tickets WHERE violation_code IS NOT NULL AND {_ISSUED} IS NOT NULL GROUP BY ALL)
SELECT a.violation_code, a.issue_month, a.tickets, coalesce(b.tickets, 0) AS prev_tickets,
       a.tickets - coalesce(b.tickets, 0) AS change
FROM m a LEFT JOIN m b
  ON a.violation_code = b.violation_code AND b.issue_month = a.issue_month - INTERVAL 1 MONTH
"""

PRECINCT_CODE_ROLLUP_SQL = """
SELECT 'pair' AS level, violation_precinct, violation_code, count(*) AS ticket_count
FROM parking_tickets GROUP BY violation_precinct, violation_code
UNION ALL
SELECT 'precinct', violation_precinct, NULL, count(*) FROM parking_tickets GROUP BY violation_precinct
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM parking_tickets
"""

PRECINCT_MISMATCH_RATE_SQL = """
SELECT violation_precinct, count(*) AS tickets,
       count(*) FILTER (WHERE issuer_precinct <> violation_precinct) AS other_issuer,
       (count(*) FILTER (WHERE issuer_precinct <> violation_precinct)) / count(*) AS mismatch_share
FROM parking_tickets
WHERE violation_precinct IS NOT NULL AND issuer_precinct IS NOT NULL
GROUP BY violation_precinct
"""

EXPIRED_REGISTRATION_SHARE_SQL = f"""
SELECT registration_state, count(*) AS checked,
       count(*) FILTER (WHERE {sq.ymd8_date('vehicle_expiration_date')} < {_ISSUED}) AS expired,
       (count(*) FILTER (WHERE {sq.ymd8_date('vehicle_expiration_date')} < {_ISSUED})) / count(*)
         AS expired_share
FROM parking_tickets
WHERE {_ISSUED} IS NOT NULL AND {sq.ymd8_date('vehicle_expiration_date')} IS NOT NULL
GROUP BY registration_state
"""

PLATE_PROFILES_SQL = f"""
WITH base AS (SELECT plate_id, registration_state, violation_code, {_ISSUED} AS d
              FROM parking_tickets WHERE plate_id IS NOT NULL),
codes AS (SELECT plate_id, violation_code, count(*) AS n FROM base
          WHERE violation_code IS NOT NULL GROUP BY ALL),
top AS (SELECT plate_id, violation_code AS top_code FROM codes
        QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY n DESC, violation_code) = 1)
SELECT b.plate_id, count(*) AS tickets, count(DISTINCT registration_state) AS states,
       min(d) AS first_issue, max(d) AS last_issue, any_value(t.top_code) AS top_code
FROM base b LEFT JOIN top t USING (plate_id)
GROUP BY b.plate_id
"""

PLATE_STATE_REPEAT_OFFENDERS_SQL = """
SELECT plate_id, registration_state, count(*) AS ticket_count
FROM parking_tickets GROUP BY ALL HAVING count(*) > 3
"""

PLATE_STATE_SWITCHERS_SQL = """
SELECT plate_id, count(DISTINCT registration_state) AS states, count(*) AS tickets
FROM parking_tickets WHERE plate_id IS NOT NULL
GROUP BY plate_id HAVING count(DISTINCT registration_state) > 1
"""

TOP_PLATES_PER_STATE_SQL = """
SELECT registration_state,
       CAST(row_number() OVER (PARTITION BY registration_state
                               ORDER BY ticket_count DESC, plate_id) AS INTEGER) AS rank,
       plate_id, ticket_count
FROM (SELECT registration_state, plate_id, count(*) AS ticket_count
      FROM parking_tickets WHERE plate_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""

TOP_STREETS_PER_PRECINCT_SQL = """
SELECT violation_precinct,
       CAST(row_number() OVER (PARTITION BY violation_precinct
                               ORDER BY ticket_count DESC, street_name) AS INTEGER) AS rank,
       street_name, ticket_count
FROM (SELECT violation_precinct, street_name, count(*) AS ticket_count FROM parking_tickets
      WHERE violation_precinct IS NOT NULL AND street_name IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
"""

VIOLATION_CODE_RANKING_SQL = """
SELECT violation_code, count(*) AS ticket_count,
       count(*) / (SELECT count(*) FROM parking_tickets) AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM parking_tickets GROUP BY violation_code
"""

TICKETS_BY_COLOR_FOLDED_SQL = r"""
SELECT CASE WHEN regexp_replace(vehicle_color, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') <> ''
            THEN upper(regexp_replace(vehicle_color, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'))
       END AS folded_color,
       count(*) AS ticket_count, count(DISTINCT vehicle_color) AS spellings
FROM parking_tickets GROUP BY ALL
"""
