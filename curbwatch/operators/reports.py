"""The five violation reports of the ticket history, and their preview.

Reports: tickets by registration state; repeat plates (counts above 3, except
exactly 12 or 39); tickets by make and colour; busy violation precincts and busy
issuer precincts (counts above 300). Every row counts, NULL is a group of its
own and keys are compared exactly, without trimming or case folding.

All five are computed in one pass: a single grouping-sets aggregate expands each
row once per report and aggregates partially before the shuffle, so the history
is scanned once and only partial counts cross the network, however skewed a key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.ranking import top_k
from curbwatch.session import read_history

# Report name -> grouping columns, in output order.
REPORT_KEYS: dict[str, tuple[str, ...]] = {
    "state": ("registration_state",),
    "plate": ("plate_id",),
    "make_color": ("vehicle_make", "vehicle_color"),
    "violation_precinct": ("violation_precinct",),
    "issuer_precinct": ("issuer_precinct",),
}
# Columns the analysis leaves out of its working table, in the order it lists
# them (the original names in parentheses): BIN, BBL, NTA, Census Tract,
# Community Council, Community Board, Longitude, Latitude, Double Parking
# Violation, Hydrant Violation, Vehicle Year, Meter Number, Feet From Curb,
# To Hours In Effect, Days Parking In Effect, From Hours In Effect, Sub
# Division, Law Section, Date First Observed, Intersecting Street, Violation In
# Front Of Or Opposite, Violation County, Time First Observed, Issuer Command,
# Issuer Squad, Issuer Code.
REPORT_DROPPED_COLUMNS = (
    "bin", "bbl", "nta", "census_tract", "community_council", "community_board", "longitude",
    "latitude", "double_parking_violation", "hydrant_violation", "vehicle_year", "meter_number",
    "feet_from_curb", "to_hours_in_effect", "days_parking_in_effect", "from_hours_in_effect",
    "sub_division", "law_section", "date_first_observed", "intersecting_street",
    "violation_in_front_of_or_opposite", "violation_county", "time_first_observed",
    "issuer_command", "issuer_squad", "issuer_code",
)
# The value-domain table also leaves out the violation post code.
DOMAIN_DROPPED_COLUMNS = (*REPORT_DROPPED_COLUMNS, "violation_post_code")

PLATE_MIN_COUNT = 3
PLATE_EXCLUDED_COUNTS = (12, 39)
PRECINCT_MIN_COUNT = 300

_KEY_COLUMNS = [
    "registration_state",
    "plate_id",
    "vehicle_make",
    "vehicle_color",
    "violation_precinct",
    "issuer_precinct",
]


def _grouping_id_of(keys: Sequence[str]) -> int:
    """The ``grouping_id()`` value of one grouping set over ``_KEY_COLUMNS``."""
    bits = 0
    for i, col in enumerate(_KEY_COLUMNS):
        if col not in keys:
            bits |= 1 << (len(_KEY_COLUMNS) - 1 - i)
    return bits


def keep_columns_except(df: DataFrame, dropped: Sequence[str]) -> DataFrame:
    """Select every column not named in ``dropped``, in order.

    Names match exactly and case-sensitively; names that are absent are ignored.
    """
    dropped = set(dropped)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in dropped])


def report_columns(tickets: DataFrame) -> DataFrame:
    """The history narrowed to the 25 columns the reports work from."""
    return keep_columns_except(tickets, REPORT_DROPPED_COLUMNS)


def domain_columns(tickets: DataFrame) -> DataFrame:
    """The history narrowed to the 24 columns the value domains work from."""
    return keep_columns_except(tickets, DOMAIN_DROPPED_COLUMNS)


def violation_reports(
    tickets: DataFrame,
    reports: Sequence[str] = tuple(REPORT_KEYS),
    plate_min: int = PLATE_MIN_COUNT,
    plate_excluded: Sequence[int] = PLATE_EXCLUDED_COUNTS,
    precinct_min: int = PRECINCT_MIN_COUNT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rows ``(report, key_1, key_2, ticket_count)`` of the chosen reports.

    ``by`` adds leading grouping columns (such as ``fiscal_year``) to every
    report, which then holds one set of rows per value of them.
    """
    unknown = set(reports) - set(REPORT_KEYS)
    if unknown:
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    by = list(by)
    sets = [[*by, *(F.col(c) for c in REPORT_KEYS[r])] for r in reports]
    grouped = tickets.groupingSets(sets, *by, *_KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.grouping_id().alias("_gid"),
    )
    report = F.lit(None).cast("string")
    key_1 = F.lit(None).cast("string")
    key_2 = F.lit(None).cast("string")
    keep = F.lit(False)
    for name in reports:
        keys = REPORT_KEYS[name]
        hit = F.col("_gid") == _grouping_id_of(keys)
        report = F.when(hit, F.lit(name)).otherwise(report)
        key_1 = F.when(hit, F.col(keys[0]).cast("string")).otherwise(key_1)
        if len(keys) > 1:
            key_2 = F.when(hit, F.col(keys[1]).cast("string")).otherwise(key_2)
        n = F.col("ticket_count")
        if name == "plate":
            rule = (n > plate_min) & ~n.isin(list(plate_excluded))
        elif name in ("violation_precinct", "issuer_precinct"):
            rule = n > precinct_min
        else:
            rule = F.lit(True)
        keep = F.when(hit, rule).otherwise(keep)
    return grouped.where(keep).select(
        *by,
        report.alias("report"),
        key_1.alias("key_1"),
        key_2.alias("key_2"),
        F.col("ticket_count"),
    )


def violation_reports_by_year(tickets: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """The five reports computed separately for each chosen fiscal year.

    The year filter sits directly on the scan, so a history table partitioned by
    ``fiscal_year`` reads only the chosen partitions.
    """
    if years is not None:
        tickets = tickets.where(F.col("fiscal_year").isin([int(y) for y in years]))
    return violation_reports(tickets, by=["fiscal_year"])


def report_preview(tickets: DataFrame, report: str = "state", n: int = 20) -> DataFrame:
    """The first ``n`` rows of one report in a stable order, ranked from 1.

    Order: ticket count descending, then key_1 and key_2 ascending with NULLs
    last (text in code-point order).
    """
    rows = violation_reports(tickets, reports=[report])
    order = [
        F.col("ticket_count").desc(),
        F.col("key_1").asc_nulls_last(),
        F.col("key_2").asc_nulls_last(),
    ]
    return top_k(rows, order, n).select("rank", "key_1", "key_2", "ticket_count")


def violation_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_reports(report_columns(read_history(spark, tables_dir)))


def violation_reports_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_reports_by_year(read_history(spark, tables_dir))


def report_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_preview(read_history(spark, tables_dir))


VIOLATION_REPORTS_SQL = """
SELECT 'state' AS report, registration_state AS key_1, CAST(NULL AS VARCHAR) AS key_2,
       count(*) AS ticket_count
FROM parking_tickets GROUP BY registration_state
UNION ALL
SELECT 'plate', plate_id, NULL, count(*) FROM parking_tickets GROUP BY plate_id
HAVING count(*) > 3 AND count(*) NOT IN (12, 39)
UNION ALL
SELECT 'make_color', vehicle_make, vehicle_color, count(*) FROM parking_tickets
GROUP BY vehicle_make, vehicle_color
UNION ALL
SELECT 'violation_precinct', CAST(violation_precinct AS VARCHAR), NULL, count(*)
FROM parking_tickets GROUP BY violation_precinct HAVING count(*) > 300
UNION ALL
SELECT 'issuer_precinct', CAST(issuer_precinct AS VARCHAR), NULL, count(*)
FROM parking_tickets GROUP BY issuer_precinct HAVING count(*) > 300
"""

VIOLATION_REPORTS_BY_YEAR_SQL = """
SELECT fiscal_year, 'state' AS report, registration_state AS key_1,
       CAST(NULL AS VARCHAR) AS key_2, count(*) AS ticket_count
FROM parking_tickets GROUP BY fiscal_year, registration_state
UNION ALL
SELECT fiscal_year, 'plate', plate_id, NULL, count(*) FROM parking_tickets
GROUP BY fiscal_year, plate_id HAVING count(*) > 3 AND count(*) NOT IN (12, 39)
UNION ALL
SELECT fiscal_year, 'make_color', vehicle_make, vehicle_color, count(*) FROM parking_tickets
GROUP BY fiscal_year, vehicle_make, vehicle_color
UNION ALL
SELECT fiscal_year, 'violation_precinct', CAST(violation_precinct AS VARCHAR), NULL, count(*)
FROM parking_tickets GROUP BY fiscal_year, violation_precinct HAVING count(*) > 300
UNION ALL
SELECT fiscal_year, 'issuer_precinct', CAST(issuer_precinct AS VARCHAR), NULL, count(*)
FROM parking_tickets GROUP BY fiscal_year, issuer_precinct HAVING count(*) > 300
"""

REPORT_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, key_1 ASC NULLS LAST) AS INTEGER) AS rank,
       key_1, CAST(NULL AS VARCHAR) AS key_2, ticket_count
FROM (SELECT registration_state AS key_1, count(*) AS ticket_count
      FROM parking_tickets GROUP BY registration_state)
ORDER BY rank LIMIT 20
"""
