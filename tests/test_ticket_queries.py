"""Ticket history queries against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from curbwatch.operators import reports, ticket_profiles
from tests.oracle import assert_same


@pytest.mark.parametrize("report,sql_keys", [
    ("make_color", "vehicle_make AS key_1, vehicle_color AS key_2"),
    ("plate", "plate_id AS key_1, CAST(NULL AS VARCHAR) AS key_2"),
])
def test_preview_of_other_reports(spark, data_dir, report, sql_keys):
    tables = f"{data_dir}/odd"
    tickets = spark.read.parquet(f"{tables}/parking_tickets.parquet")
    having = "HAVING count(*) > 3 AND count(*) NOT IN (12, 39)" if report == "plate" else ""
    group = "plate_id" if report == "plate" else "vehicle_make, vehicle_color"
    sql = f"""
    SELECT CAST(row_number() OVER (ORDER BY ticket_count DESC, key_1 ASC NULLS LAST, key_2 ASC NULLS LAST)
                AS INTEGER) AS rank, key_1, key_2, ticket_count
    FROM (SELECT {sql_keys}, count(*) AS ticket_count FROM parking_tickets GROUP BY {group} {having})
    ORDER BY rank LIMIT 7
    """
    assert_same(reports.report_preview(tickets, report=report, n=7), sql, tables)


def test_parameters_change_results_as_stated(spark, data_dir):
    tables = f"{data_dir}/odd"
    tickets = spark.read.parquet(f"{tables}/parking_tickets.parquet")
    assert_same(
        ticket_profiles.tickets_by_year_state(tickets, years=[2015, 2017]),
        ticket_profiles.TICKETS_BY_YEAR_STATE_SQL.replace("GROUP BY ALL", "WHERE fiscal_year IN (2015, 2017) GROUP BY ALL"),
        tables,
    )
    assert_same(
        ticket_profiles.plate_state_repeat_offenders(tickets, min_tickets=10),
        ticket_profiles.PLATE_STATE_REPEAT_OFFENDERS_SQL.replace("> 3", "> 10"),
        tables,
    )
    assert_same(
        ticket_profiles.top_plates_per_state(tickets, k=2),
        ticket_profiles.TOP_PLATES_PER_STATE_SQL.replace("rank <= 10", "rank <= 2"),
        tables,
    )
    by_year = reports.violation_reports_by_year(tickets, years=[2016])
    assert_same(
        by_year,
        "SELECT * FROM (" + reports.VIOLATION_REPORTS_BY_YEAR_SQL + ") WHERE fiscal_year = 2016",
        tables,
    )
