"""Physical plan shapes: pruned scans, pushed filters, one shuffle, no Python on hot paths."""

from __future__ import annotations

import pytest

from curbwatch.operators import messages, reports, ticket_profiles
from curbwatch.plans import history
from curbwatch.sources import ticket_files


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_scan_once_and_shuffle_once(spark, data_dir):
    plan = plan_of(reports.violation_reports_job(spark, f"{data_dir}/sf0.01"))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan
    assert "plate_id" in plan and "summons_number" not in plan


def test_year_filter_reaches_the_scan(spark, data_dir):
    tickets = spark.read.parquet(f"{data_dir}/sf0.01/parking_tickets.parquet")
    plan = plan_of(ticket_profiles.tickets_by_year_state(tickets, years=[2015, 2016]))
    assert "PushedFilters: [In(fiscal_year, [2015,2016])]" in plan


def test_year_filter_prunes_partitions(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/ticket_csv_lines.parquet")
    stored = history.load_ticket_lines(spark, lines, scratch)
    plan = plan_of(reports.violation_reports_by_year(stored, years=[2015]))
    assert "PartitionFilters: [isnotnull(fiscal_year" in plan and "(fiscal_year#" in plan


@pytest.mark.parametrize(
    "job",
    [ticket_profiles.top_plates_per_state_job, ticket_profiles.top_streets_per_precinct_job,
     messages.latest_alerts_per_drone_job, messages.drone_alert_sessions_job, messages.drone_idle_gaps_job],
)
def test_per_group_orderings_never_use_one_partition(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.01"))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [reports.violation_reports_job,
     messages.drone_daily_activity_job, messages.malformed_message_quarantine_job,
     history.ticket_history_load_job],
)
def test_no_python_evaluation(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_splits_each_message_once(spark, data_dir):
    plan = plan_of(messages.drone_daily_activity_job(spark, f"{data_dir}/sf0.01"))
    assert plan.count("split(value") == 1


def test_csv_parse_once_per_line(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/ticket_csv_lines.parquet")
    plan = plan_of(ticket_files.parse_ticket_lines(lines))
    assert plan.count("from_csv(") == 1


def test_work_root_follows_the_session_setting(spark):
    from curbwatch.session import new_work_dir, work_root

    root = work_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert new_work_dir(spark, "x").startswith(root + "/x-")
    assert spark.sparkContext.getCheckpointDir() is not None


def _all_jobs():
    import importlib
    import pkgutil

    import curbwatch

    jobs = {}
    for info in pkgutil.walk_packages(curbwatch.__path__, "curbwatch."):
        if info.name.endswith("__main__"):
            continue
        module = importlib.import_module(info.name)
        for name, value in vars(module).items():
            if name.endswith("_job") and not name.startswith("_") and callable(value):
                jobs[f"{info.name}.{name}"] = value
    return jobs


@pytest.mark.parametrize("name", sorted(_all_jobs()))
def test_no_job_evaluates_python(spark, data_dir, name):
    df = _all_jobs()[name](spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan
