"""Approximate summaries within their bounds, graph components, and learned jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from curbwatch.functions import sql_parts as sq
from curbwatch.operators import approx, graph, learning, messages, observations
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_plates_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in approx.approx_distinct_plates_by_state_job(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT registration_state, count(DISTINCT plate_id) FROM parking_tickets "
        "WHERE plate_id IS NOT NULL GROUP BY ALL").fetchall())
    assert got.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(approx.approx_plate_heavy_hitters_job(spark, tables), approx.APPROX_PLATE_HEAVY_HITTERS_SQL, tables)


def _rank_ok(values: list[int], v, q: float) -> bool:
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo <= hi and min(abs(r - target) for r in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_violation_time_quantiles_within_rank_bound(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = approx.approx_violation_time_quantiles_job(spark, tables).collect()
    rows = duck(tables).execute(
        f"SELECT violation_precinct, {sq.clock_minute('violation_time')} AS m FROM parking_tickets "
        "WHERE violation_precinct IS NOT NULL AND m IS NOT NULL").fetchall()
    by = {}
    for p, m in rows:
        by.setdefault(p, []).append(m)
    assert {r.violation_precinct for r in got} == set(by)
    for r in got:
        values = by[r.violation_precinct]
        assert r.rows == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p90, 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alert_delay_quantiles(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = messages.alert_delivery_delay_quantiles_job(spark, tables).collect()
    rows = duck(tables).execute(
        f"SELECT message_type, date_diff('microsecond', event_time, received_at) / 1e6 FROM {sq.UNIQUE_DECODED_MESSAGES} "
        "WHERE is_valid AND event_time IS NOT NULL AND message_type IN ('imageNotClear', 'lowBattery')").fetchall()
    by = {}
    for t, d in rows:
        by.setdefault(t, []).append(d)
    assert {r.message_type for r in got} == set(by)
    for r in got:
        values = by[r.message_type]
        assert r.alerts == len(values) and math.isclose(r.max_delay, max(values))
        assert _rank_ok(values, r.p50_delay, 0.5) and _rank_ok(values, r.p95_delay, 0.95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_locations_per_drone(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in messages.approx_distinct_locations_per_drone_job(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        f"SELECT drone_no, count(DISTINCT location) FROM {sq.USABLE_MESSAGES} WHERE location <> '' GROUP BY ALL"
    ).fetchall())
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_precinct_components(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    assert_same(graph.precinct_link_components_job(spark, tables), graph.PRECINCT_LINK_COMPONENTS_SQL, tables)


def test_components_of_a_chain_and_an_island(spark):
    # Made-up tickets: 5-3, 3-9 and 9-7 chain; 20 only ever links to itself.
    rows = [(5, 3), (3, 9), (9, 7), (20, 20), (None, 4), (11, None)]
    df = spark.createDataFrame(rows, "violation_precinct int, issuer_precinct int")
    got = dict((r.precinct, r.component) for r in graph.precinct_link_components(df).collect())
    assert got == {3: 3, 5: 3, 7: 3, 9: 3, 20: 20, 4: 4, 11: 11}


@pytest.mark.parametrize("name", ["drone_message_publish", "image_run_counts", "observation_type_daily_counts"])
@pytest.mark.parametrize("folder", FOLDERS)
def test_observation_jobs(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    job = getattr(observations, f"{name}_job")
    assert_same(job(spark, tables), getattr(observations, f"{name.upper()}_SQL"), tables)


def test_code_imputation_held_out_accuracy(spark, data_dir):
    tickets = spark.read.parquet(f"{data_dir}/sf0.01/parking_tickets.parquet")
    known = tickets.where(F.col("violation_code").rlike(r"^[1-9][0-9]?\z"))
    train, test = known.randomSplit([0.8, 0.2], seed=3)
    model = learning.code_imputation_model(train)
    scored = learning.predict_codes(model, test)
    accuracy = scored.select(F.avg((F.col("predicted_code") == F.col("violation_code")).cast("double"))).first()[0]
    majority = known.groupBy("violation_code").count().agg(F.max("count")).first()[0] / known.count()
    assert accuracy > 0.8 and accuracy > majority


def test_code_imputation_covers_missing_codes(spark, data_dir):
    tables = f"{data_dir}/odd"
    out = learning.violation_code_imputation_job(spark, tables)
    n_missing = duck(tables).execute(
        "SELECT count(*) FROM parking_tickets WHERE violation_code IS NULL "
        "OR NOT regexp_full_match(violation_code, '[1-9][0-9]?')").fetchall()[0][0]
    assert out.count() == n_missing
    assert out.where(F.col("predicted_code").isNull()).count() == 0


def test_geo_clusters_cover_every_located_ticket(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    clusters = learning.ticket_geo_clusters_job(spark, tables).collect()
    located = learning.ticket_coordinates(spark.read.parquet(f"{tables}/parking_tickets.parquet")).count()
    assert sum(c.tickets for c in clusters) == located
    assert 1 <= len(clusters) <= 8


def test_alert_forecast_beats_zero_baseline(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.01/drone_messages.parquet")
    daily = learning.daily_alerts(records).cache()
    last = daily.select(F.max("day")).first()[0]
    held_out_day = last
    history = daily.where(F.col("day") < held_out_day)
    forecast = learning.forecast_from_daily(history, held_out_day - dt.timedelta(days=1))
    actual = daily.where(F.col("day") == held_out_day).select("drone_id", F.col("alerts").alias("actual"))
    joined = forecast.join(actual, "drone_id", "left").fillna({"actual": 0})
    err = joined.select(F.avg(F.abs(F.col("forecast_alerts") - F.col("actual")))).first()[0]
    zero = joined.select(F.avg(F.col("actual").cast("double"))).first()[0]
    assert err <= zero


def test_small_distinct_counts_are_within_five_percent(spark):
    rows = spark.range(75_000).selectExpr("cast(id % 5000 as string) registration_state", "cast(id as string) plate_id")
    off = approx.approx_distinct_plates_by_state(rows).where("abs(distinct_plates - 15) > 0.05 * 15")
    assert off.isEmpty()
