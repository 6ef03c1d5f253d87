"""Planning jobs against plain Python over small made-up rows, and laws over the landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median

import pytest
from frames import diff, duck
from pyspark.sql import functions as F

from dockpulse.operators import planning as plan
from dockpulse.plans import planning, reports
from dockpulse.plans import reference_sql_planning as ref

DAY = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_moves_pair_numbered_bikes(spark):
    gaps = [(1, 10, -5), (1, 11, -3), (1, 12, 4), (1, 13, 2), (1, 14, 0), (None, 20, -1), (None, 21, 9), (3, 30, 7)]
    expected = defaultdict(int)
    for region in {r for r, _, _ in gaps}:
        line = lambda sign: [s for _, s, g in sorted((-abs(g), s, g) for r, s, g in gaps if r == region and g * sign > 0) for _ in range(abs(g))]
        for a, b in zip(line(-1), line(1)):
            expected[region, a, b] += 1
    found = plan.rebalancing_moves(spark.createDataFrame(gaps, "region_id long, station_id long, gap long")).collect()
    assert {tuple(r)[:3]: r.bikes for r in found} == expected


def test_usual_availability_weighs_days_alike(spark):
    past = [("a", DAY + dt.timedelta(days=d, hours=h, minutes=m), (d * 7 + m) % 11) for d in range(6) for h in (0, 8) for m in range(d + 1)]
    live = [("a", DAY + dt.timedelta(days=30, hours=8), 4), ("b", DAY, 1)]
    schema = "station_id string, publish_time timestamp, available_bikes int"
    usual = median(mean(b for _, t, b in past if t.hour == 8 and (t - DAY).days == d) for d in range(6))
    rows = {r.station_id: r for r in plan.availability_against_usual(spark.createDataFrame(live, schema), spark.createDataFrame(past, schema)).collect()}
    assert (rows["a"].past_days, rows["b"].past_days, rows["b"].difference) == (6, 0, None)
    assert math.isclose(rows["a"].usual_available_bikes, usual) and math.isclose(rows["a"].difference, 4 - usual)


def test_laws_over_the_landed_tables(spark, small_dir):
    traffic = spark.read.parquet(f"{small_dir}/traffic_readings.parquet").dropDuplicates(["reading_id"])
    hours = planning.load_traffic_congestion(spark, small_dir)
    total = hours.agg(F.sum("readings"), F.min("congestion"), F.max("congestion")).first()
    assert total[0] == traffic.filter(plan.reading_fault().isNull()).count() and 0 <= total[1] <= total[2] <= 1
    collisions = duck(small_dir).execute(f"""
        select count(*) from '{small_dir}/accident_reports.parquet'
        where occurred_at is not null and abs(lat) <= 90 and abs(lon) <= 180 and not (lat = 0 and lon = 0)
          and len(list_filter(parties, lambda p: lower(trim(p)) = 'bicycle')) > 0""").fetchone()[0]
    areas = planning.collision_conditions_by_area(spark, small_dir)
    assert areas.agg(F.sum("bicycle_collisions")).first()[0] == collisions
    needs = reports.rebalancing_needs_by_region(spark, small_dir).select(F.sum(F.least("surplus", "deficit"))).first()[0]
    assert planning.rebalancing_moves(spark, small_dir).agg(F.coalesce(F.sum("bikes"), F.lit(0))).first()[0] == needs
    assert planning.station_daily_profile(spark, small_dir).filter("days < 1 or hour_of_day not between 0 and 23").count() == 0


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_accidents_match_reference_sql(spark, request, folder_fixture, tmp_path):
    folder = request.getfixturevalue(folder_fixture)
    history = duck(folder).execute(ref.ACCIDENT_HISTORY).df()
    assert diff(planning.load_accident_history(spark, folder).toPandas(), history) == []
    near = duck(folder).execute(ref.COLLISIONS_NEAR_STATIONS).df()
    assert near.bicycle_collisions.sum() > 0
    assert diff(planning.collisions_near_stations(spark, folder).toPandas(), near, tol=1e-6) == []
    for _ in range(2):  # the second run adds nothing
        table = planning.load_accidents_job(spark, folder, f"{tmp_path}/history", f"{tmp_path}/rejects")
    assert table.count() == len(history)
    assert table.count() + spark.read.parquet(f"{tmp_path}/rejects").count() == spark.read.parquet(f"{folder}/accident_reports.parquet").count()


def test_collisions_across_the_date_line_and_at_the_pole(spark):
    """Made-up places: both stations have one collision just beyond a border of longitudes."""
    stations = spark.createDataFrame([(1, 0.0, 179.9999), (2, 89.9999, 10.0), (3, 10.0, 10.0), (4, None, 1.0)], "station_id long, lat double, lon double")
    hits = [(0.0, -179.9999, "fatal", True), (89.9999, -170.0, None, True), (10.0, 10.0, "minor", False), (10.003, 10.0, "minor", True)]
    history = spark.createDataFrame(hits, "lat double, lon double, severity string, bicycle boolean")
    found = {r.station_id: (r.bicycle_collisions, r.severe_collisions) for r in plan.collisions_near_stations(stations, history, 250.0).collect()}
    assert found == {1: (1, 1), 2: (1, 0), 3: (0, 0)}
