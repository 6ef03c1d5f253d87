"""Streaming jobs on small made-up message files, run to completion across restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

import pandas as pd
from pyspark.sql import functions as F
from dockpulse.streaming import jobs, lateness

T0 = dt.datetime(2020, 3, 5, 18, 0, 0, tzinfo=dt.timezone.utc)
_ids = iter(range(1, 10_000))


def _message(station: str, count: int) -> str:
    # Made-up station reading for the test.
    return json.dumps({
        "station_id": station, "available_key_id": False, "available_bikes": count, "disabled_bikes": count,
        "available_docks": count, "disabled_docks": count, "rent_status": True, "last_reported": 0,
    })


def _land(spark, folder: str, rows, n: int) -> None:
    data = [(next(_ids), _message(s, c), T0 + dt.timedelta(milliseconds=ms), T0 + dt.timedelta(seconds=n)) for s, ms, c in rows]
    df = spark.createDataFrame(data, "message_id long, value string, publish_time timestamp, landed_at timestamp")
    staging = f"{folder}-staging-{n}"
    df.coalesce(1).write.parquet(staging)
    src = glob.glob(f"{staging}/*.parquet")[0]
    dst = f"{folder}/part-{n:03d}.parquet"
    os.makedirs(folder, exist_ok=True)
    os.replace(src, dst)
    os.utime(dst, (1_700_000_000 + n, 1_700_000_000 + n))


def test_ingest_publishes_each_document_once(spark, tmp_path):
    from dockpulse.streaming.ingest import ingest_job

    # Made-up status document with two stations.
    body = json.dumps({"last_updated": 1, "data": {"stations": [
        {"station_id": "304", "num_bikes_available": 21, "num_bikes_disabled": 2, "num_docks_available": 10,
         "num_docks_disabled": 0, "is_renting": 1, "last_reported": 5, "eightd_has_available_keys": True},
        {"station_id": 72, "num_bikes_available": 5, "num_bikes_disabled": 0, "num_docks_available": 30,
         "num_docks_disabled": 4, "is_renting": 0, "last_reported": 6},
    ]}})
    src, log, rej, ckpt = (str(tmp_path / p) for p in ("docs", "log", "rej", "ckpt"))

    def land(n, status):
        df = spark.createDataFrame([(n, 1, T0, status, body)], "snapshot_id long, cycle_id long, fetched_at timestamp, http_status int, body string")
        staging = f"{src}-staging-{n}"
        df.coalesce(1).write.parquet(staging)
        os.makedirs(src, exist_ok=True)
        os.replace(glob.glob(f"{staging}/*.parquet")[0], f"{src}/doc-{n}.parquet")

    land(1, 200)
    ingest_job(spark, src, log, rej, ckpt)
    ingest_job(spark, src, log, rej, ckpt)
    assert spark.read.parquet(log).count() == 2
    land(2, 503)
    land(3, 200)
    ingest_job(spark, src, log, rej, ckpt)
    assert spark.read.parquet(log).count() == 4
    assert [r.reason for r in spark.read.parquet(rej).collect()] == ["http_status"]


def test_late_readings_are_found_and_counted(spark):
    from pyspark.sql import Observation

    at = lambda s: T0 + dt.timedelta(seconds=s)
    # Made-up messages (id, published, landed); the third misses windows that ended by second 15.
    rows = [(1, at(0), at(1)), (2, at(20), at(21)), (3, at(12.5), at(22)), (4, at(30), at(22)), (5, at(19), at(4000))]
    valid = spark.createDataFrame([(i, "A", p, land) for i, p, land in rows], "message_id long, station_id string, publish_time timestamp, landed_at timestamp")
    metric = Observation("late")
    got = sorted((r.message_id, (r.window_start - T0.replace(tzinfo=None)).total_seconds()) for r in lateness.late_window_pairs(valid, metric=metric).collect())
    assert got == [(3, 8), (3, 9), (3, 10), (5, 15), (5, 16), (5, 17), (5, 18), (5, 19)]
    assert metric.get == {"windows_missed": 8}


def test_bikes_in_use_ignores_new_stations_and_outages(spark):
    from dockpulse.operators.station_stats import bikes_in_use_estimate

    # Made-up readings: (station, second, bikes, docks); B starts late, A reports an outage at second 4.
    rows = [("1", 0, 10, 5), ("1", 2, 7, 8), ("2", 3, 20, 0), ("1", 4, 0, 0), ("2", 3601, 21, 0), ("1", 3602, 8, 7)]
    readings = spark.createDataFrame(
        [(n, s, T0 + dt.timedelta(seconds=t), b, 0, d, 0) for n, (s, t, b, d) in enumerate(rows)],
        "message_id long, station_id string, publish_time timestamp, available_bikes int, disabled_bikes int, available_docks int, disabled_docks int",
    )
    stations = spark.createDataFrame([(1, 15), (2, 20)], "station_id long, capacity long")
    out = bikes_in_use_estimate(readings, stations).orderBy("second_start").collect()
    assert len(out) == 3603
    assert [(out[i].stations_reporting, out[i].docked_bikes, out[i].bikes_in_use) for i in (0, 1, 2, 4, 3601, 3602)] == [
        (1, 10, 0), (1, 10, 0), (1, 7, 3), (2, 27, 3), (2, 27, 3), (2, 28, 2)
    ]


def _land_readings(spark, folder: str, n: int, *files: list[tuple]) -> None:
    """Files that land together: made-up readings as (message id, station, bikes, landing second)."""
    for i, rows in enumerate(files):
        data = [(m, _message(s, c), T0, T0 + dt.timedelta(seconds=at)) for m, s, c, at in rows]
        df = spark.createDataFrame(data, "message_id long, value string, publish_time timestamp, landed_at timestamp")
        df.coalesce(1).write.parquet(f"{folder}-staging-{n}-{i}")
        os.makedirs(folder, exist_ok=True)
        os.replace(glob.glob(f"{folder}-staging-{n}-{i}/*.parquet")[0], f"{folder}/part-{n}-{i}.parquet")
        os.utime(f"{folder}/part-{n}-{i}.parquet", (1_700_000_000 + n, 1_700_000_000 + n))


def test_first_of_the_copies_in_one_batch_counts(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / p) for p in ("log", "out", "ckpt"))
    again = [(m, "A", m, 100 + m) for m in range(50)]
    _land_readings(spark, src, 1, again, [(m, s, c, at - 100) for m, s, c, at in again], again)
    once = jobs.deduplicated_stream(jobs.read_message_stream(spark, src))
    jobs.run_to_completion(once.writeStream.format("parquet").option("path", out), ckpt, spark, jobs.STATE_ON_DISK)
    got = spark.read.parquet(out).select("message_id", F.unix_seconds("landed_at") - int(T0.timestamp())).collect()
    assert sorted(map(tuple, got)) == [(m, m) for m in range(50)]


def test_station_averages_and_alerts_go_on_from_batch_to_batch(spark, tmp_path):
    src = str(tmp_path / "log")
    ewma = lambda: jobs.station_ewma_job(jobs.read_message_stream(spark, src, 1), str(tmp_path / "ewma"), str(tmp_path / "ckpt1"))
    alerts = lambda: jobs.empty_alert_job(jobs.read_message_stream(spark, src, 1), *(str(tmp_path / p) for p in ("alerts", "state", "ckpt2")))
    _land_readings(spark, src, 1, [(3, "A", 0, 3), (1, "A", 5, 1), (2, "B", 2, 2)])
    _land_readings(spark, src, 2, [(4, "B", 0, 4), (1, "A", 5, 5), (5, "A", 0, 6)])
    for _ in range(2):  # the second run finds nothing new
        assert {r.station_id: (round(r.ewma_available_bikes, 9), r.readings) for r in ewma().collect()} == {"A": (3.2, 3), "B": (1.6, 2)}
        assert sorted((r.message_id, r.previous_available_bikes) for r in alerts().collect()) == [(3, 5), (4, 2)]
    _land_readings(spark, src, 3, [(7, "A", 0, 8), (6, "A", 10, 7)])
    found = {r.station_id: (round(r.ewma_available_bikes, 9), r.readings, r.last_landed_at.second) for r in ewma().collect()}
    assert found == {"A": (3.648, 5, 8), "B": (1.6, 2, 4)}
    assert sorted((r.message_id, r.previous_available_bikes) for r in alerts().collect()) == [(3, 5), (4, 2), (7, 10)]
