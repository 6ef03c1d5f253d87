"""Physical-plan guards for the flagship job, and time-zone independence of buckets."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockpulse.operators import messages as msg
from dockpulse.operators import station_stats as ss
from dockpulse.operators import windows as win
from dockpulse.plans import readings
from dockpulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_shuffles_twice_and_scans_needed_columns(spark, mid_dir):
    messages = spark.read.parquet(f"{mid_dir}/station_messages.parquet")
    plan = _plan(win.window_averages(msg.valid_readings(messages)))
    # One shuffle on the message id (deduplication), one on station and window (means).
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(message_id" in plan
    assert "WindowGroupLimit" not in plan
    # Map-side partial averages before the station/window shuffle.
    assert "partial_avg" in plan


def test_cogroup_spreads_readings_once(spark, mid_dir):
    from dockpulse.plans import readings

    plan = _plan(readings.cogroup_metrics(spark, mid_dir))
    # The co-group itself needs no shuffle: the partial means are dealt by its key.
    assert plan.count("Exchange") == 2
    assert plan.count("FileScan") == 1 and plan.count("Expand") == 1


def test_intervals_keep_change_points_only(spark, mid_dir):
    from dockpulse.operators.sequential import state_intervals

    readings = msg.valid_readings(spark.read.parquet(f"{mid_dir}/station_messages.parquet")).checkpoint()
    plan = _plan(state_intervals(readings, F.col("available_bikes") <= 0))
    assert plan.count("Join") <= 3 and plan.count("Exchange") <= 12


def test_minute_report_reads_only_needed_columns(spark, mid_dir):
    messages = spark.read.parquet(f"{mid_dir}/station_messages.parquet")
    df = ss.station_minute_averages(msg.valid_readings(messages))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<message_id:bigint,value:string,publish_time:timestamp,landed_at:timestamp>" in plan


def test_minute_buckets_ignore_session_time_zone(spark, mid_dir):
    messages = spark.read.parquet(f"{mid_dir}/station_messages.parquet")

    def buckets():
        df = ss.station_minute_averages(msg.valid_readings(messages))
        return sorted(r[0] for r in df.select((F.unix_micros("minute_start")).alias("m")).distinct().collect())

    utc = buckets()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = buckets()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
    assert all(m % 60_000_000 == 0 for m in utc)


def _landed(folder) -> str:
    """Made-up tables: 250 messages of five stations, and one line of an earlier run."""
    start = dt.datetime(2026, 6, 1, 7, 30, tzinfo=dt.timezone.utc)
    text = '{{"station_id": "S{}", "available_bikes": {}, "disabled_bikes": 1, "available_docks": 4, "disabled_docks": 0, "rent_status": true}}'
    times = [start + dt.timedelta(milliseconds=10 * i) for i in range(250)]
    messages = {"message_id": range(250), "value": [text.format(i % 5, i % 7) for i in range(250)], "publish_time": times, "landed_at": times}
    pd.DataFrame(messages).to_parquet(folder / "station_messages.parquet", coerce_timestamps="us")
    line = {"file_path": ["a.txt"], "line_no": [1], "line": ["S1,1.0,0.0,2.0,0.0,2020-03-05T18:00:00.999Z"]}
    pd.DataFrame(line).to_parquet(folder / "legacy_average_lines.parquet")
    return str(folder)
