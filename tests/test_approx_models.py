"""Approximate summaries within their error bounds; k-means equal to a plain Lloyd's iteration."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from dockpulse.operators import clusters, forecast
from dockpulse.plans import models, readings, reports


def _valid(spark, folder) -> pd.DataFrame:
    v = readings.valid_readings(spark, folder).toPandas()
    v["minute"] = pd.to_datetime(v.publish_time, utc=True).dt.floor("min")
    return v


def test_approximate_summaries_within_bounds(spark, mid_dir):
    v = _valid(spark, mid_dir)
    distinct = reports.approx_distinct_stations_per_minute(spark, mid_dir).toPandas()
    distinct["minute"] = pd.to_datetime(distinct.minute_start, utc=True)
    exact = v.groupby("minute").station_id.nunique()
    for _, r in distinct.iterrows():
        e = exact[r.minute]
        assert (r.stations_estimate == e) if e < 10 else abs(r.stations_estimate - e) <= 0.05 * e

    q = reports.approx_availability_quantiles(spark, mid_dir).toPandas().set_index("station_id")
    for sid, g in v.groupby("station_id"):
        x, n = g.available_bikes.to_numpy(), len(g)
        assert q.loc[sid, "readings"] == n
        for col, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            val = q.loc[sid, col]
            assert (x < val).sum() <= p * n + 0.01 * n and (x <= val).sum() >= p * n - 0.01 * n

    heavy = reports.approx_heavy_stations(spark, mid_dir).toPandas().set_index("station_id")
    counts, n = v.station_id.value_counts(), len(v)
    assert set(counts[counts >= 0.01 * n].index) <= set(heavy.index)
    assert (counts.reindex(heavy.index) >= 0.009 * n).all()
    assert (abs(heavy.messages_estimate - counts.reindex(heavy.index)) <= 0.001 * n).all()


def test_kmeans_matches_lloyd(spark, mid_dir):
    prof = clusters.fill_profiles(readings.valid_readings(spark, mid_dir), models.PROFILE_START, models.PROFILE_MINUTES)
    p = prof.toPandas()
    p = p.iloc[sorted(range(len(p)), key=lambda i: p.station_id.iloc[i].encode())].reset_index(drop=True)
    x = p[[f"f{i}" for i in range(15)]].to_numpy()
    k = min(4, len(x))
    centers = x[:k].copy()
    assign = None
    for _ in range(50):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        centers = np.array([x[assign == c].mean(axis=0) if (assign == c).any() else centers[c] for c in range(k)])
    got = models.station_usage_clusters(spark, mid_dir).toPandas().set_index("station_id")
    assert len(got) == len(p)
    assert (got.loc[p.station_id, "cluster"].to_numpy() == assign).all()
    dist = np.sqrt(((x - centers[assign]) ** 2).sum(axis=1))
    assert np.allclose(got.loc[p.station_id, "distance"].to_numpy(), dist)


def test_fill_of_the_greatest_counts(spark):
    # Made-up reading with as many docks as an integer holds.
    at = dt.datetime(2026, 6, 1, 7, 30, 5, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame([("A", at, 2**31 - 1, 2**31 - 1)], "station_id string, publish_time timestamp, available_bikes int, available_docks int")
    assert clusters.fill_profiles(readings, at.replace(second=0), 1).first().f0 == 0.5


def test_second_grid_carries_readings_forward_and_reads_them_once(spark, tmp_path):
    # Made-up readings: two in one second, a gap, and one after the cutoff.
    start = dt.datetime(2026, 6, 1, 7, 30, tzinfo=dt.timezone.utc)
    rows = [(1, "A", 0.2, 5), (2, "A", 0.7, 6), (3, "A", 3.0, 7), (4, "B", 4.5, 1), (5, "A", 6.0, 9)]
    data = [(i, s, start + dt.timedelta(seconds=at), bikes, 3) for i, s, at, bikes in rows]
    schema = "message_id long, station_id string, publish_time timestamp, available_bikes int, available_docks int"
    spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/readings")
    grid = forecast.second_grid(spark.read.parquet(f"{tmp_path}/readings"), start + dt.timedelta(seconds=6))
    assert grid._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = sorted((r.station_id, r.second.second, r._r.available_bikes) for r in grid.collect())
    assert got == [("A", 0, 6), ("A", 1, 6), ("A", 2, 6), ("A", 3, 7), ("A", 4, 7), ("A", 5, 7), ("B", 4, 1), ("B", 5, 1)]


def _truth(spark, folder):
    v = readings.valid_readings(spark, folder).toPandas()
    v["publish_time"] = pd.to_datetime(v.publish_time, utc=True)
    v = v.sort_values(["publish_time", "message_id"])
    cut, tgt = pd.Timestamp(models.CUTOFF), pd.Timestamp(models.CUTOFF) + pd.Timedelta(minutes=2)
    last = v[v.publish_time < cut].groupby("station_id").tail(1).set_index("station_id").available_bikes
    at_target = v[v.publish_time <= tgt].groupby("station_id").tail(1).set_index("station_id")
    scored = at_target[at_target.publish_time > cut].available_bikes
    common = scored.index.intersection(last.index)
    return last[common], scored[common]


def test_forecast_beats_persistence_on_held_out_readings(spark, mid_dir):
    last, truth = _truth(spark, mid_dir)
    pred = models.availability_forecast(spark, mid_dir).toPandas().set_index("station_id").predicted_available_bikes
    assert set(last.index) <= set(pred.index)
    mae = (pred[truth.index] - truth).abs().mean()
    persistence = (last - truth).abs().mean()
    assert mae <= 1.1 * persistence


def test_empty_risk_ranks_held_out_outcomes(spark, mid_dir):
    _, truth = _truth(spark, mid_dir)
    p = models.empty_station_risk_model(spark, mid_dir).toPandas().set_index("station_id").p_empty
    assert ((p >= 0) & (p <= 1)).all()
    y = (truth <= 0).astype(int)
    s = p[truth.index]
    if y.nunique() == 2:
        pos, neg = s[y == 1].to_numpy(), s[y == 0].to_numpy()
        auc = ((pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean())
        assert auc >= 0.75
    else:
        assert ((s - y) ** 2).mean() <= 0.1
