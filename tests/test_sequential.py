"""Sliced previous/next/carry-forward operators against a plain ordered scan in pandas."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from dockpulse.operators import sequential as seq

T0 = dt.datetime(2026, 6, 1, 7, 30, tzinfo=dt.timezone.utc)


def _rows(seed: int = 3):
    # Made-up readings: one hot station spanning many seconds, sparse ones, equal publish times and NULLs.
    rnd = random.Random(seed)
    rows, mid = [], 0
    for station, n in (("hot", 600), ("a", 15), ("b", 3), ("c", 1)):
        for _ in range(n):
            mid += 1
            ms = rnd.choice([rnd.randint(0, 120_000), 5_000, 5_000])
            value = None if rnd.random() < 0.1 else rnd.randint(-2, 30)
            rows.append((station, mid, T0 + dt.timedelta(milliseconds=ms), value))
    return rows


def test_neighbors_match_ordered_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "station_id string, message_id long, publish_time timestamp, available_bikes int")
    pdf = pd.DataFrame(rows, columns=["station_id", "message_id", "publish_time", "available_bikes"])
    pdf = pdf.sort_values(["station_id", "publish_time", "message_id"]).reset_index(drop=True)
    g = pdf.groupby("station_id")
    pdf["prev"] = g.available_bikes.shift(1)
    pdf["prev_exists"] = g.cumcount() > 0
    pdf["next_time"] = g.publish_time.shift(-1)

    prev = seq.with_neighbor(df, ["available_bikes"]).toPandas().set_index("message_id").sort_index()
    nxt = seq.with_neighbor(df, ["publish_time"], direction="next", prefix="next_").toPandas().set_index("message_id").sort_index()
    want = pdf.set_index("message_id").sort_index()

    assert (prev.prev_exists == want.prev_exists).all()
    same_prev = (prev.prev_available_bikes == want.prev) | (prev.prev_available_bikes.isna() & want.prev.isna())
    assert same_prev.all()
    got_next = pd.to_datetime(nxt.next_publish_time, utc=True)
    want_next = pd.to_datetime(want.next_time, utc=True)
    assert ((got_next == want_next) | (got_next.isna() & want_next.isna())).all()
