"""Sliding windows and means: golden rows, laws, and the whole log against the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import diff, duck

from dockpulse.operators import windows as win
from dockpulse.plans import readings
from dockpulse.plans import reference_sql as ref

T0 = dt.datetime(2020, 3, 5, 18, 0, 0, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    data = [
        (i, sid, T0 + dt.timedelta(milliseconds=ms), ab, db, ad, dd) for i, (sid, ms, ab, db, ad, dd) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "message_id long, station_id string, publish_time timestamp, available_bikes int, disabled_bikes int, available_docks int, disabled_docks int",
    )


GOLDEN_INPUT = [
    ("304", 0, 21, 2, 10, 0),
    ("304", 1500, 20, 2, 11, 0),
    ("304", 5000, 16, 3, 13, 1),
    ("72", 4999, 5, 0, 30, 4),
]
GOLDEN_LINES = {
    ("304", 21.0, 2.0, 10.0, 0.0, "2020-03-05T18:00:00.999Z"),
    ("304", 20.5, 2.0, 10.5, 0.0, "2020-03-05T18:00:01.999Z"),
    ("304", 20.5, 2.0, 10.5, 0.0, "2020-03-05T18:00:02.999Z"),
    ("304", 20.5, 2.0, 10.5, 0.0, "2020-03-05T18:00:03.999Z"),
    ("304", 20.5, 2.0, 10.5, 0.0, "2020-03-05T18:00:04.999Z"),
    ("304", 18.0, 2.5, 12.0, 0.5, "2020-03-05T18:00:05.999Z"),
    ("304", 16.0, 3.0, 13.0, 1.0, "2020-03-05T18:00:06.999Z"),
    ("304", 16.0, 3.0, 13.0, 1.0, "2020-03-05T18:00:07.999Z"),
    ("304", 16.0, 3.0, 13.0, 1.0, "2020-03-05T18:00:08.999Z"),
    ("304", 16.0, 3.0, 13.0, 1.0, "2020-03-05T18:00:09.999Z"),
    ("72", 5.0, 0.0, 30.0, 4.0, "2020-03-05T18:00:04.999Z"),
    ("72", 5.0, 0.0, 30.0, 4.0, "2020-03-05T18:00:05.999Z"),
    ("72", 5.0, 0.0, 30.0, 4.0, "2020-03-05T18:00:06.999Z"),
    ("72", 5.0, 0.0, 30.0, 4.0, "2020-03-05T18:00:07.999Z"),
    ("72", 5.0, 0.0, 30.0, 4.0, "2020-03-05T18:00:08.999Z"),
}


def test_golden_windows(spark):
    out = win.window_averages(_readings(spark, GOLDEN_INPUT)).collect()
    got = {(r.station_id, r.avg_available_bikes, r.avg_disabled_bikes, r.avg_available_docks, r.avg_disabled_docks, r.window_ts) for r in out}
    assert got == GOLDEN_LINES


def test_five_windows_per_reading(spark):
    out = win.sliding_window_assignment(_readings(spark, GOLDEN_INPUT)).toPandas()
    assert out.groupby("message_id").size().tolist() == [5, 5, 5, 5]
    for _, g in out.groupby("message_id"):
        starts = sorted(g.window_start)
        assert all((b - a).total_seconds() == 1 for a, b in zip(starts, starts[1:]))


def test_label_ignores_session_time_zone(spark):
    df = _readings(spark, GOLDEN_INPUT[:1])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        labels = {r.window_ts for r in win.window_averages(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "2020-03-05T18:00:00.999Z" in labels


def test_cogroup_equals_single_aggregate(spark):
    df = _readings(spark, GOLDEN_INPUT)
    sides = {f"avg_{m}": win.metric_means(df, (m,)) for m in ("available_bikes", "disabled_bikes", "available_docks", "disabled_docks")}
    co = win.cogroup_metrics(sides).select(*win.RESULT_COLUMNS).toPandas()
    one = win.window_averages(df).toPandas()
    assert diff(co, one) == []
    # A key missing from one side keeps its row with that mean NULL.
    sides["avg_available_docks"] = sides["avg_available_docks"].filter("station_id <> '72'")
    partial = win.cogroup_metrics(sides).toPandas()
    assert len(partial) == 15
    assert partial.loc[partial.station_id == "72", "avg_available_docks"].isna().all()
    with pytest.raises(Exception):
        win.cogroup_metrics(sides, strict=True).collect()


def test_drop_null_keys(spark):
    df = spark.createDataFrame([("a", T0), (None, T0), ("", T0), ("b", None)], "station_id string, window_start timestamp")
    assert sorted(r.station_id for r in win.drop_null_keys(df).collect()) == ["", "a"]


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_window_means_match_reference_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    assert diff(readings.station_window_averages_backfill(spark, folder).toPandas(), con.execute(ref.STATION_WINDOW_MEANS).df()) == []
    assert diff(readings.avg_disabled_docks(spark, folder).toPandas(), con.execute(ref.AVG_DISABLED_DOCKS).df()) == []
    assert diff(readings.cogroup_metrics(spark, folder).toPandas(), con.execute(ref.STATION_WINDOW_MEANS).df()) == []
