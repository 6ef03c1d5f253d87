"""Report jobs over readings compared with their reference SQL, on the mid-size and odd-row tables."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import diff, duck

from dockpulse.operators import station_stats as ss
from dockpulse.plans import reference_sql_reports as ref
from dockpulse.plans import reports

CHECKED = [
    "station_minute_averages",
    "current_station_status",
    "station_status_as_of",
    "station_first_last_seen",
    "duplicate_content_report",
    "stale_report_detection",
    "count_anomalies",
    "top_empty_stations",
    "bike_flow_estimate",
    "status_change_events",
    "empty_station_intervals",
    "full_station_intervals",
    "station_outage_intervals",
    "time_weighted_availability",
    "station_second_grid_fill",
    "network_availability_per_second",
    "message_rate_per_minute",
    "reject_reason_summary",
    "message_lateness_profile",
    "deduplicate_messages",
]


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_reference_sql(spark, folder, name):
    got = getattr(reports, name)(spark, folder).toPandas()
    want = duck(folder).execute(getattr(ref, name.upper())).df()
    assert diff(got, want, list(want.columns)) == []


def _extreme_readings(spark):
    # Made-up readings whose counts are the greatest and least integers.
    low, high = -(2**31), 2**31 - 1
    rows = [(1, "A", 5, 7), (2, "A", 6, low), (3, "A", low, high), (4, "A", high, high)]
    return spark.createDataFrame(
        [(i, s, dt.datetime(2026, 6, 1, 7, 30, i), b, 1, d, 0, True) for i, s, b, d in rows],
        "message_id long, station_id string, publish_time timestamp, available_bikes int, disabled_bikes int, available_docks int, disabled_docks int, rent_status boolean",
    )


def test_changes_between_extreme_counts(spark):
    out = ss.status_change_events(_extreme_readings(spark)).orderBy("message_id").collect()
    assert [(r.delta_available_bikes, r.delta_available_docks) for r in out] == [(None, None), (1, None), (None, None), (None, 0)]
    assert dict(ss.status_change_events(_extreme_readings(spark)).dtypes)["delta_available_bikes"] == "int"
    flow = ss.bike_flow_estimate(_extreme_readings(spark)).first()
    assert (flow.taken, flow.returned) == (2**31 + 6, 2**32)
