"""Station dimension and dimension-joined reports compared with their reference SQL."""

from __future__ import annotations

import math

import pytest
from frames import diff, duck

from dockpulse.plans import reference_sql_stations as ref
from dockpulse.plans import reports

CHECKED = [
    "station_dimension",
    "load_station_dimension",
    "station_dimension_history",
    "station_capacity_changes",
    "station_utilization",
    "region_availability_rollup",
    "stations_without_status",
    "status_without_station_info",
    "capacity_mismatch_report",
    "rebalancing_needs_by_region",
    "nearest_stations",
    "empty_station_alternatives",
]


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_station_job_matches_reference_sql(spark, folder, name):
    got = getattr(reports, name)(spark, folder).toPandas()
    want = duck(folder).execute(getattr(ref, name.upper())).df()
    assert diff(got, want, list(want.columns), tol=1e-6) == []


def test_nearest_search_matches_all_pairs_on_a_sparse_layout(spark):
    from dockpulse.operators import spatial

    # Made-up positions: a dense cluster, a far outlier and two points at the same place.
    pts = [(1, 47.60, 9.50), (2, 47.601, 9.501), (3, 47.602, 9.499), (4, 47.60, 9.50), (5, 10.0, -70.0), (6, 47.7, 9.6)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {(r.id, r.rank): r.neighbor_id for r in spatial.nearest(df, df, 3).collect()}
    assert got[(1, 1)] == 4 and got[(4, 1)] == 1
    assert {got[(5, k)] for k in (1, 2, 3)} <= {1, 2, 3, 4, 6}
    assert len([k for k in got if k[0] == 5]) == 3


def test_nearest_search_crosses_the_date_line_and_reaches_outliers(spark):
    from dockpulse.operators import spatial

    # Made-up positions: a street of stations over the 180th meridian, a pole and a far outlier.
    pts = [(i, 0.001 * (i % 7), (180.02 - 0.004 * i + 180) % 360 - 180) for i in range(12)] + [(20, 90.0, 0.0), (21, 47.6, 9.5)]
    df = spark.createDataFrame(pts, "id long, lat double, lon double")

    def metres(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * spatial.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))

    got = {(r.id, r.rank): r.distance_m for r in spatial.nearest(df, df, 3).collect()}
    want = {(a[0], n + 1): d for a in pts for n, d in enumerate(sorted(metres(a, b) for b in pts if b != a)[:3])}
    assert got == pytest.approx(want, rel=1e-6)
    assert spatial.nearest(df.limit(0), df, 3).count() == 0
