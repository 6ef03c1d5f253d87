"""Feed documents: validation, flattening, conforming, normalizing and encoding on literal documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from frames import diff, duck
from pyspark.sql import functions as F

from dockpulse.functions.conform import truthy
from dockpulse.operators import snapshots as snap
from dockpulse.plans import reference_sql_feeds as ref
from dockpulse.plans import reports
from dockpulse.operators import stations as st
from dockpulse.schemas import STATUS_SNAPSHOTS
from dockpulse.sources.feeds import read_snapshot_files

T0 = dt.datetime(2020, 3, 5, 18, 0, tzinfo=dt.timezone.utc)

STATUS_BODY = """{"last_updated": 1583431200, "data": {"stations": [
  {"station_id": "304", "eightd_has_available_keys": true, "num_bikes_available": 21, "num_bikes_disabled": 2, "num_docks_available": 10, "num_docks_disabled": 0, "is_renting": 1, "last_reported": 1583431113, "unknown": [1]},
  {"station_id": 72, "eightd_has_available_keys": false, "num_bikes_available": "5", "num_bikes_disabled": 0, "num_docks_available": 30, "num_docks_disabled": 4, "is_renting": 0, "last_reported": 1583431100},
  {"station_id": "079", "num_bikes_available": 3}
]}}"""


def _docs(spark, bodies):
    rows = [(i, 1, T0, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "snapshot_id long, cycle_id long, fetched_at timestamp, http_status int, body string")


def test_validation_reasons(spark):
    docs = _docs(spark, [
        (200, STATUS_BODY), (503, '{"error": "x"}'), (200, STATUS_BODY[:40]), (200, '{"data": {}}'),
        (200, '{"data": {"stations": []}}'), (200, ""), (200, STATUS_BODY + " x"),
    ])
    got = {r.snapshot_id: (r.usable, r.reason, r.station_entries) for r in snap.snapshot_validation(docs).collect()}
    assert got == {
        0: (True, None, 3), 1: (False, "http_status", None), 2: (False, "malformed", None),
        3: (False, "no_stations", None), 4: (True, None, 0), 5: (False, "malformed", None), 6: (False, "malformed", None),
    }


def test_normalized_status_rows(spark):
    docs = _docs(spark, [(200, STATUS_BODY)])
    status = snap.normalize_status(snap.conform_records(docs)).orderBy("entry_index").collect()
    got = [(r.station_id, r.available_key_id, r.available_bikes, r.disabled_bikes, r.available_docks, r.disabled_docks, r.rent_status, r.last_reported) for r in status]
    assert got == [
        (304, True, 21, 2, 10, 0, True, 1583431113),
        (72, False, 5, 0, 30, 4, False, 1583431100),
        (79, None, 3, None, None, None, False, None),
    ]
    encoded = snap.encode_messages(snap.normalize_status(snap.conform_records(docs))).orderBy("entry_index").collect()
    first = json.loads(encoded[0].value)
    assert list(first) == list(snap.STATUS_KEYS)
    assert first == {"station_id": 304, "available_key_id": True, "available_bikes": 21, "disabled_bikes": 2,
                     "available_docks": 10, "disabled_docks": 0, "rent_status": True, "last_reported": 1583431113}
    assert json.loads(encoded[2].value)["disabled_bikes"] is None


def test_explode_keeps_copies_and_text(spark):
    docs = _docs(spark, [(200, STATUS_BODY)] * 5)
    rows = snap.explode_stations(docs).collect()
    assert len(rows) == 15
    assert {r.station_id for r in rows} == {"304", "72", "079"}
    union = {(r.station_id, r.copies, r.documents) for r in snap.union_snapshots(docs).collect()}
    assert union == {("304", 5, 5), ("72", 5, 5), ("079", 5, 5)}


def test_station_dimension_and_override(spark):
    body = """{"data": {"stations": [
      {"station_id": "304", "name": "First St", "short_name": "4962.01", "lat": 40.7, "lon": "-74.01", "region_id": "71", "external_id": "ext-304", "rental_methods": ["KEY", "CREDITCARD"], "capacity": 33, "has_kiosk": true},
      {"station_id": "72", "name": "Second St", "rental_methods": []}
    ]}}"""
    docs = _docs(spark, [(200, body)]).drop("cycle_id")
    rows = st.station_dimension(docs).orderBy("entry_index").collect()
    got = [(r.name, r.short_name, r.lat, r.lon, r.region_id, r.station_id, r.external_id, r.rental_methods, r.capacity) for r in rows]
    assert got == [
        ("First St", "4962.01", 40.7, -74.01, 71, 304, "ext-304", ["KEY", "CREDITCARD"], 33),
        ("Second St", None, None, None, None, 72, None, [], None),
    ]
    assert {r.region_id for r in st.override_columns(st.station_dimension(docs), {"region_id": 1}).collect()} == {1}
    try:
        st.override_columns(st.station_dimension(docs), {"colour": 1})
    except ValueError:
        pass
    else:
        raise AssertionError("an undeclared attribute must fail")


def test_snapshot_files_source(spark, tmp_path):
    (tmp_path / "a.json").write_text(STATUS_BODY)
    docs = read_snapshot_files(spark, str(tmp_path))
    assert snap.explode_stations(docs).count() == 3

FEED_JOBS = [
    "snapshot_validation", "union_snapshots", "cycle_copy_consistency", "conform_records",
    "normalize_status", "feed_freshness", "schema_drift_fields", "explode_stations",
]


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    got = getattr(reports, name)(spark, folder).toPandas()
    want = duck(folder).execute(getattr(ref, name.upper())).df()
    assert diff(got, want, list(want.columns)) == []


def test_encoded_messages_parse_back_to_status_rows(spark, mid_dir):
    status = reports.normalize_status(spark, mid_dir).toPandas().set_index(["snapshot_id", "entry_index"])
    encoded = reports.encode_messages(spark, mid_dir).toPandas().set_index(["snapshot_id", "entry_index"])
    assert len(encoded) == len(status)
    for key, row in encoded.iterrows():
        parsed = json.loads(row.value)
        assert list(parsed) == list(snap.STATUS_KEYS)
        want = status.loc[key]
        for k in snap.STATUS_KEYS:
            w = want[k]
            w = None if w is None or (isinstance(w, float) and w != w) else w
            assert parsed[k] == (bool(w) if isinstance(w, (bool,)) else w) or (parsed[k] is None and w is None), (key, k)
    ingest = reports.ingest_status_snapshots(spark, mid_dir).toPandas()
    assert len(ingest) == len(status)


def test_snapshot_scan_reads_declared_schema(spark):
    docs = _docs(spark, [(200, STATUS_BODY), (503, "{}")])
    rows = snap.snapshot_scan(docs).collect()
    assert len(rows) == 1
    stations = rows[0].data.stations
    assert [s.station_id for s in stations] == ["304", "72", "079"]
    assert stations[1].num_bikes_available == "5" and stations[2].num_docks_available is None


def test_entries_that_are_no_objects_keep_their_row(spark):
    # A made-up document whose entries are deliberately of every JSON kind.
    entries = ['{"station_id": "7", "is_renting": 1}', "5", '"x"', "[1]", "null", json.dumps('{"station_id": 1}')]
    body = '{"data": {"stations": [%s]}}' % ", ".join(entries)
    docs = spark.createDataFrame([(1, 1, dt.datetime(2026, 6, 1), 200, body)], STATUS_SNAPSHOTS)
    assert [r.station_id for r in snap.explode_stations(docs).orderBy("entry_index").collect()] == ["7"] + [None] * 5
    assert [s and s.station_id for s in snap.snapshot_scan(docs).first().data.stations] == ["7"] + [None] * 5
    assert {(r.station_id, r.copies) for r in snap.union_snapshots(docs).collect()} == {("7", 1), (None, 5)}
    messages = snap.status_messages(docs)
    assert messages.count() == 6
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_renting_flags(spark):
    flags = spark.createDataFrame([("1",), ("TRUE",), ("2.5",), ("0",), ("NaN",), ("1d",), ("0x1p3",), (None,)], "flag string")
    assert [r[0] for r in flags.select(truthy(F.col("flag"))).collect()] == [True, True, True, False, False, False, False, False]
