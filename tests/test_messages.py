"""Message decoding: literal cases, and the whole log against the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from frames import diff, duck

from dockpulse.operators import messages as msg
from dockpulse.plans import reference_sql as ref

BASE = (
    '{"station_id": 304, "available_key_id": true, "available_bikes": 21, "disabled_bikes": 2, '
    '"available_docks": 10, "disabled_docks": 0, "rent_status": true, "last_reported": 1583431113}'
)
T0 = dt.datetime(2020, 3, 5, 18, 0, 0, tzinfo=dt.timezone.utc)

CASES = [
    (BASE, None),
    (BASE.replace('"station_id": 304', '"station_id": "abc"'), None),
    (BASE.replace('"available_bikes": 21', '"available_bikes": -1'), None),
    (BASE.replace('"rent_status": true', '"rent_status": false'), None),
    (BASE.replace('"last_reported": 1583431113', '"last_reported": "x"'), None),
    (BASE.replace("}", ', "extra": 1}'), None),
    ("  " + BASE + "\n", None),
    (BASE.replace('"available_bikes": 21', '"available_bikes": "21"'), "malformed"),
    (BASE.replace('"available_bikes": 21', '"available_bikes": 21.0'), "malformed"),
    (BASE.replace('"available_bikes": 21', '"available_bikes": 4294967317'), "malformed"),
    (BASE.replace('"rent_status": true', '"rent_status": 1'), "malformed"),
    (BASE.replace('"station_id": 304', '"station_id": true'), "malformed"),
    (BASE.replace('"station_id": 304', '"station_id": null'), "missing_field"),
    (BASE.replace('"disabled_docks": 0', '"disabled_docks": null'), "missing_field"),
    (BASE.replace('"available_bikes": 21, ', ""), "missing_field"),
    (BASE[:60], "malformed"),
    (BASE.replace('"', "'"), "malformed"),
    ("[" + BASE + "]", "malformed"),
    (BASE + " trailing", "malformed"),
    (BASE + "}", "malformed"),
    (BASE + "]x}", "malformed"),
    (BASE + ", 5", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("null", "malformed"),
]


def test_reject_reasons(spark):
    rows = [(i, v, T0, T0) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "message_id long, value string, publish_time timestamp, landed_at timestamp")
    got = {r.message_id: r for r in msg.decode_messages(df).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i].reject_reason == want, (i, CASES[i][0], got[i].reject_reason)
    first = got[0]
    assert (first.station_id, first.available_bikes, first.disabled_bikes, first.available_docks, first.disabled_docks) == ("304", 21, 2, 10, 0)
    assert first.rent_status is True and first.available_key_id is True and first.last_reported == 1583431113
    assert got[1].station_id == "abc"
    assert got[4].last_reported is None


def test_null_publish_time_is_missing_field(spark):
    df = spark.createDataFrame([(1, BASE, None, T0)], "message_id long, value string, publish_time timestamp, landed_at timestamp")
    assert msg.decode_messages(df).collect()[0].reject_reason == "missing_field"


def test_redeliveries_collapse_to_first_landing(spark):
    later = T0 + dt.timedelta(minutes=3)
    rows = [(7, BASE, T0, later), (7, BASE, T0, T0), (8, BASE, T0, T0)]
    df = spark.createDataFrame(rows, "message_id long, value string, publish_time timestamp, landed_at timestamp")
    got = msg.valid_readings(df, with_landed_at=True).orderBy("message_id").collect()
    assert [r.message_id for r in got] == [7, 8]
    assert got[0].landed_at == T0.replace(tzinfo=None) or got[0].landed_at.replace(tzinfo=None) == T0.replace(tzinfo=None)
    dedup = msg.deduplicate_messages(df).orderBy("message_id").collect()
    assert [r.deliveries for r in dedup] == [2, 1]


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_decode_matches_reference_sql(spark, request, folder_fixture):
    from dockpulse.plans import readings

    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    got = readings.decode_messages(spark, folder).toPandas()
    want = con.execute(ref.DECODED_MESSAGES).df()
    assert diff(got, want) == []
    rej = readings.reject_invalid_messages(spark, folder).toPandas()
    assert diff(rej, con.execute(ref.REJECTED_MESSAGES).df()) == []
    # Law: rejected plus valid distinct ids equal all distinct ids, with no overlap.
    valid_ids = set(got.loc[got.reject_reason.isna(), "message_id"])
    assert valid_ids.isdisjoint(set(rej.message_id))
    assert len(valid_ids) + len(rej) == len(got)
