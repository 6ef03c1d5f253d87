"""From status documents by way of the shared message log to the averages, against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import defaultdict

import pytest
from dockpulse.plans import feed, reports

COUNTS = ("available_bikes", "disabled_bikes", "available_docks", "disabled_docks")


def expected(messages) -> dict:
    """Means by station and window start of encoded messages (value, publish_time)."""
    windows = defaultdict(list)
    for message in messages:
        reading = json.loads(message.value)
        counts = [reading[c] for c in COUNTS]
        if reading["station_id"] is None or any(c is None or not -(2**31) <= c < 2**31 for c in counts):
            continue
        second = message.publish_time.replace(microsecond=0)
        for back in range(5):
            windows[str(reading["station_id"]), second - dt.timedelta(seconds=back)].append(counts)
    return {key: [sum(c) / len(c) for c in zip(*rows)] for key, rows in windows.items()}


def found(rows) -> dict:
    return {(r.station_id, r.window_start): [r[f"avg_{c}"] for c in COUNTS] for r in rows}


@pytest.mark.parametrize("folder_fixture", ["mid_dir", "odd_dir"])
def test_averages_of_all_documents(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = feed.feed_to_averages(spark, folder).collect()
    want = expected(reports.ingest_status_snapshots(spark, folder).collect())
    assert len(rows) == len(want) and want
    assert {k: pytest.approx(v) for k, v in want.items()} == found(rows)
