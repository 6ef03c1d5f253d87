"""Table-maintenance jobs are idempotent and keep the newest state."""

from __future__ import annotations

from frames import diff

from dockpulse.plans import maintenance, readings, reports


def test_reruns_leave_tables_unchanged(spark, small_dir, tmp_path):
    dim_path, rej = str(tmp_path / "dim"), str(tmp_path / "rej")
    first = maintenance.station_dimension_job(spark, small_dir, dim_path, rej).toPandas()
    again = maintenance.station_dimension_job(spark, small_dir, dim_path, rej).toPandas()
    assert diff(again, first) == []
    assert diff(first, reports.load_station_dimension(spark, small_dir).toPandas()) == []

    hist = str(tmp_path / "hist")
    h1 = maintenance.station_history_job(spark, small_dir, hist, hist + "-listings").toPandas()
    h2 = maintenance.station_history_job(spark, small_dir, hist, hist + "-listings").toPandas()
    assert diff(h2, h1) == []
    assert diff(h1, reports.station_dimension_history(spark, small_dir).toPandas()) == []

    cur = str(tmp_path / "current")
    c1 = maintenance.current_status_job(spark, small_dir, cur, cur + "-seen").toPandas()
    c2 = maintenance.current_status_job(spark, small_dir, cur, cur + "-seen").toPandas()
    assert diff(c2, c1) == []

    log = str(tmp_path / "log")
    l1 = maintenance.deduplicated_log_job(spark, small_dir, log).toPandas()
    l2 = maintenance.deduplicated_log_job(spark, small_dir, log).toPandas()
    assert len(l1) == len(l2) and l1.message_id.is_unique


def test_rejects_are_set_aside_once(spark, small_dir, tmp_path):
    messages, documents = str(tmp_path / "messages"), str(tmp_path / "documents")
    for _ in range(2):
        maintenance.quarantine_messages(spark, small_dir, messages)
        maintenance.quarantine_status_documents(spark, small_dir, documents)
    assert spark.read.parquet(messages).count() == readings.reject_invalid_messages(spark, small_dir).count()
    usable = reports.snapshot_validation(spark, small_dir).filter("not usable").count()
    assert spark.read.parquet(documents).count() == usable


def test_runs_over_halves_equal_one_full_run(spark, small_dir, tmp_path):
    """Also when the older half comes last."""
    for name, time, job, full in (
        ("station_messages", "landed_at", lambda folder, table: maintenance.current_status_job(spark, folder, table, table + "-seen"), reports.current_station_status),
        ("info_snapshots", "fetched_at", lambda folder, table: maintenance.station_dimension_job(spark, folder, table, table + "-rejects"), reports.load_station_dimension),
        ("info_snapshots", "fetched_at", lambda folder, table: maintenance.station_history_job(spark, folder, table, table + "-listings"), reports.station_dimension_history),
    ):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        middle = rows.selectExpr(f"timestamp_micros(cast(percentile(unix_micros({time}), 0.5) as bigint))").first()[0]
        halves = [str(tmp_path / f"{full.__name__}-{half}") for half in ("old", "new")]
        for half, part in zip(halves, (rows[time] <= middle, rows[time] > middle)):
            rows.filter(part).write.parquet(f"{half}/{name}.parquet")
        for order in (halves, halves[::-1]):
            table = str(tmp_path / f"{full.__name__}-table-{order is halves}")
            for half in order:
                merged = job(half, table)
            assert diff(merged.toPandas(), full(spark, small_dir).toPandas()) == []


def test_late_document_splits_a_stored_version(spark, tmp_path):
    """Made-up documents list one station with capacity 10, 20 and 10; the middle one arrives last."""
    import datetime as dt
    import json

    from dockpulse.schemas import INFO_SNAPSHOTS

    def land(*hours: int) -> str:
        folder = str(tmp_path / "-".join(map(str, hours)))
        body = lambda hour: json.dumps({"data": {"stations": [{"station_id": "1", "capacity": 20 if hour == 2 else 10}]}})
        rows = [(hour, dt.datetime(2026, 6, 1, hour), 200, body(hour)) for hour in hours]
        spark.createDataFrame(rows, INFO_SNAPSHOTS).write.parquet(f"{folder}/info_snapshots.parquet")
        return folder

    table = str(tmp_path / "history")
    maintenance.station_history_job(spark, land(1, 3, 4), table, table + "-listings")
    history = maintenance.station_history_job(spark, land(2), table, table + "-listings").orderBy("valid_from").collect()
    assert [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.capacity) for r in history] == [(1, 2, 10), (2, 3, 20), (3, None, 10)]
