"""Per-station and per-minute reports over decoded, deduplicated readings.

Every report is a grouped aggregate, so Spark combines rows map-side before
the shuffle and a hot station reaches the reducers as one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import minute_start, second_start, seconds_between
from dockpulse.operators import sequential as seq
from dockpulse.operators.messages import COUNT_FIELDS
from dockpulse.session import checkpoint_root

def total_count() -> Column:
    """Bikes and docks of a reading added up: available and disabled bikes plus available and disabled docks."""
    return sum((F.col(c).cast("bigint") for c in COUNT_FIELDS[1:]), F.col(COUNT_FIELDS[0]).cast("bigint"))


def _ts(value: str | dt.datetime) -> Column:
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))
    return F.lit(value)


def latest_per_station(readings: DataFrame, fields: list[str], key: str = "station_id") -> DataFrame:
    """Each station's reading with the greatest publish time, ties by the greater message id."""
    best = F.max(F.struct("publish_time", "message_id", *fields)).alias("_best")
    return readings.groupBy(key).agg(best, F.count(F.lit(1)).alias("_n")).select(
        key, "_best.publish_time", "_best.message_id", *[F.col(f"_best.{f}").alias(f) for f in fields], "_n"
    )


def current_station_status(readings: DataFrame) -> DataFrame:
    fields = [*COUNT_FIELDS, "rent_status", "available_key_id", "last_reported"]
    latest = latest_per_station(readings, fields)
    return latest.select(
        "station_id", "message_id", "publish_time", *fields, F.col("_n").cast("bigint").alias("message_count")
    )


def station_status_as_of(readings: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Each station's latest reading with publish time at or before ``as_of``."""
    t = _ts(as_of)
    fields = [*COUNT_FIELDS, "rent_status"]
    latest = latest_per_station(readings.filter(F.col("publish_time") <= t), fields)
    return latest.select(
        "station_id", "message_id", "publish_time", *fields, seconds_between(t, "publish_time").alias("age_seconds")
    )


def station_minute_averages(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy("station_id", minute_start("publish_time").alias("minute_start"))
        .agg(*[F.avg(c).alias(f"avg_{c}") for c in COUNT_FIELDS], F.count(F.lit(1)).alias("readings"))
    )


def station_first_last_seen(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("last_reported").alias("distinct_reports"),
        F.avg(F.col("rent_status").cast("double")).alias("renting_share"),
    )


def duplicate_content_report(readings: DataFrame) -> DataFrame:
    content = [*COUNT_FIELDS, "rent_status", "available_key_id", "last_reported"]
    per_content = readings.groupBy("station_id", *content).agg(F.count(F.lit(1)).alias("_copies"))
    return per_content.groupBy("station_id").agg(
        F.sum("_copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_contents"),
        F.max("_copies").cast("bigint").alias("max_copies"),
        (F.sum("_copies") / F.count(F.lit(1))).cast("double").alias("copy_ratio"),
    )


def stale_report_detection(readings: DataFrame, max_lag_seconds: float = 300.0) -> DataFrame:
    lag = F.unix_micros("publish_time") / F.lit(1_000_000.0) - F.col("last_reported").cast("double")
    r = readings.select("station_id", "publish_time", lag.alias("_lag"))
    stale = F.col("_lag") > F.lit(max_lag_seconds)
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(stale, 1)).alias("stale_readings"),
        F.count(F.when(F.col("_lag").isNull(), 1)).alias("unknown_readings"),
        F.max("_lag").alias("max_lag_seconds"),
        F.max(F.when(stale, F.col("publish_time"))).alias("last_stale_at"),
    )


def count_anomalies(readings: DataFrame, gap: int = 3) -> DataFrame:
    """Readings with a negative count, or a total far from the station's most frequent total."""
    r = readings.select("message_id", "station_id", "publish_time", *COUNT_FIELDS, total_count().alias("total"))
    per_total = r.groupBy("station_id", "total").agg(F.count(F.lit(1)).alias("_n"))
    usual = per_total.groupBy("station_id").agg(F.max(F.struct("_n", "total"))["total"].alias("usual_total"))
    joined = r.join(usual, "station_id")
    negative = F.greatest(*[F.col(c) < 0 for c in COUNT_FIELDS])
    reason = F.when(negative, F.lit("negative")).when(
        F.abs(F.col("total") - F.col("usual_total")) >= gap, F.lit("total_gap")
    )
    return joined.select(
        "message_id", "station_id", "publish_time", "total", "usual_total", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def top_empty_stations(readings: DataFrame, n: int = 10, min_readings: int = 20) -> DataFrame:
    """The ``n`` stations most often empty, by share of readings with no available bike."""
    per = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("available_bikes") <= 0, 1)).alias("empty_readings"),
    )
    per = per.filter(F.col("readings") >= min_readings).withColumn(
        "empty_share", F.col("empty_readings") / F.col("readings")
    )
    order = [F.col("empty_share").desc(), F.col("readings").desc(), F.col("station_id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station_id", "readings", "empty_readings", "empty_share",
    )


def bike_flow_estimate(readings: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per minute, from consecutive readings."""
    r = readings.select("station_id", "publish_time", "message_id", "available_bikes")
    nb = seq.with_neighbor(r, ["available_bikes"])
    change = F.col("available_bikes").cast("bigint") - F.col("prev_available_bikes")
    moves = nb.filter("prev_exists").select("station_id", minute_start("publish_time").alias("minute_start"), change.alias("_c"))
    out = moves.groupBy("station_id", "minute_start").agg(
        F.coalesce(F.sum(F.when(F.col("_c") < 0, -F.col("_c"))), F.lit(0)).cast("bigint").alias("taken"),
        F.coalesce(F.sum(F.when(F.col("_c") > 0, F.col("_c"))), F.lit(0)).cast("bigint").alias("returned"),
    )
    return out.withColumn("net", (F.col("returned") - F.col("taken")).cast("bigint"))


def status_change_events(readings: DataFrame) -> DataFrame:
    """Readings whose counts or renting state differ from the station's previous one, with the differences.

    A difference is null for a station's first reading, and where it does not fit an integer.
    """
    watched = [*COUNT_FIELDS, "rent_status"]
    r = readings.select("station_id", "message_id", "publish_time", *watched)
    nb = seq.with_neighbor(r, watched)
    changed = ~F.col("prev_exists")
    for c in watched:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return nb.filter(changed).select(
        "station_id", "message_id", "publish_time", *watched,
        F.try_subtract("available_bikes", "prev_available_bikes").alias("delta_available_bikes"),
        F.try_subtract("available_docks", "prev_available_docks").alias("delta_available_docks"),
    )


def empty_station_intervals(readings: DataFrame) -> DataFrame:
    return seq.state_intervals(readings, F.col("available_bikes") <= 0)


def full_station_intervals(readings: DataFrame) -> DataFrame:
    return seq.state_intervals(readings, F.col("available_docks") <= 0)


def station_outage_intervals(readings: DataFrame) -> DataFrame:
    return seq.state_intervals(readings, ~F.col("rent_status"))


def time_weighted_availability(readings: DataFrame) -> DataFrame:
    """Per station and minute, available bikes averaged over time, each reading holding until the next."""
    r = readings.select("station_id", "publish_time", "message_id", "available_bikes")
    nb = seq.with_neighbor(r, ["publish_time"], direction="next", prefix="next_")
    start = F.unix_micros("publish_time")
    own_minute_end = F.unix_micros(minute_start("publish_time")) + F.lit(60_000_000)
    end = F.when(F.col("next_exists"), F.unix_micros("next_publish_time")).otherwise(own_minute_end)
    held = nb.select("station_id", "available_bikes", start.alias("_s"), end.alias("_e")).filter(F.col("_e") > F.col("_s"))
    minute = F.lit(60_000_000)
    spans = held.withColumn(
        "_m", F.explode(F.sequence(F.col("_s") - F.pmod("_s", minute), F.col("_e") - 1 - F.pmod(F.col("_e") - 1, minute), minute))
    )
    overlap = (F.least(F.col("_e"), F.col("_m") + minute) - F.greatest(F.col("_s"), F.col("_m"))) / F.lit(1_000_000.0)
    parts = spans.select("station_id", F.timestamp_micros("_m").alias("minute_start"), "available_bikes", overlap.alias("_d"))
    out = parts.groupBy("station_id", "minute_start").agg(
        (F.sum(F.col("available_bikes") * F.col("_d")) / F.sum("_d")).alias("tw_available_bikes"),
        F.sum("_d").alias("covered_seconds"),
    )
    return out.filter(F.col("covered_seconds") > 0)


def _latest_per_second(readings: DataFrame, fields: list[str]) -> DataFrame:
    """Each station's last reading within each UTC second (by publish time, then message id)."""
    r = readings.withColumn("second_start", second_start("publish_time"))
    best = F.max(F.struct("publish_time", "message_id", *fields)).alias("_b")
    return r.groupBy("station_id", "second_start").agg(best).select(
        "station_id", "second_start", F.col("_b.message_id").alias("message_id"), *[F.col(f"_b.{f}").alias(f) for f in fields]
    )


def station_second_grid_fill(readings: DataFrame) -> DataFrame:
    """Each station's readings resampled onto whole seconds, carrying the last reading forward.

    Readings are first reduced to one per station and second; each then covers the
    seconds up to the station's next one.
    """
    per_sec = _latest_per_second(readings, ["available_bikes", "available_docks"]).withColumnRenamed("second_start", "_from")
    following = seq.with_neighbor(
        per_sec, ["_from"], order=("_from",), direction="next", prefix="next", time_col="_from", slice_seconds=3600
    )
    until = F.coalesce(F.col("next_from") - F.expr("INTERVAL 1 SECOND"), F.col("_from"))
    filled = seq.each_second(following.withColumn("_until", until), "_from", "_until", "second_start")
    return filled.select(
        "station_id", "second_start", "available_bikes", "available_docks", F.col("message_id").alias("source_message_id")
    )


def _network_changes(readings: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per second from the first reading to the last, how the network's totals change.

    ``new_stations`` counts stations that report for the first time.  For each
    measure, ``<name>_change`` is the change of its total over all stations and
    ``<name>_moved`` that over stations which had reported before.
    """
    names = list(measures)
    r = readings.select("station_id", "publish_time", "message_id", *[m.cast("bigint").alias(n) for n, m in measures.items()])
    nb = seq.with_neighbor(
        _latest_per_second(r, names), names, order=("second_start",), time_col="second_start", slice_seconds=60
    )
    moved = lambda n: F.sum(F.when(F.col("prev_exists"), F.col(n) - F.col(f"prev_{n}")).otherwise(0))
    checkpoint_root(readings.sparkSession)
    changes = nb.groupBy("second_start").agg(
        F.count(F.when(~F.col("prev_exists"), 1)).alias("new_stations"),
        *[F.sum(F.col(n) - F.coalesce(f"prev_{n}", F.lit(0))).alias(f"{n}_change") for n in names],
        *[moved(n).alias(f"{n}_moved") for n in names],
    ).checkpoint()
    bounds = changes.agg(F.min("second_start").alias("_a"), F.max("second_start").alias("_z")).filter(F.col("_a").isNotNull())
    grid = seq.each_second(bounds, "_a", "_z", "second_start").select("second_start")
    return grid.join(changes, "second_start", "left").fillna(0)


def network_availability_per_second(readings: DataFrame) -> DataFrame:
    """Network totals per second: bikes and docks available, each station at its latest reading so far."""
    totals = {"total_available_bikes": F.col("available_bikes"), "total_available_docks": F.col("available_docks")}
    changes = _network_changes(readings, totals)
    sums = {"stations_reporting": F.col("new_stations"), **{n: F.col(f"{n}_change") for n in totals}}
    return seq.running_over_time(changes, sums, "sum", "second_start").select("second_start", *sums)


def bikes_in_use_estimate(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes out riding at each second, from what stations report as docked.

    A bike leaves or enters use when the docked bikes of a station that has reported
    before fall or rise; stations that start to report change nothing.  The fewest
    bikes in use so far count as none, so each estimate uses only data available at
    that moment.  ``stations`` gives the listed ``capacity``: a station reports no more
    docked bikes than that, and a reading that accounts for none of its docks and
    bikes is an outage and is passed over.
    """
    listed = stations.select(F.col("station_id").cast("string").alias("station_id"), "capacity")
    known = readings.join(listed, "station_id", "left").filter((total_count() != 0) | (F.col("capacity") == 0))
    docked = F.least(F.col("available_bikes").cast("bigint") + F.col("disabled_bikes"), F.when(F.col("capacity") > 0, F.col("capacity")))
    changes = _network_changes(known, {"docked_bikes": docked})
    sums = {"stations_reporting": F.col("new_stations"), "docked_bikes": F.col("docked_bikes_change"), "_left": -F.col("docked_bikes_moved")}
    totals = seq.running_over_time(changes, sums, "sum", "second_start").select("second_start", *sums)
    fewest = seq.running_over_time(totals, {"_fewest": F.col("_left")}, "min", "second_start")
    in_use = F.col("_left") - F.least("_fewest", F.lit(0))
    return fewest.select(
        "second_start", "stations_reporting", "docked_bikes",
        (F.col("docked_bikes") + in_use).alias("fleet_estimate"), in_use.alias("bikes_in_use"),
    )
