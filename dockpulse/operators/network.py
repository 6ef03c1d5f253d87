"""Reports that combine station readings with the station dimension.

A reading matches a station when its decoded station id text equals the
station's numeric id written in plain decimal digits.  Readings are reduced
per station (and minute) before they meet the dimension, so joins see one
row per station and minute rather than one per message; Spark's adaptive
execution broadcasts the smaller side when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.timecols import minute_start
from dockpulse.operators import spatial
from dockpulse.operators.station_stats import station_status_as_of, total_count

def _dim_key(dim: DataFrame) -> DataFrame:
    return dim.withColumn("_sid", F.col("station_id").cast("string"))


def positioned(dim: DataFrame) -> DataFrame:
    """Stations with a usable position (lat and lon set, not both zero)."""
    return dim.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def station_utilization(readings: DataFrame, dim: DataFrame) -> DataFrame:
    per_min = readings.groupBy(F.col("station_id").alias("_sid"), minute_start("publish_time").alias("minute_start")).agg(
        F.avg("available_bikes").alias("avg_available_bikes")
    )
    d = _dim_key(dim).filter(F.col("capacity") > 0).select("_sid", "station_id", "capacity")
    j = per_min.join(d, "_sid")
    return j.select(
        "station_id", "minute_start", "capacity", "avg_available_bikes",
        (F.col("avg_available_bikes") / F.col("capacity")).alias("utilization"),
    )


def region_availability_rollup(readings: DataFrame, dim: DataFrame) -> DataFrame:
    per_min = readings.groupBy(F.col("station_id").alias("_sid"), minute_start("publish_time").alias("minute_start")).agg(
        F.avg("available_bikes").alias("_ab"), F.avg("available_docks").alias("_ad")
    )
    d = _dim_key(dim).select("_sid", "region_id", "capacity")
    j = per_min.join(d, "_sid")
    return j.groupBy("region_id", "minute_start").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("_ab").alias("sum_avg_available_bikes"),
        F.sum("_ad").alias("sum_avg_available_docks"),
        F.sum("capacity").cast("bigint").alias("total_capacity"),
    )


def stations_without_status(readings: DataFrame, dim: DataFrame) -> DataFrame:
    seen = readings.select(F.col("station_id").alias("_sid")).distinct()
    return _dim_key(dim).join(seen, "_sid", "left_anti").select("station_id", "name", "capacity", "last_seen")


def status_without_station_info(readings: DataFrame, dim: DataFrame) -> DataFrame:
    per = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen")
    )
    known = _dim_key(dim).select(F.col("_sid").alias("station_id"))
    return per.join(known, "station_id", "left_anti")


def capacity_mismatch_report(readings: DataFrame, dim: DataFrame) -> DataFrame:
    per_total = readings.groupBy(F.col("station_id").alias("_sid"), total_count().alias("_total")).agg(F.count(F.lit(1)).alias("_n"))
    d = _dim_key(dim).filter(F.col("capacity").isNotNull()).select("_sid", "station_id", "capacity")
    j = per_total.join(d, "_sid")
    return j.groupBy("station_id", "capacity").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        F.coalesce(F.sum(F.when(F.col("_total") != F.col("capacity"), F.col("_n"))), F.lit(0)).cast("bigint").alias("mismatched"),
        F.max(F.abs(F.col("_total") - F.col("capacity"))).cast("bigint").alias("max_abs_gap"),
    )


def nearest_stations(dim: DataFrame, k: int = 3) -> DataFrame:
    pts = positioned(dim).select(F.col("station_id").alias("id"), "lat", "lon")
    out = spatial.nearest(pts, pts, k)
    return out.select(
        F.col("id").alias("station_id"), F.col("rank").alias("neighbor_rank"), "neighbor_id", "distance_m"
    )


def _states(readings: DataFrame, dim: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    st = station_status_as_of(readings, as_of).withColumnRenamed("station_id", "_sid")
    return _dim_key(dim).join(st.select("_sid", "available_bikes", "available_docks", "rent_status"), "_sid")


def empty_station_alternatives(readings: DataFrame, dim: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    s = positioned(_states(readings, dim, as_of))
    empty = s.filter(F.col("available_bikes") <= 0).select(F.col("station_id").alias("id"), "lat", "lon")
    offering = s.filter((F.col("available_bikes") > 0) & F.col("rent_status")).select(
        F.col("station_id").alias("id"), "lat", "lon", F.col("available_bikes").alias("alt_available_bikes")
    )
    out = spatial.nearest(empty, offering, 1)
    return out.select(
        F.col("id").alias("station_id"), F.col("neighbor_id").alias("alt_station_id"), "distance_m", "alt_available_bikes"
    )


def station_gaps(readings: DataFrame, dim: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Stations with a capacity and the ``gap`` of bikes that leaves them half full (negative: spare bikes)."""
    s = _states(readings, dim, as_of).filter(F.col("capacity") > 0)
    return s.withColumn("gap", F.floor(F.col("capacity") / 2) - F.col("available_bikes"))


def rebalancing_needs_by_region(readings: DataFrame, dim: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    s = station_gaps(readings, dim, as_of)
    gap = F.col("gap")
    return s.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("stations"),
        F.coalesce(F.sum(F.when(gap > 0, gap)), F.lit(0)).cast("bigint").alias("deficit"),
        F.coalesce(F.sum(F.when(gap < 0, -gap)), F.lit(0)).cast("bigint").alias("surplus"),
        F.count(F.when(F.col("available_bikes") < 0.1 * F.col("capacity"), 1)).alias("low_stations"),
        F.count(F.when(F.col("available_docks") < 0.1 * F.col("capacity"), 1)).alias("high_stations"),
    )
