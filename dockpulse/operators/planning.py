"""Planning from longer history: usual availability, truck moves, congestion and collisions by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import floor_to_seconds
from dockpulse.operators.spatial import within

HOUR = 3600


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean available bikes per station and UTC hour."""
    hour = floor_to_seconds("publish_time", HOUR).alias("hour_start")
    return readings.groupBy("station_id", hour).agg(F.avg("available_bikes").alias("mean_bikes"))


def hour_of_day(hour_start: str) -> Column:
    return F.pmod(F.floor(F.unix_seconds(hour_start) / HOUR), F.lit(24)).cast("int")


def station_daily_profile(readings: DataFrame) -> DataFrame:
    """Per station and hour of day, the median over the dates of each date's mean."""
    days = hourly_means(readings).withColumn("hour_of_day", hour_of_day("hour_start"))
    return days.groupBy("station_id", "hour_of_day").agg(
        F.count("*").alias("days"), F.median("mean_bikes").alias("typical_available_bikes")
    )


def availability_against_usual(live: DataFrame, past: DataFrame) -> DataFrame:
    """Each live station hour beside what past dates had at the same hour of day."""
    now = hourly_means(live).withColumn("hour_of_day", hour_of_day("hour_start"))
    joined = now.join(station_daily_profile(past), ["station_id", "hour_of_day"], "left")
    return joined.select(
        "station_id", "hour_start", F.col("mean_bikes").alias("live_available_bikes"),
        F.col("typical_available_bikes").alias("usual_available_bikes"), F.coalesce("days", F.lit(0)).cast("bigint").alias("past_days"),
        (F.col("mean_bikes") - F.col("typical_available_bikes")).alias("difference"),
    )


def rebalancing_moves(gaps: DataFrame) -> DataFrame:
    """Moves of bikes within a region, from ``(region_id, station_id, gap)``; a positive gap misses bikes.

    Spare and missing bikes of a region are numbered, largest stations first, and equal
    numbers meet.  A move starts where a giver's or a taker's numbers start.
    """
    size = F.abs("gap")
    line = Window.partitionBy("region_id", F.col("gap") > 0).orderBy(size.desc(), "station_id")
    ends = gaps.filter("gap <> 0").withColumn("end", F.sum(size).over(line))
    side = lambda of: F.when(of, F.struct("station_id", "end"))
    starts = ends.groupBy("region_id", (F.col("end") - size).alias("start")).agg(
        F.max(side(F.col("gap") < 0)).alias("giver"), F.max(side(F.col("gap") > 0)).alias("taker")
    )
    order = Window.partitionBy("region_id").orderBy("start")
    latest = lambda c: F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = starts.select("region_id", "start", latest("giver").alias("giver"), latest("taker").alias("taker"), F.lead("start").over(order).alias("next"))
    bikes = F.least("giver.end", "taker.end", "next") - F.col("start")
    moves = met.filter(F.col("giver").isNotNull() & F.col("taker").isNotNull()).select(
        "region_id", F.col("giver.station_id").alias("from_station_id"), F.col("taker.station_id").alias("to_station_id"), bikes.cast("bigint").alias("bikes")
    )
    return moves.filter("bikes > 0")


def is_position(lat: str = "lat", lon: str = "lon") -> Column:
    """True for a latitude and longitude on the globe that are not both 0."""
    return F.coalesce(F.abs(lat).between(0, 90) & F.abs(lon).between(0, 180) & ~((F.col(lat) == 0) & (F.col(lon) == 0)), F.lit(False))


def area() -> list[Column]:
    """The hundredth-of-a-degree cell of a position."""
    return [F.floor(F.lit(100.0) * F.col(c)).cast("int").alias(f"cell_{c}") for c in ("lat", "lon")]


def reading_fault() -> Column:
    """Why a road-sensor reading is unusable; NULL for a usable one."""
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    return (
        F.when(~is_position(), "position")
        .when(~finite("speed_kmh") | (F.col("speed_kmh") < 0), "speed")
        .when(~finite("free_flow_kmh") | (F.col("free_flow_kmh") <= 0), "free_flow")
    )


def traffic_congestion(traffic: DataFrame) -> DataFrame:
    """Mean congestion per area and UTC hour: the share of the free-flow speed that is lost."""
    usable = traffic.dropDuplicates(["reading_id"]).filter(reading_fault().isNull())
    lost = F.greatest(1 - F.col("speed_kmh") / F.col("free_flow_kmh"), F.lit(0.0))
    return usable.groupBy(*area(), floor_to_seconds("measured_at", HOUR).alias("hour_start")).agg(
        F.avg(lost).alias("congestion"), F.count("*").alias("readings"), F.count_distinct("sensor_id").alias("sensors")
    )


SEVERITIES = ("minor", "serious", "fatal")


def _word(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def report_fault() -> Column:
    """Why an accident report is unusable; NULL for a usable one."""
    return F.when(F.col("occurred_at").isNull(), "time").when(~is_position(), "position")


def accident_history(accidents: DataFrame) -> DataFrame:
    """Usable accident reports with their hour and area, severity as one of three words, and whether a bicycle was involved."""
    severity = _word(F.col("severity"))
    return accidents.filter(report_fault().isNull()).select(
        "report_id", "occurred_at", floor_to_seconds("occurred_at", HOUR).alias("hour_start"), "lat", "lon", *area(),
        F.when(severity.isin(*SEVERITIES), severity).alias("severity"), "parties",
        F.coalesce(F.exists("parties", lambda p: _word(p) == "bicycle"), F.lit(False)).alias("bicycle"),
    )


def bicycle_collisions(accidents: DataFrame) -> DataFrame:
    """Bicycle collisions per area and UTC hour."""
    hits = accident_history(accidents.dropDuplicates(["report_id"])).filter("bicycle")
    return hits.groupBy("cell_lat", "cell_lon", "hour_start").agg(F.count("*").alias("bicycle_collisions"))


def collisions_near_stations(stations: DataFrame, history: DataFrame, radius_m: float) -> DataFrame:
    """For every station with a position its bicycle collisions within ``radius_m``, the severe ones, and the nearest.

    Collisions at one place are counted before they meet the stations around it.
    """
    severe = F.count_if(F.coalesce(F.col("severity").isin("serious", "fatal"), F.lit(False)))
    places = history.filter("bicycle").groupBy("lat", "lon").agg(F.count("*").alias("collisions"), severe.alias("severe"))
    placed = stations.filter(is_position()).select("station_id", "lat", "lon")
    near = within(placed, places, radius_m).groupBy("station_id").agg(
        F.sum("collisions").alias("bicycle_collisions"), F.sum("severe").alias("severe_collisions"), F.min("distance_m").alias("nearest_m")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bicycle_collisions", "severe_collisions")]
    return placed.join(near, "station_id", "left").select("station_id", *counts, "nearest_m")


def collision_conditions(accidents: DataFrame, traffic: DataFrame, flows: DataFrame, stations: DataFrame) -> DataFrame:
    """Bicycle collisions, congestion and bikes taken or returned, side by side per area and UTC hour.

    ``flows`` has bikes taken and returned per station and minute, ``stations`` the
    listed stations with their positions.
    """
    placed = stations.filter(is_position()).select(F.col("station_id").cast("string").alias("station_id"), *area())
    moved = flows.join(placed, "station_id").groupBy("cell_lat", "cell_lon", floor_to_seconds("minute_start", HOUR).alias("hour_start"))
    moved = moved.agg(F.sum(F.col("taken") + F.col("returned")).alias("bikes_moved"))
    key = ["cell_lat", "cell_lon", "hour_start"]
    hours = bicycle_collisions(accidents).join(traffic_congestion(traffic).select(*key, "congestion"), key, "full").join(moved, key, "full")
    return hours.select(*key, F.coalesce("bicycle_collisions", F.lit(0)).cast("bigint").alias("bicycle_collisions"), "congestion", "bikes_moved")
