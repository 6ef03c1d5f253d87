"""Planning jobs over the archived and live message logs, road sensors and accident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import messages as msg
from dockpulse.operators import network as net
from dockpulse.operators import planning as plan
from dockpulse.operators import station_stats as ss
from dockpulse.operators import stations as st
from dockpulse.plans.readings import valid_readings
from dockpulse.plans.reports import AS_OF
from dockpulse.sinks import tables as kt
from dockpulse.sources import tables

NEAR_M = 250.0  # how far from a station a collision counts as its own


def station_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical available bikes per station and hour of day over all landed days."""
    log = tables.station_messages(spark, folder).unionByName(tables.archived_messages(spark, folder))
    return plan.station_daily_profile(msg.valid_readings(log))


def availability_against_usual(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's live hours beside its usual availability at that hour of day."""
    return plan.availability_against_usual(valid_readings(spark, folder), msg.valid_readings(tables.archived_messages(spark, folder)))


def rebalancing_moves(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Truck moves from stations with spare bikes to stations that miss some, within each region."""
    stations = st.load_station_dimension(tables.info_snapshots(spark, folder))
    return plan.rebalancing_moves(net.station_gaps(valid_readings(spark, folder), stations, as_of))


def load_traffic_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly vehicle congestion per area."""
    return plan.traffic_congestion(tables.read_table(spark, folder, "traffic_readings"))


def load_traffic_job(spark: SparkSession, folder: str, table_path: str, rejects_path: str) -> DataFrame:
    """Write the hourly congestion table and set unusable readings aside with their fault; return the table."""
    readings = tables.read_table(spark, folder, "traffic_readings")
    faults = readings.dropDuplicates(["reading_id"]).withColumn("reason", plan.reading_fault())
    kt.write_quarantine(faults.filter("reason is not null"), rejects_path)
    return kt.replace_table(spark, plan.traffic_congestion(readings), table_path)


def load_accident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Usable accident reports, ready to be joined to hourly congestion."""
    return plan.accident_history(tables.read_table(spark, folder, "accident_reports"))


def load_accidents_job(spark: SparkSession, folder: str, table_path: str, rejects_path: str) -> DataFrame:
    """Add reports that the accident history lacks and set unusable ones aside with their fault; return the history."""
    reports = tables.read_table(spark, folder, "accident_reports").withColumn("reason", plan.report_fault())
    kt.write_quarantine(reports.filter("reason is not null"), rejects_path)
    return kt.append_new_keys(spark, load_accident_history(spark, folder), table_path, "report_id")


def collisions_near_stations(spark: SparkSession, folder: str, radius_m: float = NEAR_M) -> DataFrame:
    """Bicycle collisions close to each station."""
    stations = st.load_station_dimension(tables.info_snapshots(spark, folder))
    return plan.collisions_near_stations(stations, load_accident_history(spark, folder), radius_m)


def collision_conditions_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly collisions, congestion and station activity per area."""
    return plan.collision_conditions(
        tables.read_table(spark, folder, "accident_reports"), tables.read_table(spark, folder, "traffic_readings"),
        ss.bike_flow_estimate(msg.valid_readings(tables.archived_messages(spark, folder))),
        st.load_station_dimension(tables.info_snapshots(spark, folder)),
    )
