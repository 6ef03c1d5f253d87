"""Jobs over readings, feed documents and the station dimension.

Each job takes the folder of landed tables and returns its result DataFrame.
Parameters with defaults (an instant, a threshold) can be changed by callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockpulse.operators import feed_health as fh
from dockpulse.operators import messages as msg
from dockpulse.operators import network as net
from dockpulse.operators import snapshots as snap
from dockpulse.operators import station_stats as ss
from dockpulse.operators import stations as st
from dockpulse.plans.readings import shared_readings, valid_readings
from dockpulse.session import checkpoint_root
from dockpulse.sources import tables

AS_OF = "2026-06-01T07:40:00Z"


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return msg.decode_messages(tables.station_messages(spark, folder)).checkpoint(eager=True)


def _dim(spark: SparkSession, folder: str) -> DataFrame:
    return st.load_station_dimension(tables.info_snapshots(spark, folder))


# Readings per station -------------------------------------------------------

def current_station_status(spark: SparkSession, folder: str) -> DataFrame:
    return ss.current_station_status(valid_readings(spark, folder))


def station_status_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return ss.station_status_as_of(valid_readings(spark, folder), as_of)


def station_minute_averages(spark: SparkSession, folder: str) -> DataFrame:
    return ss.station_minute_averages(valid_readings(spark, folder))


def station_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return ss.station_first_last_seen(valid_readings(spark, folder))


def duplicate_content_report(spark: SparkSession, folder: str) -> DataFrame:
    return ss.duplicate_content_report(valid_readings(spark, folder))


def stale_report_detection(spark: SparkSession, folder: str, max_lag_seconds: float = 300.0) -> DataFrame:
    return ss.stale_report_detection(valid_readings(spark, folder), max_lag_seconds)


def count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return ss.count_anomalies(shared_readings(spark, folder))


def top_empty_stations(spark: SparkSession, folder: str) -> DataFrame:
    return ss.top_empty_stations(valid_readings(spark, folder))


def bike_flow_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return ss.bike_flow_estimate(shared_readings(spark, folder))


def status_change_events(spark: SparkSession, folder: str) -> DataFrame:
    return ss.status_change_events(shared_readings(spark, folder))


def empty_station_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return ss.empty_station_intervals(shared_readings(spark, folder))


def full_station_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return ss.full_station_intervals(shared_readings(spark, folder))


def station_outage_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return ss.station_outage_intervals(shared_readings(spark, folder))


def time_weighted_availability(spark: SparkSession, folder: str) -> DataFrame:
    return ss.time_weighted_availability(shared_readings(spark, folder))


def station_second_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    return ss.station_second_grid_fill(shared_readings(spark, folder))


def network_availability_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return ss.network_availability_per_second(shared_readings(spark, folder))


# Feed health ------------------------------------------------------------------

def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fh.reject_reason_summary(_decoded(spark, folder))


def message_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return fh.message_rate_per_minute(_decoded(spark, folder))


def message_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fh.message_lateness_profile(tables.station_messages(spark, folder))


def deduplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.deduplicate_messages(tables.station_messages(spark, folder))


def approx_distinct_stations_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return fh.approx_distinct_stations_per_minute(valid_readings(spark, folder))


def approx_availability_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return fh.approx_availability_quantiles(valid_readings(spark, folder))


def approx_heavy_stations(spark: SparkSession, folder: str) -> DataFrame:
    return fh.approx_heavy_stations(valid_readings(spark, folder))


# Status feed documents ----------------------------------------------------------

def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    return snap.snapshot_validation(tables.status_snapshots(spark, folder))


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    return snap.snapshot_scan(tables.status_snapshots(spark, folder))


def explode_stations(spark: SparkSession, folder: str) -> DataFrame:
    return snap.explode_stations(tables.status_snapshots(spark, folder)).select(
        "snapshot_id", "fetched_at", "entry_index", *snap.FEED_STATUS_FIELDS
    )


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snap.union_snapshots(tables.status_snapshots(spark, folder))


def conform_records(spark: SparkSession, folder: str) -> DataFrame:
    return snap.conform_records(tables.status_snapshots(spark, folder))


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    return snap.normalize_status(snap.conform_records(tables.status_snapshots(spark, folder)))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return snap.encode_messages(normalize_status(spark, folder))


def ingest_status_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snap.status_messages(tables.status_snapshots(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return snap.feed_freshness(tables.status_snapshots(spark, folder))


def cycle_copy_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return snap.cycle_copy_consistency(tables.status_snapshots(spark, folder))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    return snap.schema_drift_fields(tables.status_snapshots(spark, folder))


# Station information ------------------------------------------------------------

def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_dimension(tables.info_snapshots(spark, folder))


def override_columns(spark: SparkSession, folder: str, values: dict | None = None) -> DataFrame:
    return st.override_columns(station_dimension(spark, folder), values if values is not None else {"region_id": 1})


def load_station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _dim(spark, folder)


def station_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_dimension_history(tables.info_snapshots(spark, folder))


def station_capacity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_capacity_changes(station_dimension_history(spark, folder))


# Readings with the station dimension ----------------------------------------------

def station_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return net.station_utilization(valid_readings(spark, folder), _dim(spark, folder))


def region_availability_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return net.region_availability_rollup(valid_readings(spark, folder), _dim(spark, folder))


def stations_without_status(spark: SparkSession, folder: str) -> DataFrame:
    return net.stations_without_status(valid_readings(spark, folder), _dim(spark, folder))


def status_without_station_info(spark: SparkSession, folder: str) -> DataFrame:
    return net.status_without_station_info(valid_readings(spark, folder), _dim(spark, folder))


def capacity_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return net.capacity_mismatch_report(valid_readings(spark, folder), _dim(spark, folder))


def nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return net.nearest_stations(_dim(spark, folder))


def empty_station_alternatives(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return net.empty_station_alternatives(valid_readings(spark, folder), _dim(spark, folder), as_of)


def rebalancing_needs_by_region(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return net.rebalancing_needs_by_region(valid_readings(spark, folder), _dim(spark, folder), as_of)
