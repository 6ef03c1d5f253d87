"""Declared schemas of the landed tables and of the records the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed message log: one row per delivered broker message.
STATION_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("publish_time", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

# Envelope appended to the message log by the ingest job.
ENVELOPE = T.StructType(
    [T.StructField("value", T.StringType(), True), T.StructField("publish_time", T.TimestampType(), True)]
)

STATUS_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("cycle_id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

INFO_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

LEGACY_AVERAGE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

TABLES = {
    "station_messages": STATION_MESSAGES,
    "archived_messages": STATION_MESSAGES,
    "status_snapshots": STATUS_SNAPSHOTS,
    "info_snapshots": INFO_SNAPSHOTS,
    "legacy_average_lines": LEGACY_AVERAGE_LINES,
}

# Fields of one station-status feed entry, in declaration order; scalars are read as JSON text.
FEED_STATUS_FIELDS = (
    "station_id",
    "eightd_has_available_keys",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "is_renting",
    "last_reported",
)

# Declared types of a conformed status entry (is_renting stays text; its truthiness is derived later).
CONFORMED_STATUS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("eightd_has_available_keys", T.BooleanType()),
        T.StructField("num_bikes_available", T.LongType()),
        T.StructField("num_bikes_disabled", T.LongType()),
        T.StructField("num_docks_available", T.LongType()),
        T.StructField("num_docks_disabled", T.LongType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("last_reported", T.LongType()),
    ]
)

# Normalized station-status record, in message key order.
STATION_STATUS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("available_key_id", T.BooleanType()),
        T.StructField("available_bikes", T.LongType()),
        T.StructField("disabled_bikes", T.LongType()),
        T.StructField("available_docks", T.LongType()),
        T.StructField("disabled_docks", T.LongType()),
        T.StructField("rent_status", T.BooleanType()),
        T.StructField("last_reported", T.LongType()),
    ]
)

# Declared station attributes of a station-information entry.
STATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("rental_methods", T.ArrayType(T.StringType())),
        T.StructField("capacity", T.LongType()),
    ]
)

# Rows of the averages table.
TABLE_ROW = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("available_bikes", T.DoubleType()),
        T.StructField("disabled_bikes", T.DoubleType()),
        T.StructField("available_docks", T.DoubleType()),
        T.StructField("disabled_docks", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
