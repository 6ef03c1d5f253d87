"""Reference SQL (DuckDB dialect) of the planning jobs over accident reports."""

from dockpulse.plans.reference_sql_stations import LOAD_STATION_DIMENSION

_POSITION = "coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false)"

ACCIDENT_HISTORY = f"""
SELECT report_id, occurred_at, date_trunc('hour', occurred_at) AS hour_start, lat, lon,
  CAST(floor(100.0::DOUBLE * lat) AS INTEGER) AS cell_lat, CAST(floor(100.0::DOUBLE * lon) AS INTEGER) AS cell_lon,
  CASE WHEN lower(trim(severity)) IN ('minor', 'serious', 'fatal') THEN lower(trim(severity)) END AS severity, parties,
  coalesce(len(list_filter(parties, lambda p: lower(trim(p)) = 'bicycle')) > 0, false) AS bicycle
FROM accident_reports WHERE occurred_at IS NOT NULL AND {_POSITION}
"""

COLLISIONS_NEAR_STATIONS = f"""
WITH stations AS (SELECT station_id, lat, lon FROM ({LOAD_STATION_DIMENSION}) WHERE {_POSITION}),
collisions AS (SELECT lat AS a_lat, lon AS a_lon, severity FROM ({ACCIDENT_HISTORY}) WHERE bicycle),
near AS (
  SELECT station_id, severity, 2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(a_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(a_lat)) * pow(sin(radians(a_lon - lon) / 2), 2)))) AS metres
  FROM stations, collisions
)
SELECT s.station_id, count(metres) AS bicycle_collisions,
  count(metres) FILTER (severity IN ('serious', 'fatal')) AS severe_collisions, min(metres) AS nearest_m
FROM stations s LEFT JOIN near n ON n.station_id = s.station_id AND metres <= 250 GROUP BY s.station_id
"""
