"""Reference SQL (DuckDB dialect) for the station dimension and the reports that join it.

Value conversion follows the declared station attributes: integers from JSON
integers, whole-valued numbers or integer text; decimals from numbers or
decimal text; text verbatim; NULL for anything else.  Nearest-neighbour
results are computed here by comparing all pairs, which is only sensible on
small data; the Spark job uses a grid search.
"""

from dockpulse.plans.reference_sql import DECODED_MESSAGES_CTE as _D

_AS_OF = "TIMESTAMPTZ '2026-06-01 07:40:00+00'"


def _int(v: str) -> str:
    return f"""CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({v}, '$') AS BIGINT)
      WHEN json_type({v}) = 'DOUBLE' AND TRY_CAST(json_extract_string({v}, '$') AS DOUBLE) = floor(TRY_CAST(json_extract_string({v}, '$') AS DOUBLE))
        THEN TRY_CAST(TRY_CAST(json_extract_string({v}, '$') AS DOUBLE) AS BIGINT)
      WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string({v}, '$'), '\\s*[+-]?[0-9]+\\s*')
        THEN TRY_CAST(trim(json_extract_string({v}, '$'), ' \t\n\r') AS BIGINT) END"""


def _dbl(v: str) -> str:
    return f"""CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string({v}, '$') AS DOUBLE)
      WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match(json_extract_string({v}, '$'), '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
        THEN TRY_CAST(trim(json_extract_string({v}, '$'), ' \t\n\r') AS DOUBLE) END"""


def _txt(v: str) -> str:
    return f"CASE WHEN json_type({v}) NOT IN ('NULL') THEN json_extract_string({v}, '$') END"


STATION_ENTRIES_CTE = f"""
WITH docs AS (
  SELECT snapshot_id, fetched_at, http_status, body,
    http_status = 200 AND coalesce(json_valid(body), false) AS ok0
  FROM info_snapshots
), usable AS (
  SELECT snapshot_id, fetched_at, body FROM docs
  WHERE ok0 AND json_type(CASE WHEN ok0 THEN body END) = 'OBJECT'
    AND json_type(CASE WHEN ok0 THEN body END, '$.data.stations') = 'ARRAY'
), entries AS (
  SELECT snapshot_id, fetched_at, CAST(i AS INTEGER) AS entry_index, json_extract(body, '$.data.stations[' || i || ']') AS e
  FROM usable, range(CAST(json_array_length(body, '$.data.stations') AS BIGINT)) AS r(i)
), dim AS (
  SELECT snapshot_id, fetched_at, entry_index,
    {_txt("json_extract(e, '$.name')")} AS name,
    {_txt("json_extract(e, '$.short_name')")} AS short_name,
    {_dbl("json_extract(e, '$.lat')")} AS lat,
    {_dbl("json_extract(e, '$.lon')")} AS lon,
    {_int("json_extract(e, '$.region_id')")} AS region_id,
    {_int("json_extract(e, '$.station_id')")} AS station_id,
    {_txt("json_extract(e, '$.external_id')")} AS external_id,
    CASE WHEN json_type(json_extract(e, '$.rental_methods')) = 'ARRAY' THEN CAST(json_extract(e, '$.rental_methods') AS VARCHAR[]) END AS rental_methods,
    {_int("json_extract(e, '$.capacity')")} AS capacity
  FROM entries
), listings AS (
  SELECT * FROM dim WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_id ORDER BY entry_index DESC) = 1
), current_dim AS (
  SELECT station_id, name, short_name, lat, lon, region_id, external_id, rental_methods, capacity,
    min(fetched_at) OVER (PARTITION BY station_id) AS first_seen, max(fetched_at) OVER (PARTITION BY station_id) AS last_seen
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
"""

STATION_DIMENSION = STATION_ENTRIES_CTE + """
SELECT snapshot_id, entry_index, name, short_name, lat, lon, region_id, station_id, external_id, rental_methods, capacity FROM dim
"""

LOAD_STATION_DIMENSION = STATION_ENTRIES_CTE + "SELECT * FROM current_dim"

STATION_DIMENSION_HISTORY = STATION_ENTRIES_CTE + """
, marked AS (
  SELECT *, row_number() OVER w AS n,
    lag(struct_pack(name, short_name, lat, lon, region_id, external_id, rental_methods, capacity)) OVER w AS prev
  FROM listings WINDOW w AS (PARTITION BY station_id ORDER BY fetched_at, snapshot_id)
), versions AS (
  SELECT * FROM marked
  WHERE n = 1 OR prev IS DISTINCT FROM struct_pack(name, short_name, lat, lon, region_id, external_id, rental_methods, capacity)
)
SELECT station_id, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY station_id ORDER BY fetched_at, snapshot_id) AS valid_to,
  name, short_name, lat, lon, region_id, external_id, rental_methods, capacity
FROM versions
"""

STATION_CAPACITY_CHANGES = STATION_DIMENSION_HISTORY.replace(
    "SELECT station_id, fetched_at AS valid_from,", ", hist AS (SELECT station_id, fetched_at AS valid_from,", 1
) + """
)
SELECT station_id, valid_from AS changed_at, old_capacity, capacity AS new_capacity FROM (
  SELECT *, lag(capacity) OVER (PARTITION BY station_id ORDER BY valid_from) AS old_capacity,
    row_number() OVER (PARTITION BY station_id ORDER BY valid_from) AS n FROM hist)
WHERE n > 1 AND capacity IS DISTINCT FROM old_capacity
"""

_JOINED = _D.replace("WITH first_copy AS (", STATION_ENTRIES_CTE.strip().removeprefix("WITH") + ", first_copy AS (", 1)

STATION_UTILIZATION = "WITH " + _JOINED.strip().removeprefix("WITH") + """
SELECT d.station_id, date_trunc('minute', v.publish_time) AS minute_start, any_value(d.capacity) AS capacity,
  avg(v.available_bikes) AS avg_available_bikes, avg(v.available_bikes) / any_value(d.capacity) AS utilization
FROM valid v JOIN current_dim d ON v.station_id = CAST(d.station_id AS VARCHAR)
WHERE d.capacity > 0 GROUP BY 1, 2
"""

REGION_AVAILABILITY_ROLLUP = "WITH " + _JOINED.strip().removeprefix("WITH") + """
, per AS (
  SELECT d.station_id, any_value(d.region_id) AS region_id, any_value(d.capacity) AS capacity, date_trunc('minute', v.publish_time) AS minute_start,
    avg(v.available_bikes) AS ab, avg(v.available_docks) AS ad
  FROM valid v JOIN current_dim d ON v.station_id = CAST(d.station_id AS VARCHAR) GROUP BY d.station_id, 4
)
SELECT region_id, minute_start, count(*) AS stations, sum(ab) AS sum_avg_available_bikes, sum(ad) AS sum_avg_available_docks,
  sum(capacity)::BIGINT AS total_capacity
FROM per GROUP BY 1, 2
"""

STATIONS_WITHOUT_STATUS = "WITH " + _JOINED.strip().removeprefix("WITH") + """
SELECT station_id, name, capacity, last_seen FROM current_dim d
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.station_id = CAST(d.station_id AS VARCHAR))
"""

STATUS_WITHOUT_STATION_INFO = "WITH " + _JOINED.strip().removeprefix("WITH") + """
SELECT station_id, count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM current_dim d WHERE v.station_id = CAST(d.station_id AS VARCHAR))
GROUP BY 1
"""

CAPACITY_MISMATCH_REPORT = "WITH " + _JOINED.strip().removeprefix("WITH") + """
SELECT d.station_id, any_value(d.capacity) AS capacity, count(*) AS readings,
  count(*) FILTER (WHERE CAST(v.available_bikes AS BIGINT) + v.disabled_bikes + v.available_docks + v.disabled_docks <> d.capacity) AS mismatched,
  max(abs(CAST(v.available_bikes AS BIGINT) + v.disabled_bikes + v.available_docks + v.disabled_docks - d.capacity)) AS max_abs_gap
FROM valid v JOIN current_dim d ON v.station_id = CAST(d.station_id AS VARCHAR)
WHERE d.capacity IS NOT NULL GROUP BY 1
"""

_STATES = f"""
, states AS (
  SELECT d.station_id, d.lat, d.lon, d.region_id, d.capacity, s.available_bikes, s.available_docks, s.rent_status
  FROM current_dim d JOIN (
    SELECT * FROM valid WHERE publish_time <= {_AS_OF}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY publish_time DESC, message_id DESC) = 1
  ) s ON s.station_id = CAST(d.station_id AS VARCHAR)
)
"""

_DIST = """2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))))"""

REBALANCING_NEEDS_BY_REGION = "WITH " + _JOINED.strip().removeprefix("WITH") + _STATES + """
SELECT region_id, count(*) AS stations,
  coalesce(sum(floor(capacity / 2) - available_bikes) FILTER (WHERE floor(capacity / 2) - available_bikes > 0), 0)::BIGINT AS deficit,
  coalesce(sum(available_bikes - floor(capacity / 2)) FILTER (WHERE floor(capacity / 2) - available_bikes < 0), 0)::BIGINT AS surplus,
  count(*) FILTER (WHERE available_bikes < 0.1 * capacity) AS low_stations,
  count(*) FILTER (WHERE available_docks < 0.1 * capacity) AS high_stations
FROM states WHERE capacity > 0 GROUP BY 1
"""

NEAREST_STATIONS = STATION_ENTRIES_CTE + f"""
, pts AS (SELECT station_id, lat, lon FROM current_dim WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT a.station_id, CAST(row_number() OVER (PARTITION BY a.station_id ORDER BY {_DIST}, b.station_id) AS INTEGER) AS neighbor_rank,
  b.station_id AS neighbor_id, {_DIST} AS distance_m
FROM pts a JOIN pts b ON a.station_id <> b.station_id
QUALIFY neighbor_rank <= 3
"""

EMPTY_STATION_ALTERNATIVES = "WITH " + _JOINED.strip().removeprefix("WITH") + _STATES + f"""
, pos AS (SELECT * FROM states WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT a.station_id, b.station_id AS alt_station_id, {_DIST} AS distance_m, b.available_bikes AS alt_available_bikes
FROM pos a JOIN pos b ON a.station_id <> b.station_id AND b.available_bikes > 0 AND b.rent_status
WHERE a.available_bikes <= 0
QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY {_DIST}, b.station_id) = 1
"""
