"""Reference SQL (DuckDB dialect) for the station-status feed document jobs."""

from dockpulse.plans.reference_sql_stations import _int

STATUS_DOCS_CTE = """
WITH docs AS (
  SELECT *, http_status = 200 AND coalesce(json_valid(body), false) AS ok0 FROM status_snapshots
), classified AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN NOT ok0 OR json_type(CASE WHEN ok0 THEN body END) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(CASE WHEN ok0 THEN body END, '$.data.stations'), 'NULL') <> 'ARRAY' THEN 'no_stations'
    END AS reason
  FROM docs
), usable AS (SELECT * FROM classified WHERE reason IS NULL
), entries AS (
  SELECT snapshot_id, cycle_id, fetched_at, CAST(i AS INTEGER) AS entry_index, json_extract(body, '$.data.stations[' || i || ']') AS e
  FROM usable, range(CAST(json_array_length(body, '$.data.stations') AS BIGINT)) AS r(i)
)
"""

SNAPSHOT_VALIDATION = STATUS_DOCS_CTE + """
SELECT snapshot_id, reason IS NULL AS usable, reason,
  CASE WHEN reason IS NULL THEN CAST(json_array_length(body, '$.data.stations') AS INTEGER) END AS station_entries
FROM classified
"""

UNION_SNAPSHOTS = STATUS_DOCS_CTE + """
, per_cycle AS (SELECT cycle_id, count(*) AS documents FROM usable GROUP BY 1)
SELECT cycle_id, json_extract_string(e, '$.station_id') AS station_id, count(*) AS copies, any_value(documents) AS documents
FROM entries JOIN per_cycle USING (cycle_id) GROUP BY 1, 2
"""

CYCLE_COPY_CONSISTENCY = STATUS_DOCS_CTE + """
SELECT cycle_id, count(*) AS documents, count(*) FILTER (WHERE reason IS NULL) AS usable,
  count(DISTINCT body) FILTER (WHERE reason IS NULL) AS distinct_bodies,
  count(DISTINCT body) FILTER (WHERE reason IS NULL) <= 1 AS identical,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM classified GROUP BY 1
"""

_CONFORMED = f"""
, conformed AS (
  SELECT snapshot_id, entry_index, fetched_at,
    {_int("json_extract(e, '$.station_id')")} AS station_id,
    CASE WHEN json_type(json_extract(e, '$.eightd_has_available_keys')) = 'BOOLEAN' THEN CAST(json_extract_string(e, '$.eightd_has_available_keys') AS BOOLEAN)
         WHEN json_type(json_extract(e, '$.eightd_has_available_keys')) = 'VARCHAR' AND lower(json_extract_string(e, '$.eightd_has_available_keys')) IN ('true', 'false')
           THEN lower(json_extract_string(e, '$.eightd_has_available_keys')) = 'true' END AS eightd_has_available_keys,
    {_int("json_extract(e, '$.num_bikes_available')")} AS num_bikes_available,
    {_int("json_extract(e, '$.num_bikes_disabled')")} AS num_bikes_disabled,
    {_int("json_extract(e, '$.num_docks_available')")} AS num_docks_available,
    {_int("json_extract(e, '$.num_docks_disabled')")} AS num_docks_disabled,
    CASE WHEN json_type(json_extract(e, '$.is_renting')) <> 'NULL' THEN json_extract_string(e, '$.is_renting') END AS is_renting,
    {_int("json_extract(e, '$.last_reported')")} AS last_reported
  FROM entries
)
"""

CONFORM_RECORDS = STATUS_DOCS_CTE + _CONFORMED + """
SELECT snapshot_id, entry_index, station_id, eightd_has_available_keys, num_bikes_available, num_bikes_disabled,
  num_docks_available, num_docks_disabled, is_renting, last_reported FROM conformed
"""

NORMALIZE_STATUS = STATUS_DOCS_CTE + _CONFORMED + """
SELECT snapshot_id, entry_index, station_id, eightd_has_available_keys AS available_key_id,
  num_bikes_available AS available_bikes, num_bikes_disabled AS disabled_bikes,
  num_docks_available AS available_docks, num_docks_disabled AS disabled_docks,
  coalesce(TRY_CAST(trim(is_renting) AS DOUBLE) <> 0, false) OR coalesce(lower(is_renting) = 'true', false) AS rent_status,
  last_reported
FROM conformed
"""

FEED_FRESHNESS = STATUS_DOCS_CTE + _CONFORMED + """
, heads AS (
  SELECT snapshot_id, fetched_at,
    CASE WHEN json_type(body, '$.last_updated') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(body, '$.last_updated') AS BIGINT) END AS last_updated
  FROM usable
), per AS (
  SELECT snapshot_id, count(*) AS entries,
    count(*) FILTER (WHERE last_reported < epoch_us(fetched_at) / 1e6 - 300) AS stale_entries,
    count(*) FILTER (WHERE last_reported IS NULL) AS unknown_entries
  FROM conformed GROUP BY 1
)
SELECT h.snapshot_id, h.fetched_at, h.last_updated, epoch_us(h.fetched_at) / 1e6 - h.last_updated AS feed_age_seconds,
  coalesce(p.entries, 0) AS entries, coalesce(p.stale_entries, 0) AS stale_entries, coalesce(p.unknown_entries, 0) AS unknown_entries
FROM heads h LEFT JOIN per p USING (snapshot_id)
"""

SCHEMA_DRIFT_FIELDS = STATUS_DOCS_CTE + """
, objs AS (SELECT snapshot_id, entry_index, json_keys(e) AS keys FROM entries WHERE json_type(e) = 'OBJECT'
), declared(field) AS (VALUES ('station_id'), ('eightd_has_available_keys'), ('num_bikes_available'), ('num_bikes_disabled'),
  ('num_docks_available'), ('num_docks_disabled'), ('is_renting'), ('last_reported'))
, extra AS (
  SELECT k AS field, false AS declared, count(*) AS entries, count(DISTINCT snapshot_id) AS documents
  FROM (SELECT snapshot_id, unnest(keys) AS k FROM objs) WHERE k NOT IN (SELECT field FROM declared) GROUP BY 1
), lacking AS (
  SELECT d.field, true AS declared, count(o.snapshot_id) AS entries, count(DISTINCT o.snapshot_id) AS documents
  FROM declared d LEFT JOIN objs o ON NOT list_contains(o.keys, d.field) GROUP BY 1
)
SELECT * FROM extra UNION ALL SELECT * FROM lacking
"""

EXPLODE_STATIONS = STATUS_DOCS_CTE + """
SELECT snapshot_id, fetched_at, entry_index,
  json_extract_string(e, '$.station_id') AS station_id,
  json_extract_string(e, '$.eightd_has_available_keys') AS eightd_has_available_keys,
  json_extract_string(e, '$.num_bikes_available') AS num_bikes_available,
  json_extract_string(e, '$.num_bikes_disabled') AS num_bikes_disabled,
  json_extract_string(e, '$.num_docks_available') AS num_docks_available,
  json_extract_string(e, '$.num_docks_disabled') AS num_docks_disabled,
  json_extract_string(e, '$.is_renting') AS is_renting,
  json_extract_string(e, '$.last_reported') AS last_reported
FROM entries
"""
