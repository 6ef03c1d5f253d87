"""Reference SQL (DuckDB dialect) for the report jobs over decoded readings.

Each constant is a complete query over the landed tables registered as views
under their own names; ``valid`` is the set of decoded valid messages defined
in ``reference_sql.DECODED_MESSAGES_CTE``.  Window functions here run over
whole stations, which is fine for checking on small data; the Spark jobs
compute the same results with skew-safe plans.
"""

from dockpulse.plans.reference_sql import DECODED_MESSAGES_CTE as _D

_AS_OF = "TIMESTAMPTZ '2026-06-01 07:40:00+00'"

STATION_MINUTE_AVERAGES = _D + """
SELECT station_id, date_trunc('minute', publish_time) AS minute_start,
  avg(available_bikes) AS avg_available_bikes, avg(disabled_bikes) AS avg_disabled_bikes,
  avg(available_docks) AS avg_available_docks, avg(disabled_docks) AS avg_disabled_docks, count(*) AS readings
FROM valid GROUP BY 1, 2
"""

CURRENT_STATION_STATUS = _D + """
SELECT station_id, message_id, publish_time, available_bikes, disabled_bikes, available_docks, disabled_docks,
  rent_status, available_key_id, last_reported, count(*) OVER (PARTITION BY station_id) AS message_count
FROM valid
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY publish_time DESC, message_id DESC) = 1
"""

STATION_STATUS_AS_OF = _D + f"""
SELECT station_id, message_id, publish_time, available_bikes, disabled_bikes, available_docks, disabled_docks, rent_status,
  (epoch_us({_AS_OF}) - epoch_us(publish_time)) / 1e6 AS age_seconds
FROM valid WHERE publish_time <= {_AS_OF}
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY publish_time DESC, message_id DESC) = 1
"""

STATION_FIRST_LAST_SEEN = _D + """
SELECT station_id, min(publish_time) AS first_seen, max(publish_time) AS last_seen, count(*) AS readings,
  count(DISTINCT last_reported) AS distinct_reports, avg(CAST(rent_status AS INTEGER)) AS renting_share
FROM valid GROUP BY 1
"""

DUPLICATE_CONTENT_REPORT = _D + """
, per_content AS (
  SELECT station_id, count(*) AS c FROM valid
  GROUP BY station_id, available_bikes, disabled_bikes, available_docks, disabled_docks, rent_status, available_key_id, last_reported
)
SELECT station_id, sum(c)::BIGINT AS messages, count(*) AS distinct_contents, max(c) AS max_copies, sum(c) / count(*) AS copy_ratio
FROM per_content GROUP BY 1
"""

STALE_REPORT_DETECTION = _D + """
, lagged AS (SELECT station_id, publish_time, epoch_us(publish_time) / 1e6 - last_reported AS lag FROM valid)
SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE lag > 300) AS stale_readings,
  count(*) FILTER (WHERE lag IS NULL) AS unknown_readings, max(lag) AS max_lag_seconds,
  max(publish_time) FILTER (WHERE lag > 300) AS last_stale_at
FROM lagged GROUP BY 1
"""

COUNT_ANOMALIES = _D + """
, t AS (
  SELECT *, CAST(available_bikes AS BIGINT) + disabled_bikes + available_docks + disabled_docks AS total FROM valid
), usual AS (
  SELECT station_id, arg_max(total, (n, total)) AS usual_total
  FROM (SELECT station_id, total, count(*) AS n FROM t GROUP BY 1, 2) GROUP BY 1
)
SELECT message_id, t.station_id, publish_time, total, usual_total,
  CASE WHEN least(available_bikes, disabled_bikes, available_docks, disabled_docks) < 0 THEN 'negative' ELSE 'total_gap' END AS reason
FROM t JOIN usual USING (station_id)
WHERE least(available_bikes, disabled_bikes, available_docks, disabled_docks) < 0 OR abs(total - usual_total) >= 3
"""

TOP_EMPTY_STATIONS = _D + """
, per AS (
  SELECT station_id, count(*) AS readings, count(*) FILTER (WHERE available_bikes <= 0) AS empty_readings
  FROM valid GROUP BY 1 HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY empty_readings / readings DESC, readings DESC, encode(station_id)) AS INTEGER) AS rank,
  station_id, readings, empty_readings, empty_readings / readings AS empty_share
FROM per ORDER BY rank LIMIT 10
"""

_ORDERED = """
, ordered AS (
  SELECT *, lag(available_bikes) OVER w AS prev_bikes, lag(available_docks) OVER w AS prev_docks,
    lag(disabled_bikes) OVER w AS prev_dbikes, lag(disabled_docks) OVER w AS prev_ddocks,
    lag(rent_status) OVER w AS prev_rent, row_number() OVER w AS rn,
    lead(publish_time) OVER w AS next_time
  FROM valid WINDOW w AS (PARTITION BY station_id ORDER BY publish_time, message_id)
)
"""

BIKE_FLOW_ESTIMATE = _D + _ORDERED + """
SELECT station_id, date_trunc('minute', publish_time) AS minute_start,
  coalesce(sum(prev_bikes - available_bikes) FILTER (WHERE available_bikes < prev_bikes), 0)::BIGINT AS taken,
  coalesce(sum(available_bikes - prev_bikes) FILTER (WHERE available_bikes > prev_bikes), 0)::BIGINT AS returned,
  (coalesce(sum(available_bikes - prev_bikes) FILTER (WHERE available_bikes > prev_bikes), 0)
   - coalesce(sum(prev_bikes - available_bikes) FILTER (WHERE available_bikes < prev_bikes), 0))::BIGINT AS net
FROM ordered WHERE rn > 1 GROUP BY 1, 2
"""

STATUS_CHANGE_EVENTS = _D + _ORDERED + """
SELECT station_id, message_id, publish_time, available_bikes, disabled_bikes, available_docks, disabled_docks, rent_status,
  TRY_CAST(CAST(available_bikes AS BIGINT) - prev_bikes AS INTEGER) AS delta_available_bikes,
  TRY_CAST(CAST(available_docks AS BIGINT) - prev_docks AS INTEGER) AS delta_available_docks
FROM ordered
WHERE rn = 1 OR available_bikes IS DISTINCT FROM prev_bikes OR disabled_bikes IS DISTINCT FROM prev_dbikes
  OR available_docks IS DISTINCT FROM prev_docks OR disabled_docks IS DISTINCT FROM prev_ddocks
  OR rent_status IS DISTINCT FROM prev_rent
"""


def state_intervals(condition: str) -> str:
    """Reference SQL for periods during which ``condition`` holds on a station's ordered readings."""
    return _D + f"""
, flagged AS (
  SELECT station_id, publish_time, message_id, coalesce({condition}, false) AS flag,
    row_number() OVER (PARTITION BY station_id ORDER BY publish_time, message_id) AS rn
  FROM valid
), marked AS (
  SELECT *, CASE WHEN rn = 1 OR flag <> lag(flag) OVER w THEN 1 ELSE 0 END AS change
  FROM flagged WINDOW w AS (PARTITION BY station_id ORDER BY publish_time, message_id)
), runs AS (
  SELECT *, sum(change) OVER (PARTITION BY station_id ORDER BY publish_time, message_id ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
), per_run AS (
  SELECT station_id, run, bool_and(flag) AS flag, min(publish_time) AS started_at, count(*) AS readings FROM runs GROUP BY 1, 2
), bounded AS (
  SELECT *, lead(started_at) OVER (PARTITION BY station_id ORDER BY run) AS ended_at FROM per_run
)
SELECT station_id, started_at, ended_at, readings, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM bounded WHERE flag
"""


EMPTY_STATION_INTERVALS = state_intervals("available_bikes <= 0")
FULL_STATION_INTERVALS = state_intervals("available_docks <= 0")
STATION_OUTAGE_INTERVALS = state_intervals("NOT rent_status")

TIME_WEIGHTED_AVAILABILITY = _D + """
, held AS (
  SELECT station_id, available_bikes, epoch_us(publish_time) AS s,
    coalesce(epoch_us(lead(publish_time) OVER (PARTITION BY station_id ORDER BY publish_time, message_id)),
             epoch_us(date_trunc('minute', publish_time)) + 60000000) AS e
  FROM valid
), spans AS (
  SELECT station_id, available_bikes, s, e, unnest(range(s - s % 60000000, e, 60000000)) AS m FROM held WHERE e > s
), parts AS (
  SELECT station_id, m, available_bikes, (least(e, m + 60000000) - greatest(s, m)) / 1e6 AS d FROM spans
)
SELECT station_id, make_timestamp(m) AS minute_start, sum(available_bikes * d) / sum(d) AS tw_available_bikes,
  sum(d) AS covered_seconds
FROM parts GROUP BY 1, 2 HAVING sum(d) > 0
"""

STATION_SECOND_GRID_FILL = _D + """
, bounds AS (
  SELECT station_id, date_trunc('second', min(publish_time)) AS a, date_trunc('second', max(publish_time)) AS z FROM valid GROUP BY 1
), grid AS (
  SELECT station_id, unnest(generate_series(a, z, INTERVAL 1 SECOND)) AS second_start FROM bounds
), ranked AS (
  SELECT station_id, date_trunc('second', publish_time) AS sec, available_bikes, available_docks, message_id
  FROM valid QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('second', publish_time)
                                        ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT g.station_id, g.second_start, r.available_bikes, r.available_docks, r.message_id AS source_message_id
FROM grid g ASOF JOIN ranked r ON g.station_id = r.station_id AND g.second_start >= r.sec
"""

NETWORK_AVAILABILITY_PER_SECOND = _D + """
, bounds AS (
  SELECT date_trunc('second', min(publish_time)) AS a, date_trunc('second', max(publish_time)) AS z FROM valid
), grid AS (
  SELECT unnest(generate_series(a, z, INTERVAL 1 SECOND)) AS second_start FROM bounds
), stations AS (SELECT DISTINCT station_id FROM valid
), ranked AS (
  SELECT station_id, date_trunc('second', publish_time) AS sec, available_bikes, available_docks
  FROM valid QUALIFY row_number() OVER (PARTITION BY station_id, date_trunc('second', publish_time)
                                        ORDER BY publish_time DESC, message_id DESC) = 1
), pairs AS (SELECT * FROM grid CROSS JOIN stations
), latest AS (
  SELECT p.second_start, r.available_bikes, r.available_docks
  FROM pairs p ASOF JOIN ranked r ON p.station_id = r.station_id AND p.second_start >= r.sec
)
SELECT g.second_start, count(l.available_bikes) AS stations_reporting,
  coalesce(sum(l.available_bikes), 0)::BIGINT AS total_available_bikes, coalesce(sum(l.available_docks), 0)::BIGINT AS total_available_docks
FROM grid g LEFT JOIN latest l USING (second_start) GROUP BY 1
"""

MESSAGE_RATE_PER_MINUTE = _D + """
, d AS (SELECT date_trunc('minute', publish_time) AS minute_start, station_id, reject_reason IS NULL AS ok FROM decoded WHERE publish_time IS NOT NULL
), per_station AS (SELECT minute_start, station_id, count(*) AS n FROM d WHERE ok GROUP BY 1, 2
), top AS (
  SELECT minute_start, count(*) AS stations, arg_min(station_id, (-n, encode(station_id))) AS top_station, max(n) AS top_station_messages
  FROM per_station GROUP BY 1
)
SELECT minute_start, count(*) AS messages, count(*) FILTER (WHERE ok) AS valid, coalesce(any_value(stations), 0) AS stations,
  any_value(top_station) AS top_station, any_value(top_station_messages) AS top_station_messages
FROM d LEFT JOIN top USING (minute_start) GROUP BY 1
"""

REJECT_REASON_SUMMARY = _D + """
, d AS (SELECT date_trunc('minute', publish_time) AS minute_start, reject_reason FROM decoded
), tot AS (SELECT minute_start, count(*) AS n FROM d GROUP BY 1)
SELECT d.minute_start, reject_reason, count(*) AS rejected, count(*) / any_value(tot.n) AS share
FROM d JOIN tot ON d.minute_start IS NOT DISTINCT FROM tot.minute_start
WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

MESSAGE_LATENESS_PROFILE = """
SELECT date_trunc('minute', landed_at) AS minute_start, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(publish_time)) / 1e6 > 5) AS late_5s,
  count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(publish_time)) / 1e6 > 60) AS late_60s,
  max((epoch_us(landed_at) - epoch_us(publish_time)) / 1e6) AS max_lag_seconds,
  avg((epoch_us(landed_at) - epoch_us(publish_time)) / 1e6) AS mean_lag_seconds
FROM station_messages WHERE publish_time IS NOT NULL GROUP BY 1
"""

DEDUPLICATE_MESSAGES = """
SELECT message_id, value, publish_time, landed_at AS first_landed_at,
  count(*) OVER (PARTITION BY message_id) AS deliveries
FROM station_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY landed_at) = 1
"""
