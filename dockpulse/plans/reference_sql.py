"""Reference SQL (DuckDB dialect) stating what the message-log jobs compute.

Each constant is a complete query over the landed tables registered as views
under their own names.  The test suite runs them in DuckDB and compares the
results with the Spark jobs; they are executable specifications, not a
second implementation used at run time.
"""

# Distinct messages decoded into reading fields, with the reject reason.
DECODED_MESSAGES_CTE = """
WITH first_copy AS (
  SELECT message_id, value, publish_time FROM station_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY landed_at) = 1
), parsed AS (
  SELECT *, coalesce(json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok FROM first_copy
), guarded AS (
  SELECT *, CASE WHEN ok THEN value END AS jv FROM parsed
), typed AS (
  SELECT *,
    CASE WHEN ok THEN json_type(jv, '$.station_id') END AS t_sid,
    CASE WHEN ok THEN json_type(jv, '$.available_bikes') END AS t_ab,
    CASE WHEN ok THEN json_type(jv, '$.disabled_bikes') END AS t_db,
    CASE WHEN ok THEN json_type(jv, '$.available_docks') END AS t_ad,
    CASE WHEN ok THEN json_type(jv, '$.disabled_docks') END AS t_dd,
    CASE WHEN ok THEN json_type(jv, '$.rent_status') END AS t_rs,
    CASE WHEN ok THEN json_type(jv, '$.available_key_id') END AS t_key,
    CASE WHEN ok THEN json_type(jv, '$.last_reported') END AS t_rep,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.available_bikes') AS BIGINT) END AS v_ab,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.disabled_bikes') AS BIGINT) END AS v_db,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.available_docks') AS BIGINT) END AS v_ad,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(jv, '$.disabled_docks') AS BIGINT) END AS v_dd
  FROM guarded
), classified AS (
  SELECT *,
    CASE
      WHEN NOT ok THEN 'malformed'
      WHEN t_sid IS NOT NULL AND t_sid <> 'NULL' AND t_sid NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'malformed'
      WHEN t_rs IS NOT NULL AND t_rs <> 'NULL' AND t_rs <> 'BOOLEAN' THEN 'malformed'
      WHEN t_ab IS NOT NULL AND t_ab <> 'NULL' AND (t_ab NOT IN ('BIGINT', 'UBIGINT') OR v_ab IS NULL OR v_ab NOT BETWEEN -2147483648 AND 2147483647) THEN 'malformed'
      WHEN t_db IS NOT NULL AND t_db <> 'NULL' AND (t_db NOT IN ('BIGINT', 'UBIGINT') OR v_db IS NULL OR v_db NOT BETWEEN -2147483648 AND 2147483647) THEN 'malformed'
      WHEN t_ad IS NOT NULL AND t_ad <> 'NULL' AND (t_ad NOT IN ('BIGINT', 'UBIGINT') OR v_ad IS NULL OR v_ad NOT BETWEEN -2147483648 AND 2147483647) THEN 'malformed'
      WHEN t_dd IS NOT NULL AND t_dd <> 'NULL' AND (t_dd NOT IN ('BIGINT', 'UBIGINT') OR v_dd IS NULL OR v_dd NOT BETWEEN -2147483648 AND 2147483647) THEN 'malformed'
      WHEN coalesce(t_sid, 'NULL') = 'NULL' OR coalesce(t_rs, 'NULL') = 'NULL' OR coalesce(t_ab, 'NULL') = 'NULL'
        OR coalesce(t_db, 'NULL') = 'NULL' OR coalesce(t_ad, 'NULL') = 'NULL' OR coalesce(t_dd, 'NULL') = 'NULL'
        OR publish_time IS NULL THEN 'missing_field'
    END AS reject_reason
  FROM typed
), decoded AS (
  SELECT message_id,
    CASE WHEN ok THEN json_extract_string(jv, '$.station_id') END AS station_id,
    TRY_CAST(v_ab AS INTEGER) AS available_bikes, TRY_CAST(v_db AS INTEGER) AS disabled_bikes,
    TRY_CAST(v_ad AS INTEGER) AS available_docks, TRY_CAST(v_dd AS INTEGER) AS disabled_docks,
    CASE WHEN t_rs = 'BOOLEAN' THEN CAST(json_extract_string(jv, '$.rent_status') AS BOOLEAN) END AS rent_status,
    CASE WHEN t_key = 'BOOLEAN' THEN CAST(json_extract_string(jv, '$.available_key_id') AS BOOLEAN) END AS available_key_id,
    CASE WHEN t_rep IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(jv, '$.last_reported') AS BIGINT) END AS last_reported,
    publish_time, reject_reason, value
  FROM classified
), valid AS (
  SELECT * FROM decoded WHERE reject_reason IS NULL
)
"""

DECODED_MESSAGES = DECODED_MESSAGES_CTE + """
SELECT message_id,
  CASE WHEN reject_reason IS NULL THEN station_id END AS station_id,
  CASE WHEN reject_reason IS NULL THEN available_bikes END AS available_bikes,
  CASE WHEN reject_reason IS NULL THEN disabled_bikes END AS disabled_bikes,
  CASE WHEN reject_reason IS NULL THEN available_docks END AS available_docks,
  CASE WHEN reject_reason IS NULL THEN disabled_docks END AS disabled_docks,
  CASE WHEN reject_reason IS NULL THEN rent_status END AS rent_status,
  CASE WHEN reject_reason IS NULL THEN available_key_id END AS available_key_id,
  CASE WHEN reject_reason IS NULL THEN last_reported END AS last_reported,
  publish_time, reject_reason
FROM decoded
"""

REJECTED_MESSAGES = DECODED_MESSAGES_CTE + """
SELECT message_id, value, publish_time, reject_reason FROM decoded WHERE reject_reason IS NOT NULL
"""

# Window label: end minus one millisecond as UTC ISO text.
_LABEL = "strftime(make_timestamp((epoch_ms(w.ws) + 4999) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ')"

# Five 5-second windows sliding by 1 second per valid message.
_WINDOWED = """
, windowed AS (
  SELECT v.*, make_timestamp((CAST(floor(epoch_us(v.publish_time) / 1000000) AS BIGINT) - i) * 1000000) AS ws
  FROM valid v CROSS JOIN range(5) AS r(i)
)
"""

STATION_WINDOW_MEANS = DECODED_MESSAGES_CTE + _WINDOWED + f"""
SELECT w.station_id, w.ws AS window_start, {_LABEL} AS window_ts,
  avg(w.available_bikes) AS avg_available_bikes, avg(w.disabled_bikes) AS avg_disabled_bikes,
  avg(w.available_docks) AS avg_available_docks, avg(w.disabled_docks) AS avg_disabled_docks
FROM windowed w GROUP BY w.station_id, w.ws
"""


def single_metric_means(metric: str) -> str:
    """Reference SQL for the mean of one count per station and window."""
    return DECODED_MESSAGES_CTE + _WINDOWED + f"""
SELECT w.station_id, w.ws AS window_start, {_LABEL} AS window_ts, avg(w.{metric}) AS avg_{metric}
FROM windowed w GROUP BY w.station_id, w.ws
"""


AVG_AVAILABLE_BIKES = single_metric_means("available_bikes")
AVG_DISABLED_BIKES = single_metric_means("disabled_bikes")
AVG_AVAILABLE_DOCKS = single_metric_means("available_docks")
AVG_DISABLED_DOCKS = single_metric_means("disabled_docks")

SLIDING_WINDOW_ASSIGNMENT = DECODED_MESSAGES_CTE + _WINDOWED + """
SELECT w.message_id, w.station_id, w.ws AS window_start, w.ws + INTERVAL 5 SECOND AS window_end FROM windowed w
"""

# Legacy text lines parsed by field position.
_PARSED_LINES = """
WITH f AS (
  SELECT file_path, line_no, line, string_split(line, ',') AS p FROM legacy_average_lines
), classified AS (
  SELECT *, CASE
    WHEN len(p) < 6 THEN 'short'
    WHEN NOT (regexp_full_match(trim(p[2], ' \t\r\n'), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
          AND regexp_full_match(trim(p[3], ' \t\r\n'), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
          AND regexp_full_match(trim(p[4], ' \t\r\n'), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
          AND regexp_full_match(trim(p[5], ' \t\r\n'), '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'))
      THEN 'bad_number' END AS error
  FROM f
)
"""

PARSED_AVERAGE_LINES = _PARSED_LINES + """
SELECT file_path, line_no,
  CASE WHEN error IS NULL THEN p[1] END AS station_id,
  CASE WHEN error IS NULL THEN CAST(trim(p[2], ' \t\r\n') AS DOUBLE) END AS avg_available_bikes,
  CASE WHEN error IS NULL THEN CAST(trim(p[3], ' \t\r\n') AS DOUBLE) END AS avg_disabled_bikes,
  CASE WHEN error IS NULL THEN CAST(trim(p[4], ' \t\r\n') AS DOUBLE) END AS avg_available_docks,
  CASE WHEN error IS NULL THEN CAST(trim(p[5], ' \t\r\n') AS DOUBLE) END AS avg_disabled_docks,
  CASE WHEN error IS NULL THEN p[6] END AS window_ts, error
FROM classified
"""

RELOADED_AVERAGE_LINES = _PARSED_LINES.replace("FROM legacy_average_lines", "FROM (SELECT DISTINCT file_path, line_no, line FROM legacy_average_lines)") + """
SELECT file_path, line_no, p[1] AS station_id,
  CAST(trim(p[2], ' \t\r\n') AS DOUBLE) AS avg_available_bikes, CAST(trim(p[3], ' \t\r\n') AS DOUBLE) AS avg_disabled_bikes,
  CAST(trim(p[4], ' \t\r\n') AS DOUBLE) AS avg_available_docks, CAST(trim(p[5], ' \t\r\n') AS DOUBLE) AS avg_disabled_docks,
  p[6] AS window_ts,
  TRY_CAST(try_strptime(trim(p[6], ' \t\r\n'), '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS timestamp
FROM classified WHERE error IS NULL
"""

TABLE_ROWS = STATION_WINDOW_MEANS.replace(
    "SELECT w.station_id, w.ws AS window_start, " + _LABEL + " AS window_ts,",
    "SELECT w.station_id, make_timestamp(epoch_us(w.ws) + 4999000) AS timestamp,",
).replace("avg(w.available_bikes) AS avg_available_bikes, avg(w.disabled_bikes) AS avg_disabled_bikes,",
          "avg(w.available_bikes) AS available_bikes, avg(w.disabled_bikes) AS disabled_bikes,").replace(
    "avg(w.available_docks) AS avg_available_docks, avg(w.disabled_docks) AS avg_disabled_docks",
    "avg(w.available_docks) AS available_docks, avg(w.disabled_docks) AS disabled_docks")

WINDOW_LABELS = DECODED_MESSAGES_CTE + _WINDOWED + f"""
SELECT DISTINCT w.ws AS window_start, w.ws + INTERVAL 5 SECOND AS window_end, {_LABEL} AS window_ts FROM windowed w
"""

KEYED_AVAILABLE_BIKES = DECODED_MESSAGES_CTE + _WINDOWED + f"""
SELECT w.station_id, w.ws AS window_start, {_LABEL} AS window_ts, w.message_id, w.available_bikes AS metric_value FROM windowed w
"""

# Text lines of the earlier run and the log's window means as rows of one averages table.
AVERAGES_TABLE = f"""
SELECT station_id, avg_available_bikes AS available_bikes, avg_disabled_bikes AS disabled_bikes,
  avg_available_docks AS available_docks, avg_disabled_docks AS disabled_docks, timestamp
FROM ({RELOADED_AVERAGE_LINES})
UNION ALL
SELECT station_id, available_bikes, disabled_bikes, available_docks, disabled_docks, timestamp AT TIME ZONE 'UTC' FROM ({TABLE_ROWS})
"""

# Windows that a message reached after the watermark (greatest earlier publish time minus 5 seconds) had passed their end.
CORRECTED_AVERAGES = DECODED_MESSAGES_CTE + """
, landed AS (
  SELECT v.*, max(v.publish_time) OVER (ORDER BY l.landed_at, v.message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM valid v JOIN (SELECT message_id, min(landed_at) AS landed_at FROM station_messages GROUP BY message_id) l USING (message_id)
)
""" + _WINDOWED.replace("FROM valid v", "FROM landed v") + f"""
SELECT w.station_id, w.ws AS window_start, {_LABEL} AS window_ts,
  avg(w.available_bikes) AS avg_available_bikes, avg(w.disabled_bikes) AS avg_disabled_bikes,
  avg(w.available_docks) AS avg_available_docks, avg(w.disabled_docks) AS avg_disabled_docks,
  count(*) AS messages, count(*) FILTER (epoch_us(w.ws) + 5000000 <= epoch_us(w.watermark)) AS late_messages
FROM windowed w GROUP BY w.station_id, w.ws HAVING late_messages > 0
"""
