"""Reference SQL for DuckDB, stating what the batch queries return.

Each constant is one query over the tables registered as views under their
own names (``sensor_messages``, ``device_settings``, ``settings_changes``,
``gateway_profiles``). The tests run them next to the Spark queries and
compare the results. They are written independently of the Spark code:
DuckDB parses each payload with its own JSON reader.
"""

# One decoded reading per record. DuckDB's JSON reader keeps the first of a
# repeated member, rejects truncated text and trailing junk.
DECODED_READINGS_SQL = r"""
WITH raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0
                   AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM sensor_messages
), f AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, j,
         json_extract_string(j, '$.value') AS v_text,
         json_extract_string(j, '$.event_ts') AS e_text,
         json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.deviceID') AS deviceID,
         json_extract_string(j, '$.gatewayID') AS gatewayID
  FROM raw
), t AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, j,
         TRY_CAST(v_text AS DOUBLE) AS value, type, deviceID, gatewayID,
         CASE WHEN regexp_full_match(trim(e_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(e_text) AS BIGINT)
              ELSE TRY_CAST(trunc(TRY_CAST(e_text AS DOUBLE)) AS BIGINT) END AS event_ts
  FROM f
)
SELECT kafka_partition, kafka_offset, kafka_ts, j, value, type, deviceID, gatewayID, event_ts,
       make_timestamp(CAST(floor(event_ts / 1000.0) AS BIGINT) * 1000000) AS ts
FROM t
"""

DECODE_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, value, type, deviceID, gatewayID, event_ts, ts
FROM ({DECODED_READINGS_SQL}) r
"""

SETTINGS_JOIN_SQL = f"""
SELECT r.kafka_partition, r.kafka_offset, r.deviceID, r.type, r.gatewayID, r.value, r.event_ts,
       s.threshold, s.minThreshold, s.maxThreshold, s.label, s.unit, s.updated_at
FROM ({DECODED_READINGS_SQL}) r
JOIN device_settings s
  ON r.deviceID = s.deviceID AND r.type = s.type AND r.gatewayID = s.gatewayID
"""

_RULE_SKIP = """
  (type = 'gas' AND NOT isnan(value) AND NOT isnan(threshold) AND value > threshold)
  OR (type = 'battery' AND NOT isnan(value) AND NOT isnan(threshold) AND value < threshold)
  OR (type IN ('temp', 'humidity') AND minThreshold IS NOT NULL AND maxThreshold IS NOT NULL
      AND NOT isnan(value) AND NOT isnan(minThreshold) AND NOT isnan(maxThreshold)
      AND (value < minThreshold OR value > maxThreshold))
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT * FROM ({SETTINGS_JOIN_SQL}) j
WHERE COALESCE({_RULE_SKIP}, false)
"""

_RULE_ZERO = """
  (type = 'gas' AND NOT isnan(COALESCE(value, 0.0)) AND NOT isnan(COALESCE(threshold, 0.0))
   AND COALESCE(value, 0.0) > COALESCE(threshold, 0.0))
  OR (type = 'battery' AND NOT isnan(COALESCE(value, 0.0)) AND NOT isnan(COALESCE(threshold, 0.0))
      AND COALESCE(value, 0.0) < COALESCE(threshold, 0.0))
  OR (type IN ('temp', 'humidity') AND NOT isnan(COALESCE(value, 0.0))
      AND NOT isnan(COALESCE(minThreshold, 0.0)) AND NOT isnan(COALESCE(maxThreshold, 0.0))
      AND (COALESCE(value, 0.0) < COALESCE(minThreshold, 0.0)
           OR COALESCE(value, 0.0) > COALESCE(maxThreshold, 0.0)))
"""

ALERTS_NULL_AS_ZERO_SQL = f"""
SELECT * FROM ({SETTINGS_JOIN_SQL}) j
WHERE COALESCE({_RULE_ZERO}, false)
"""

GEO_ENRICH_SQL = f"""
SELECT r.kafka_partition, r.kafka_offset, r.gatewayID, r.value, r.type, r.deviceID, r.event_ts,
       strftime(r.ts, '%Y-%m-%d %H:%M:%S') AS ts, p.geo_location, p.latitude, p.longitude
FROM ({DECODED_READINGS_SQL}) r
LEFT JOIN gateway_profiles p ON r.gatewayID = p.gatewayID
"""

WINDOW_TOTALS_SQL = f"""
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       gatewayID, deviceID, sum(value) AS value_sum, min(event_ts) AS first_event_ts
FROM (SELECT *, CAST(floor(epoch(ts) / 300) AS BIGINT) * 300 AS ws
      FROM ({DECODED_READINGS_SQL}) r WHERE type = 'water' AND ts IS NOT NULL) w
GROUP BY ws, gatewayID, deviceID
"""

WINDOW_TOTALS_SLIDING_SQL = f"""
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 300) * 1000000) AS window_end,
       gatewayID, deviceID, sum(value) AS value_sum, min(event_ts) AS first_event_ts
FROM (SELECT r.*, CAST(floor(epoch(ts) / 60) AS BIGINT) * 60 - k * 60 AS ws
      FROM ({DECODED_READINGS_SQL}) r, range(0, 5) AS o(k)
      WHERE type = 'water' AND ts IS NOT NULL) w
GROUP BY ws, gatewayID, deviceID
"""

WATER_ALERTS_SQL = f"""
SELECT * FROM ({WINDOW_TOTALS_SQL}) t WHERE value_sum > 140 OR isnan(value_sum)
ORDER BY window_start
"""

WATER_ALERTS_SLIDING_SQL = f"""
SELECT * FROM ({WINDOW_TOTALS_SLIDING_SQL}) t WHERE value_sum > 140 OR isnan(value_sum)
ORDER BY window_start
"""

ALERTS_ENRICHED_SQL = f"""
SELECT a.*, p.geo_location, p.latitude, p.longitude
FROM ({THRESHOLD_ALERTS_SQL}) a LEFT JOIN gateway_profiles p ON a.gatewayID = p.gatewayID
"""

WATER_ALERTS_ENRICHED_SQL = f"""
SELECT a.*, p.geo_location, p.latitude, p.longitude
FROM ({WATER_ALERTS_SQL}) a LEFT JOIN gateway_profiles p ON a.gatewayID = p.gatewayID
"""

# Feed health and reports --------------------------------------------------------

_READINGS = f"({DECODED_READINGS_SQL})"

TYPE_VARIANT_REPORT_SQL = f"""
SELECT type, count(*) AS records,
       lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS normalized,
       CASE WHEN type = 'gas' THEN 'ceiling' WHEN type = 'battery' THEN 'floor'
            WHEN type IN ('temp', 'humidity') THEN 'band' WHEN type = 'water' THEN 'window'
            ELSE 'none' END AS rule
FROM {_READINGS} r GROUP BY type
"""

CLOCK_SKEW_READINGS_SQL = f"""
SELECT kafka_partition, kafka_offset, gatewayID, deviceID, type, event_ts, kafka_ts,
       event_ts - epoch_ms(kafka_ts) AS skew_ms,
       CASE WHEN event_ts - epoch_ms(kafka_ts) > 3600000 THEN 'future' ELSE 'stale' END AS kind
FROM {_READINGS} r
WHERE event_ts IS NOT NULL
  AND (event_ts - epoch_ms(kafka_ts) > 3600000 OR event_ts - epoch_ms(kafka_ts) < -86400000)
"""

LATE_ARRIVAL_STATS_SQL = f"""
SELECT gatewayID, count(*) AS records,
       count(*) FILTER (WHERE epoch_ms(kafka_ts) - event_ts > 10000) AS late_10s,
       count(*) FILTER (WHERE epoch_ms(kafka_ts) - event_ts > 3600000) AS late_1h,
       max(epoch_ms(kafka_ts) - event_ts) AS max_lag_ms,
       avg(epoch_ms(kafka_ts) - event_ts) AS mean_lag_ms
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL AND event_ts IS NOT NULL
  AND event_ts - epoch_ms(kafka_ts) BETWEEN -86400000 AND 3600000
GROUP BY gatewayID
"""

READING_DEDUP_SQL = f"""
SELECT gatewayID, deviceID, type, event_ts,
       arg_min(value, (kafka_ts, kafka_partition, kafka_offset)) AS value,
       arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset,
       count(*) AS copies
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL AND deviceID IS NOT NULL AND type IS NOT NULL AND event_ts IS NOT NULL
GROUP BY gatewayID, deviceID, type, event_ts
"""

DAILY_ACTIVE_DEVICES_SQL = f"""
SELECT gatewayID, CAST(ts AS DATE) AS day, count(DISTINCT deviceID) AS devices,
       count(DISTINCT (deviceID, type)) FILTER (WHERE type IS NOT NULL) AS series,
       count(*) AS records
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL AND deviceID IS NOT NULL AND ts IS NOT NULL
GROUP BY gatewayID, CAST(ts AS DATE)
"""

WATER_USAGE_HOURLY_SQL = f"""
SELECT gatewayID, deviceID, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE value > 0 OR isnan(value)) AS flowing, sum(value) AS volume
FROM {_READINGS} r
WHERE type = 'water' AND ts IS NOT NULL
GROUP BY gatewayID, deviceID, date_trunc('hour', ts)
"""

BATTERY_DAILY_MIN_SQL = f"""
SELECT gatewayID, deviceID, CAST(ts AS DATE) AS day, min(value) AS min_level,
       arg_max(value, (event_ts, kafka_ts, kafka_partition, kafka_offset)) AS last_level,
       count(*) AS readings
FROM {_READINGS} r
WHERE type = 'battery' AND gatewayID IS NOT NULL AND deviceID IS NOT NULL AND ts IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY gatewayID, deviceID, CAST(ts AS DATE)
"""

UNCONFIGURED_SERIES_SQL = f"""
SELECT gatewayID, deviceID, type, count(*) AS readings, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL AND deviceID IS NOT NULL AND type IN ('gas', 'battery', 'temp', 'humidity')
  AND NOT EXISTS (SELECT 1 FROM device_settings s WHERE s.gatewayID = r.gatewayID
                  AND s.deviceID = r.deviceID AND s.type = r.type)
GROUP BY gatewayID, deviceID, type
"""

GATEWAYS_WITHOUT_PROFILE_SQL = f"""
SELECT gatewayID, count(*) AS records, count(DISTINCT deviceID) AS devices,
       max(kafka_ts) AS last_kafka_ts
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gateway_profiles p WHERE p.gatewayID = r.gatewayID)
GROUP BY gatewayID
"""

SETTINGS_VERSIONS_SQL = """
SELECT change_id, deviceID, type, gatewayID, op, threshold, minThreshold, maxThreshold,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY deviceID, type, gatewayID
                              ORDER BY changed_at, change_id) AS valid_to
FROM settings_changes
WHERE deviceID IS NOT NULL AND type IS NOT NULL AND gatewayID IS NOT NULL
"""

ALERT_COUNTS_BY_GATEWAY_DAY_SQL = f"""
SELECT gatewayID, CAST(make_timestamp(CAST(floor(event_ts / 1000.0) AS BIGINT) * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE type = 'gas') AS gas, count(*) FILTER (WHERE type = 'battery') AS battery,
       count(*) FILTER (WHERE type IN ('temp', 'humidity')) AS band, count(*) AS total,
       count(DISTINCT deviceID) AS devices
FROM ({THRESHOLD_ALERTS_SQL}) a WHERE event_ts IS NOT NULL
GROUP BY 1, 2
"""

GATEWAY_HOURLY_THROUGHPUT_SQL = f"""
SELECT r.gatewayID, date_trunc('hour', m.kafka_ts) AS hour_start, count(*) AS records,
       sum(coalesce(octet_length(m.value), 0)) AS bytes, max(coalesce(octet_length(m.value), 0)) AS max_bytes
FROM sensor_messages m JOIN {_READINGS} r USING (kafka_partition, kafka_offset)
GROUP BY 1, 2
"""

_DEDUP = f"({READING_DEDUP_SQL})"
_FINITE = "value IS NOT NULL AND isfinite(value)"
_KEYED = "deviceID IS NOT NULL AND type IS NOT NULL AND gatewayID IS NOT NULL"

SETTINGS_KEY_CONFLICTS_SQL = f"""
SELECT deviceID, type, gatewayID, count(*) AS rows,
       count(DISTINCT concat_ws('|', COALESCE(CAST(threshold AS VARCHAR), '-'),
             COALESCE(CAST(minThreshold AS VARCHAR), '-'), COALESCE(CAST(maxThreshold AS VARCHAR), '-'))) AS versions,
       versions > 1 AS conflicting, max(updated_at) AS latest_update
FROM device_settings WHERE {_KEYED}
GROUP BY deviceID, type, gatewayID HAVING count(*) > 1
"""

SETTINGS_RULE_GAPS_SQL = """
WITH s AS (
  SELECT *, threshold IS NULL OR isnan(threshold) AS no_limit,
         minThreshold IS NULL OR isnan(minThreshold) OR maxThreshold IS NULL OR isnan(maxThreshold) AS no_band
  FROM device_settings)
SELECT deviceID, type, gatewayID, threshold, minThreshold, maxThreshold, 'missing_threshold' AS problem
FROM s WHERE type IN ('gas', 'battery') AND no_limit
UNION ALL
SELECT deviceID, type, gatewayID, threshold, minThreshold, maxThreshold,
       CASE WHEN no_band THEN 'missing_band' ELSE 'inverted_band' END
FROM s WHERE type IN ('temp', 'humidity') AND (no_band OR minThreshold > maxThreshold)
"""

PROFILE_PROBLEMS_SQL = r"""
WITH p AS (
  SELECT *, count(*) OVER (PARTITION BY gatewayID) AS n, trim(geo_location, ' ') AS text FROM gateway_profiles),
q AS (
  SELECT *, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS parts FROM p)
SELECT gatewayID, owner, updated_at, unnest(list_filter([
  CASE WHEN gatewayID IS NULL THEN 'null_gateway' END,
  CASE WHEN gatewayID IS NOT NULL AND n > 1 THEN 'duplicate_gateway' END,
  CASE WHEN text IS NULL OR text = '' THEN 'no_text' END,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates' END,
  CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range' END,
  CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_point' END,
  CASE WHEN text <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
            AND NOT COALESCE(len(parts) = 2 AND TRY_CAST(parts[1] AS DOUBLE) = latitude
                             AND TRY_CAST(parts[2] AS DOUBLE) = longitude, false) THEN 'text_mismatch' END
  ], lambda x: x IS NOT NULL)) AS problem
FROM q
"""

DEVICE_NOT_IN_PROFILE_LIST_SQL = f"""
WITH listed AS (SELECT gatewayID, unnest(deviceList) AS deviceID FROM gateway_profiles),
checked AS (SELECT DISTINCT gatewayID FROM gateway_profiles WHERE deviceList IS NOT NULL)
SELECT gatewayID, deviceID, count(*) AS readings, count(DISTINCT type) AS types
FROM {_READINGS} r SEMI JOIN checked USING (gatewayID) ANTI JOIN listed USING (gatewayID, deviceID)
WHERE deviceID IS NOT NULL GROUP BY gatewayID, deviceID
"""

SILENT_DEVICES_SQL = f"""
WITH configured AS (SELECT DISTINCT deviceID, type, gatewayID FROM device_settings WHERE {_KEYED}),
seen AS (SELECT deviceID, type, gatewayID, max(event_ts) AS last_event_ts FROM {_READINGS} r GROUP BY ALL)
SELECT c.deviceID, c.type, c.gatewayID, last_event_ts
FROM configured c LEFT JOIN seen s USING (deviceID, type, gatewayID)
WHERE last_event_ts IS NULL OR last_event_ts < (SELECT epoch_ms(max(kafka_ts)) FROM sensor_messages) - 86400000
"""

READING_STATS_BY_TYPE_DAY_SQL = f"""
SELECT type, CAST(ts AS DATE) AS day, count(*) AS records, count(*) FILTER ({_FINITE}) AS finite,
       min(value) FILTER ({_FINITE}) AS min_value, max(value) FILTER ({_FINITE}) AS max_value,
       avg(value) FILTER ({_FINITE}) AS mean_value, stddev_samp(value) FILTER ({_FINITE}) AS stddev_value
FROM {_READINGS} r
WHERE ts IS NOT NULL AND type IN ('gas', 'battery', 'temp', 'humidity', 'water', 'motion', 'door', 'power')
GROUP BY type, day
"""

HOURLY_TYPE_PIVOT_SQL = f"""
SELECT gatewayID, date_trunc('hour', ts) AS hour_start,
       avg(value) FILTER (type = 'temp') AS avg_temp, avg(value) FILTER (type = 'humidity') AS avg_humidity,
       avg(value) FILTER (type = 'gas') AS avg_gas, avg(value) FILTER (type = 'battery') AS avg_battery,
       sum(value) FILTER (type = 'water') AS water_volume
FROM {_READINGS} r
WHERE gatewayID IS NOT NULL AND ts IS NOT NULL AND {_FINITE}
  AND type IN ('temp', 'humidity', 'gas', 'battery', 'water')
GROUP BY gatewayID, hour_start
"""

RECORD_PROBLEM_COUNTS_SQL = f"""
WITH p AS (
  SELECT unnest(CASE WHEN m.value IS NULL THEN ['null_payload'] WHEN octet_length(m.value) = 0 THEN ['empty_payload']
    WHEN j IS NULL THEN ['not_object'] ELSE [
      CASE WHEN r.value IS NULL THEN 'no_value' END, CASE WHEN type IS NULL THEN 'no_type' END,
      CASE WHEN deviceID IS NULL THEN 'no_device' END, CASE WHEN gatewayID IS NULL THEN 'no_gateway' END,
      CASE WHEN event_ts IS NULL THEN 'no_event_ts' END, CASE WHEN NOT isfinite(r.value) THEN 'not_finite' END,
      CASE WHEN type NOT IN ('gas', 'battery', 'temp', 'humidity', 'water', 'motion', 'door', 'power') THEN 'odd_type' END
    ] END) AS problem
  FROM {_READINGS} r JOIN sensor_messages m USING (kafka_partition, kafka_offset))
SELECT problem, count(*) AS records FROM p WHERE problem IS NOT NULL GROUP BY problem
"""

REDELIVERY_RATE_BY_GATEWAY_SQL = f"""
WITH r AS (
  SELECT gatewayID, j IS NOT NULL AND row_number() OVER (
           PARTITION BY m.value ORDER BY m.kafka_ts, kafka_partition, kafka_offset) > 1 AS again
  FROM {_READINGS} r JOIN sensor_messages m USING (kafka_partition, kafka_offset))
SELECT gatewayID, count(*) AS records, count(*) FILTER (again) AS redelivered, redelivered / records AS rate
FROM r GROUP BY gatewayID
"""

DOOR_MOTION_TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT *, lag(value) OVER w AS old_value, lag(event_ts) OVER w AS prev_event_ts FROM {_DEDUP} d
  WHERE type IN ('door', 'motion') AND value IS NOT NULL AND NOT isnan(value)
  WINDOW w AS (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts))
SELECT gatewayID, deviceID, type, event_ts, old_value, value AS new_value, prev_event_ts
FROM s WHERE value <> old_value
"""

SERIES_REPORTING_RATE_SQL = f"""
WITH s AS (
  SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts) AS gap
  FROM {_DEDUP} d)
SELECT gatewayID, deviceID, type, count(*) AS readings, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, median(gap) AS median_gap_ms
FROM s GROUP BY gatewayID, deviceID, type
"""

TEMP_ROLLING_HOUR_AVG_SQL = f"""
SELECT gatewayID, deviceID, event_ts, value, avg(value) OVER w AS avg_1h, count(*) OVER w AS n_1h
FROM {_DEDUP} d WHERE type = 'temp' AND {_FINITE}
WINDOW w AS (PARTITION BY gatewayID, deviceID ORDER BY event_ts RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)
"""


def _sessions(rows: str, series: str, time: str, gap_ms: int, measures: str) -> str:
    """Sessions of ``rows``, split where the next row comes more than ``gap_ms`` later."""
    return f"""
WITH o AS (
  SELECT *, COALESCE({time} - lag({time}) OVER (PARTITION BY {series} ORDER BY {time}) > {gap_ms}, true) AS opens
  FROM ({rows}) q),
n AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {series} ORDER BY {time}) AS session FROM o)
SELECT {series}, min({time}) AS a, max({time}) AS b, {measures} FROM n GROUP BY {series}, session
"""


ALERT_EPISODES_SQL = f"""
SELECT gatewayID, deviceID, type, a AS episode_start, b AS episode_end, alerts, min_value, max_value FROM ({_sessions(
    f"SELECT * FROM ({THRESHOLD_ALERTS_SQL}) t WHERE event_ts IS NOT NULL", "gatewayID, deviceID, type", "event_ts",
    900_000, "count(*) AS alerts, min(value) AS min_value, max(value) AS max_value")}) s
"""

WATER_FLOW_SESSIONS_SQL = f"""
SELECT gatewayID, deviceID, make_timestamp(a * 1000) AS session_start, make_timestamp(b * 1000) AS session_end,
       readings, volume FROM ({_sessions(
    f'''SELECT * FROM {_READINGS} r WHERE type = 'water' AND gatewayID IS NOT NULL AND deviceID IS NOT NULL
        AND epoch_ms(ts) - epoch_ms(kafka_ts) BETWEEN -86400000 AND 3600000''',
    "gatewayID, deviceID", "event_ts", 60_000, "count(*) AS readings, sum(value) AS volume")}) s
"""

GATEWAY_SILENCE_GAPS_SQL = f"""
SELECT gatewayID, before AS silent_from, kafka_ts AS silent_to,
       CAST(floor((epoch_ms(kafka_ts) - epoch_ms(before)) / 60000) AS BIGINT) AS minutes
FROM (SELECT gatewayID, kafka_ts, lag(kafka_ts) OVER (PARTITION BY gatewayID ORDER BY kafka_ts) AS before
      FROM {_READINGS} r WHERE gatewayID IS NOT NULL) g
WHERE epoch_ms(kafka_ts) - epoch_ms(before) > 1800000
"""

CLIMATE_HOURLY_FILLED_SQL = f"""
WITH hours AS (
  SELECT gatewayID, deviceID, type, event_ts // 3600000 AS hour, count(*) AS readings, avg(d.value) AS avg_value
  FROM {_DEDUP} d JOIN sensor_messages m USING (kafka_partition, kafka_offset)
  WHERE type IN ('temp', 'humidity') AND d.value IS NOT NULL AND isfinite(d.value)
    AND event_ts - epoch_ms(kafka_ts) BETWEEN -86400000 AND 3600000
  GROUP BY gatewayID, deviceID, type, hour),
every AS (
  SELECT gatewayID, deviceID, type, unnest(range(min(hour), max(hour) + 1)) AS hour
  FROM hours GROUP BY gatewayID, deviceID, type)
SELECT e.gatewayID, e.deviceID, e.type, make_timestamp(e.hour * 3600000000) AS hour_start,
       CASE WHEN h.hour = e.hour THEN readings ELSE 0 END AS readings, avg_value
FROM every e ASOF JOIN hours h
  ON e.gatewayID = h.gatewayID AND e.deviceID = h.deviceID AND e.type = h.type AND e.hour >= h.hour
"""

_LATEST = """(SELECT arg_max({what}, (c.event_ts, c.kafka_ts, c.kafka_partition, c.kafka_offset)) FROM r c
   WHERE c.gatewayID = a.gatewayID AND c.type = '{kind}' AND isfinite(c.value) AND c.event_ts <= a.event_ts) AS {kind}_{name}"""

ALERT_CONTEXT_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM {_READINGS} r),
a AS (SELECT DISTINCT kafka_partition, kafka_offset, gatewayID, deviceID, type, value, event_ts
      FROM ({THRESHOLD_ALERTS_SQL}) t WHERE event_ts IS NOT NULL)
SELECT a.*, {", ".join(_LATEST.format(what=f"c.{what}", kind=kind, name=name) for kind in ("door", "motion", "power")
                       for what, name in (("value", "value"), ("event_ts", "ts")))}
FROM a
"""

_HISTORY = f"""
WITH v AS (
  SELECT change_id, deviceID, type, gatewayID, op, threshold, minThreshold, maxThreshold, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY deviceID, type, gatewayID ORDER BY changed_at, change_id) AS valid_to,
         lag(change_id) OVER (PARTITION BY deviceID, type, gatewayID ORDER BY changed_at, change_id) AS previous
  FROM settings_changes WHERE {_KEYED}),
r AS MATERIALIZED (SELECT * FROM {_READINGS} r WHERE {_KEYED} AND event_ts IS NOT NULL),
-- The settings rows that each change leaves in force; -1 stands for the table as it was.
f AS (
  SELECT change_id AS version, deviceID, type, gatewayID, threshold, minThreshold, maxThreshold FROM v WHERE op = 'upsert'
  UNION ALL SELECT -1, deviceID, type, gatewayID, threshold, minThreshold, maxThreshold FROM device_settings),
-- The change in force at each reading.
n AS (
  SELECT r.*, v.change_id, v.previous FROM r LEFT JOIN v
    ON r.deviceID = v.deviceID AND r.type = v.type AND r.gatewayID = v.gatewayID
   AND r.event_ts >= epoch_ms(valid_from) AND (valid_to IS NULL OR r.event_ts < epoch_ms(valid_to)))
"""

ALERTS_AS_OF_SETTINGS_SQL = f"""{_HISTORY}
SELECT kafka_partition, kafka_offset, deviceID, type, gatewayID, value, event_ts, threshold, minThreshold, maxThreshold
FROM (SELECT n.*, threshold, minThreshold, maxThreshold FROM n JOIN f
        ON n.deviceID = f.deviceID AND n.type = f.type AND n.gatewayID = f.gatewayID
       AND f.version = COALESCE(n.change_id, -1)) j
WHERE COALESCE({_RULE_SKIP}, false)
"""

SETTINGS_CHANGE_IMPACT_SQL = f"""{_HISTORY},
alerting AS (
  SELECT DISTINCT kafka_partition, kafka_offset, version FROM (
    SELECT n.*, version, threshold, minThreshold, maxThreshold FROM n JOIN f
      ON n.deviceID = f.deviceID AND n.type = f.type AND n.gatewayID = f.gatewayID
     AND f.version IN (n.change_id, COALESCE(n.previous, -1))) j
  WHERE COALESCE({_RULE_SKIP}, false)),
counts AS (
  SELECT n.change_id, count(*) AS readings, count(b.version) AS alerts_before, count(a.version) AS alerts_after
  FROM n LEFT JOIN alerting b ON n.kafka_partition = b.kafka_partition AND n.kafka_offset = b.kafka_offset
                             AND b.version = COALESCE(n.previous, -1)
         LEFT JOIN alerting a ON n.kafka_partition = a.kafka_partition AND n.kafka_offset = a.kafka_offset
                             AND a.version = n.change_id
  WHERE n.change_id IS NOT NULL GROUP BY n.change_id)
SELECT v.change_id, deviceID, type, gatewayID, op, valid_from, valid_to, COALESCE(readings, 0) AS readings,
       COALESCE(alerts_before, 0) AS alerts_before, COALESCE(alerts_after, 0) AS alerts_after
FROM v LEFT JOIN counts USING (change_id)
"""

GATEWAY_DAY_SUMMARY_SQL = f"""
WITH alerting AS (SELECT DISTINCT kafka_partition, kafka_offset, true AS alert FROM ({THRESHOLD_ALERTS_SQL}) t),
water AS (SELECT gatewayID, CAST(window_start AS DATE) AS day, count(*) AS n FROM ({WATER_ALERTS_SQL}) w GROUP BY ALL),
days AS (
  SELECT gatewayID, CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT deviceID) AS devices, count(alert) AS alerts
  FROM {_READINGS} r LEFT JOIN alerting USING (kafka_partition, kafka_offset)
  WHERE gatewayID IS NOT NULL AND ts IS NOT NULL GROUP BY gatewayID, day)
SELECT gatewayID, day, readings, devices, alerts, COALESCE(n, 0) AS water_alerts FROM days LEFT JOIN water USING (gatewayID, day)
"""

_PLAUSIBLE = "event_ts - epoch_ms(kafka_ts) BETWEEN -86400000 AND 3600000"

# Readings are taken as they arrive; one that isn't newer than all before it is ignored.
ALERT_STATE_SQL = f"""
WITH judged AS (
  SELECT r.*, a.kafka_offset IS NOT NULL AS breaks FROM {_READINGS} r
  LEFT JOIN (SELECT DISTINCT kafka_partition, kafka_offset FROM ({THRESHOLD_ALERTS_SQL}) t) a USING (kafka_partition, kafka_offset)
  WHERE type IN ('gas', 'battery', 'temp', 'humidity') AND value IS NOT NULL AND NOT isnan(value) AND {_PLAUSIBLE}
    AND (deviceID, type, gatewayID) IN (SELECT (deviceID, type, gatewayID) FROM device_settings
                                        WHERE deviceID IS NOT NULL AND type IS NOT NULL AND gatewayID IS NOT NULL)),
ranked AS (
  SELECT *, max(event_ts) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY kafka_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM judged),
followed AS (
  SELECT *, COALESCE(lag(breaks) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts), false) AS broke
  FROM ranked WHERE newest IS NULL OR event_ts > newest)
SELECT kafka_partition, kafka_offset, gatewayID, deviceID, type, CASE WHEN breaks THEN 'raised' ELSE 'cleared' END AS state, value,
       event_ts, CASE WHEN breaks THEN event_ts ELSE lag(event_ts) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts) END AS raised_ts
FROM followed WHERE breaks <> broke
"""

STUCK_SENSOR_SQL = f"""
WITH o AS (
  SELECT d.*, d.value IS DISTINCT FROM lag(d.value) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts) AS opens
  FROM ({READING_DEDUP_SQL}) d ANTI JOIN ({CLOCK_SKEW_READINGS_SQL}) s USING (kafka_partition, kafka_offset)
  WHERE d.type IN ('gas', 'temp', 'humidity') AND isfinite(d.value)),
n AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY gatewayID, deviceID, type ORDER BY event_ts) AS run FROM o)
SELECT gatewayID, deviceID, type, min(value) AS value, min(event_ts) AS stuck_from, max(event_ts) AS stuck_to, count(*) AS readings
FROM n GROUP BY gatewayID, deviceID, type, run HAVING max(event_ts) - min(event_ts) >= 21600000
"""

READINGS_RETENTION_SQL = f"""
WITH ok AS (
  SELECT *, ts >= (SELECT CAST(max(kafka_ts) AS DATE) - 7 FROM sensor_messages) AS whole, CASE WHEN isfinite(value) THEN value END AS v
  FROM {_READINGS} r WHERE value IS NOT NULL AND type IS NOT NULL AND deviceID IS NOT NULL AND gatewayID IS NOT NULL AND ts IS NOT NULL)
SELECT gatewayID, deviceID, type, ts AS start, kafka_partition, kafka_offset, 1 AS readings,
       value AS value_sum, value AS min_value, value AS max_value FROM ok WHERE whole
UNION ALL
SELECT gatewayID, deviceID, type, date_trunc('hour', ts), NULL, NULL, count(*), sum(v), min(v), max(v)
FROM ok WHERE NOT whole GROUP BY gatewayID, deviceID, type, date_trunc('hour', ts)
"""
