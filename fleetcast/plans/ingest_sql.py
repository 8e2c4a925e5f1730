"""Reference SQL (DuckDB) of the ingest jobs, used as tests."""

ITEMS_CTE = r"""
WITH p AS (SELECT *, json_valid(body) AS ok FROM payloads),
raw AS (
  SELECT poll_id, sensor_id, polled_at,
         unnest(CAST(json_extract(body, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(body, '$.items') AS JSON[]), 1) - 1 AS pos
  FROM p WHERE ok AND json_type(json_extract(body, '$.items')) = 'ARRAY'),
txt AS (
  SELECT poll_id, sensor_id, polled_at, CAST(pos AS INTEGER) AS pos,
         trim(json_extract_string(item, '$.TimeStamp')) AS ts_text,
         trim(json_extract_string(item, '$.CurrentTemperature')) AS t_temp,
         trim(json_extract_string(item, '$.Humidity')) AS t_hum,
         trim(json_extract_string(item, '$.Pressure')) AS t_pres,
         trim(json_extract_string(item, '$.BatteryVoltage')) AS t_bat,
         trim(json_extract_string(item, '$.Wind')) AS t_wind
  FROM raw),
items AS (
  SELECT poll_id, pos, sensor_id, polled_at,
         CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
              THEN try_cast(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(t_temp, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(t_temp AS DOUBLE) END AS temp,
         CASE WHEN regexp_matches(t_hum, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(t_hum AS DOUBLE) END AS humidity,
         CASE WHEN regexp_matches(t_pres, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(t_pres AS DOUBLE) END AS pressure,
         CASE WHEN regexp_matches(t_bat, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(t_bat AS DOUBLE) END AS battery,
         CASE WHEN regexp_matches(t_wind, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN try_cast(t_wind AS DOUBLE) END AS wind
  FROM txt),
good AS (SELECT * FROM items WHERE ts IS NOT NULL)
"""

SCAN_SENSOR_PAYLOADS_SQL = ITEMS_CTE + """
SELECT poll_id, pos, sensor_id, ts, temp, humidity, pressure, battery, wind FROM good
"""

ALIGN_COLUMNS_SQL = ITEMS_CTE + """
SELECT poll_id, pos, sensor_id, ts, temp, humidity, pressure, battery FROM good
"""

NEW_ROWS_SQL = ITEMS_CTE + """
, hwm AS (SELECT sensor_id, max(ts) AS hwm FROM telemetry GROUP BY 1)
SELECT g.poll_id, g.pos, g.sensor_id, g.ts, g.temp FROM good g LEFT JOIN hwm h USING (sensor_id)
WHERE h.hwm IS NULL OR g.ts > h.hwm
"""

INGEST_WINDOW_SQL = ITEMS_CTE + """
, ids AS (SELECT sensor_id FROM sites UNION SELECT sensor_id FROM telemetry),
known AS (SELECT DISTINCT sensor_id FROM telemetry WHERE ts <= TIMESTAMP '2026-03-01 12:00:00'),
w AS (
  SELECT i.sensor_id, k.sensor_id IS NOT NULL AS known, DATE '2026-03-01' AS end_date,
         CAST(DATE '2026-03-01' - CASE WHEN k.sensor_id IS NOT NULL THEN 1 ELSE 15 END AS DATE) AS start_date
  FROM ids i LEFT JOIN known k USING (sensor_id))
SELECT w.sensor_id, w.known, w.start_date, w.end_date,
       count(g.ts) FILTER (WHERE CAST(g.ts AS DATE) BETWEEN w.start_date AND w.end_date) AS items
FROM w LEFT JOIN good g USING (sensor_id) GROUP BY 1, 2, 3, 4
"""

INGEST_CYCLE_SQL = ITEMS_CTE + """
, once AS (SELECT DISTINCT ON (seq) * FROM telemetry),
hist AS (
  SELECT sensor_id, ts, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp, humidity, pressure, battery
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) rn FROM once) WHERE rn = 1),
hwm AS (SELECT sensor_id, max(ts) AS hwm FROM hist GROUP BY 1),
new AS (
  SELECT g.* FROM good g LEFT JOIN hwm h USING (sensor_id) WHERE h.hwm IS NULL OR g.ts > h.hwm),
win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY polled_at DESC, poll_id DESC, pos DESC) rn
                 FROM new) WHERE rn = 1)
SELECT sensor_id, ts, temp, humidity, pressure, battery, false AS is_new FROM hist
UNION ALL
SELECT sensor_id, ts, temp, humidity, pressure, battery, true FROM win
"""

QUARANTINE_BAD_PAYLOADS_SQL = ITEMS_CTE + """
, counts AS (SELECT poll_id, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS bad FROM items GROUP BY 1),
r AS (
  SELECT p.poll_id, p.sensor_id, p.body,
         CASE WHEN p.body IS NULL THEN 'null_body'
              WHEN NOT p.ok THEN 'malformed'
              WHEN coalesce(c.n, 0) = 0 THEN 'no_items'
              WHEN c.bad > 0 THEN 'bad_items' END AS reason,
         coalesce(c.bad, 0) AS bad
  FROM p LEFT JOIN counts c USING (poll_id))
SELECT poll_id, sensor_id, reason, CAST(CASE WHEN reason = 'bad_items' THEN bad ELSE 0 END AS INTEGER) AS dropped, body
FROM r WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT_REPORT_SQL = ITEMS_CTE.split("txt AS")[0].rstrip().rstrip(",") + """
, keys AS (SELECT DISTINCT poll_id, pos, sensor_id, unnest(json_keys(item)) AS field FROM raw)
SELECT field, count(*) AS items, count(DISTINCT sensor_id) AS sensors,
       field IN ('TimeStamp', 'CurrentTemperature', 'Humidity', 'Pressure', 'BatteryVoltage') AS kept
FROM keys GROUP BY field
"""
