"""Reference SQL (DuckDB) of the station and calibration jobs, used as tests."""

TYPED_FEED_CTE = r"""
WITH raw AS (
  SELECT *, trim(concat_ws(' ', "DATE", "TIME")) AS _raw FROM station_feed),
typed AS (
  SELECT poll_id, pos, fetched_at, "ID" AS station_id, "STATION" AS name,
         CASE WHEN regexp_matches(_raw, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$')
              THEN timezone('Asia/Kolkata', timezone('UTC', try_cast(_raw AS TIMESTAMP)))::TIMESTAMP END AS obs_ts,
         _raw,
         CASE WHEN regexp_matches(trim("CURR_TEMP"), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(trim("CURR_TEMP") AS DOUBLE) END AS temp,
         CASE WHEN regexp_matches(trim("RH"), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(trim("RH") AS DOUBLE) END AS humidity,
         CASE WHEN regexp_matches(trim("Latitude"), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(trim("Latitude") AS DOUBLE) END AS lat,
         CASE WHEN regexp_matches(trim("Longitude"), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(trim("Longitude") AS DOUBLE) END AS lon,
         "CURR_TEMP" AS curr_temp
  FROM raw),
feed AS (
  SELECT *, coalesce(strftime(obs_ts, '%Y-%m-%d %H:%M:%S'), _raw) AS obs_text,
         coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0, false) AS valid_coords
  FROM typed),
obs AS (
  SELECT station_id, obs_ts,
         arg_min(temp, (poll_id, pos)) AS temp, arg_min(humidity, (poll_id, pos)) AS humidity,
         arg_min(name, (poll_id, pos)) AS name, arg_min(lat, (poll_id, pos)) AS lat,
         arg_min(lon, (poll_id, pos)) AS lon, min(poll_id) AS first_poll_id,
         count(DISTINCT poll_id) AS polls, min(fetched_at) AS first_fetched_at
  FROM feed WHERE station_id IS NOT NULL AND obs_ts IS NOT NULL GROUP BY station_id, obs_ts)
"""

SCAN_STATION_FEED_SQL = TYPED_FEED_CTE + """
SELECT poll_id, pos, fetched_at, station_id, name, obs_ts, obs_text, temp, humidity, lat, lon, valid_coords FROM feed
"""

STATION_OBSERVATIONS_SQL = TYPED_FEED_CTE + """
SELECT station_id, obs_ts, temp, humidity, name, lat, lon, first_poll_id, polls FROM obs
"""

STATION_FEED_QUALITY_SQL = TYPED_FEED_CTE + """
SELECT poll_id, min(fetched_at) AS fetched_at, count(*) AS records, count(DISTINCT station_id) AS stations,
       count(station_id) - count(DISTINCT station_id) AS repeated_ids,
       count(*) FILTER (WHERE obs_ts IS NULL) AS no_time, count(*) FILTER (WHERE temp IS NULL) AS no_temp,
       count(*) FILTER (WHERE NOT valid_coords) AS bad_coords
FROM feed GROUP BY poll_id
"""

STALE_STATIONS_SQL = TYPED_FEED_CTE + """
SELECT station_id, count(DISTINCT poll_id) AS polls, max(obs_ts) AS last_obs_ts,
       max(floor(date_diff('microsecond', obs_ts, fetched_at) / 60000000.0))::BIGINT AS max_lag_minutes
FROM feed WHERE station_id IS NOT NULL GROUP BY station_id
"""

STATION_DAILY_SUMMARY_SQL = TYPED_FEED_CTE + """
SELECT station_id, CAST(obs_ts AS DATE) AS day, count(*) AS n, count(temp) AS n_temp, min(temp) AS temp_min,
       max(temp) AS temp_max, avg(temp) AS temp_mean
FROM obs GROUP BY 1, 2
"""

VALID_STATIONS_SQL = TYPED_FEED_CTE + """
SELECT pos, station_id, name, lat, lon FROM feed
WHERE poll_id = (SELECT max(poll_id) FROM station_feed) AND valid_coords
"""

LOCATE_STATIONS_SQL = TYPED_FEED_CTE + """
, cand AS (SELECT * FROM feed WHERE poll_id = (SELECT max(poll_id) FROM station_feed) AND valid_coords),
d AS (
  SELECT s.sensor_id, c.pos, c.station_id, c.name AS station_name, c.curr_temp, c.lat, c.lon,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(s.lon)) / 2), 2))))
           AS distance_km
  FROM sites s, cand c WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY distance_km, pos) AS rank FROM d)
SELECT sensor_id, rank, station_id, station_name, distance_km, curr_temp, lat, lon FROM r WHERE rank <= 5
"""

SITE_REGISTRY_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT "ID" AS id FROM station_feed WHERE "ID" IS NOT NULL),
ks AS (SELECT sensor_id FROM sites UNION SELECT sensor_id FROM telemetry)
SELECT k.sensor_id, s.sensor_id IS NOT NULL AS in_sites,
       k.sensor_id IN (SELECT sensor_id FROM telemetry) AS has_readings,
       coalesce(s.lat IS NOT NULL AND s.lon IS NOT NULL, false) AS has_coords,
       coalesce(s.station_id IN (SELECT id FROM ids), false) AS station_known,
       coalesce(NOT (s.station_id IN (SELECT id FROM ids))
                AND lower(trim(s.station_id)) IN (SELECT lower(trim(id)) FROM ids), false) AS station_near_match
FROM ks k LEFT JOIN sites s USING (sensor_id)
"""

SENSOR_STATION_PAIRS_SQL = TYPED_FEED_CTE + """
, once AS (SELECT DISTINCT ON (seq) * FROM telemetry),
r AS (SELECT *, min(received_at) OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM once),
p AS (SELECT s.sensor_id, o.obs_ts, o.temp AS station_temp, o.first_fetched_at
      FROM obs o JOIN sites s ON s.station_id = o.station_id WHERE o.temp IS NOT NULL),
m AS (
  SELECT p.sensor_id, p.obs_ts, p.station_temp,
         arg_min(r.ts, (abs(date_diff('microsecond', p.obs_ts, r.ts)), r.ts)) AS local_ts,
         arg_min(r.temp, (abs(date_diff('microsecond', p.obs_ts, r.ts)), r.ts)) AS local_temp
  FROM p JOIN r ON r.sensor_id = p.sensor_id AND r.received_at <= p.first_fetched_at
               AND (r.until IS NULL OR p.first_fetched_at < r.until)
  WHERE r.temp IS NOT NULL AND NOT isnan(r.temp)
  GROUP BY 1, 2, 3)
SELECT sensor_id, obs_ts, station_temp, local_ts, local_temp,
       round_even((local_temp - station_temp) * 100, 0) / 100 AS error
FROM m
"""

SENSOR_ERROR_STATS_SQL = SENSOR_STATION_PAIRS_SQL.replace(
    "SELECT sensor_id, obs_ts, station_temp, local_ts, local_temp,\n       round_even",
    ", pairs AS (SELECT sensor_id, obs_ts, station_temp, local_ts, local_temp,\n       round_even",
).replace("FROM m\n", "FROM m)\n") + """
SELECT sensor_id, count(*) AS n, avg(error) AS mean_error, avg(abs(error)) AS mae, stddev_pop(error) AS sd_error,
       max(obs_ts) AS last_obs_ts
FROM pairs GROUP BY sensor_id
"""

LEDGER_BIAS_SQL = r"""
WITH e AS (
  SELECT sensor_id, unnest(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                                THEN CAST(json_extract(body, '$[*]') AS VARCHAR[]) END) AS item,
         generate_subscripts(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                                  THEN CAST(json_extract(body, '$[*]') AS VARCHAR[]) END, 1) AS idx
  FROM ledger_files),
v AS (
  SELECT sensor_id, idx, json_extract_string(item, '$.error') AS et FROM e),
k AS (
  SELECT sensor_id, idx, try_cast(trim(et) AS DOUBLE) AS error FROM v
  WHERE regexp_matches(trim(et), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
l AS (SELECT sensor_id, list(error ORDER BY idx) AS errs FROM k GROUP BY sensor_id)
SELECT f.sensor_id, CAST(coalesce(len(l.errs), 0) AS INTEGER) AS entries,
       CASE WHEN coalesce(len(l.errs), 0) = 0 THEN 0.0
            ELSE round_even(list_reduce(l.errs, lambda acc, x: 0.2 * x + 0.8 * acc) * 100, 0) / 100 END AS bias,
       coalesce(l.errs[-1], 0.0) AS last_error
FROM ledger_files f LEFT JOIN l USING (sensor_id)
"""
