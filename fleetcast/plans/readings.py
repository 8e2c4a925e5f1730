"""Jobs over the reading history: deduplicated views, rollups and data-quality
reports of the telemetry table.

Shared rule: copies of a landed row share its ``seq`` and count once; per
``(sensor_id, ts)`` the row with the largest ``seq`` is the reading; a NaN
temperature is missing.  Raw rows are only ever hashed on fine keys such as
``(sensor_id, ts)`` or ``seq``; rollups to days or sensors are partial
(map-side) aggregates, so a sensor holding a large share of the rows never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, epoch_micros, finite_or_null, floor_hour, micros_between, minutes_between
from fleetcast.operators.readings import distinct_seq, hourly_mean as hourly_rollup, keep_last, latest_usable, usable
from fleetcast.session import table_path
from fleetcast.sources.schemas import MEASURES, TELEMETRY
from fleetcast.sources.sinks import overwrite_changed_partitions, read_back, write_version
from fleetcast.sources.tables import load

HEALTH_AS_OF = "2026-03-01 00:00:00"
MIN_FORECAST_HOURS = 5
GAP_MINUTES = 15

# Reference SQL (DuckDB) shared prefix: the deduplicated readings.
READINGS_CTE = """
WITH once AS (SELECT DISTINCT ON (seq) * FROM telemetry),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) AS rn FROM once
),
readings AS (
  SELECT seq, sensor_id, ts,
         CASE WHEN isnan(temp) OR isinf(temp) THEN NULL ELSE temp END AS temp,
         humidity, pressure, battery, received_at
  FROM ranked WHERE rn = 1
)
"""


def _tel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "telemetry")


def readings(telemetry: DataFrame) -> DataFrame:
    """The deduplicated history with all stored columns."""
    return keep_last(telemetry, ["seq", *MEASURES, "received_at"])


READ_HISTORY_SQL = """
SELECT seq, sensor_id, ts, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
       humidity, pressure, battery, received_at
FROM (SELECT DISTINCT ON (seq) * FROM telemetry)
"""


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history with its explicit schema, copies of a landed row once;
    an absent table reads as empty."""
    t = distinct_seq(_tel(spark, tables_dir))
    return t.select("seq", "sensor_id", "ts", finite_or_null("temp").alias("temp"), "humidity", "pressure",
                    "battery", "received_at")


DEDUPE_KEEP_LAST_SQL = READINGS_CTE + """
SELECT sensor_id, ts, seq, temp, humidity, pressure, battery, received_at FROM readings
"""


def dedupe_keep_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per sensor and time: the last to arrive (largest seq)."""
    return readings(_tel(spark, tables_dir)).select(
        "sensor_id", "ts", "seq", "temp", "humidity", "pressure", "battery", "received_at"
    )


HIGH_WATER_MARK_SQL = """
SELECT sensor_id, max(ts) AS max_ts, count(DISTINCT seq) AS rows FROM telemetry GROUP BY sensor_id
"""


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored reading time of each sensor and its distinct rows."""
    t = _tel(spark, tables_dir)
    return t.groupBy("sensor_id").agg(F.max("ts").alias("max_ts"), F.count_distinct("seq").alias("rows"))


LATEST_READING_SQL = READINGS_CTE + """
SELECT sensor_id, max(ts) AS ts, arg_max(temp, ts) AS temp, arg_max(humidity, ts) AS humidity
FROM readings WHERE temp IS NOT NULL GROUP BY sensor_id
"""


def latest_reading_frame(telemetry: DataFrame) -> DataFrame:
    return latest_usable(keep_last(telemetry, ["seq", "temp", "humidity"]), columns=("temp", "humidity"))


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's newest reading with a temperature."""
    return latest_reading_frame(_tel(spark, tables_dir))


HOURLY_MEAN_SQL = READINGS_CTE + """
, clean AS (
  SELECT sensor_id, date_trunc('hour', ts) AS hour_ts, temp,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
         CASE WHEN isnan(battery) THEN NULL ELSE battery END AS battery
  FROM readings)
SELECT sensor_id, hour_ts, avg(temp) AS temp, avg(humidity) AS humidity, avg(pressure) AS pressure,
       avg(battery) AS battery, count(temp) AS n
FROM clean GROUP BY sensor_id, hour_ts HAVING count(temp) > 0
"""


def hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure per sensor and clock hour, hours with a temperature only."""
    return hourly_rollup(_tel(spark, tables_dir)).select(
        "sensor_id", "hour_ts", "temp", "humidity", "pressure", "battery", "n"
    )


DAILY_SENSOR_SUMMARY_SQL = READINGS_CTE + """
SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n, count(temp) AS n_temp,
       min(temp) AS temp_min, max(temp) AS temp_max, avg(temp) AS temp_mean
FROM readings GROUP BY sensor_id, CAST(ts AS DATE)
"""


def daily_sensor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count, count with temperature, min, max and mean per sensor."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", "temp")
    r = keep_last(t, ["seq", "temp"]).withColumn("day", day_of("ts"))
    return r.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("temp").alias("n_temp"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"),
    )


READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT sensor_id, ts FROM telemetry),
l AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT sensor_id, gap_start, gap_end, date_diff('microsecond', gap_start, gap_end) / 60000000.0 AS gap_minutes
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 15 MINUTE
"""


def gaps_between(readings: DataFrame, threshold_minutes: float = GAP_MINUTES) -> DataFrame:
    """Consecutive readings of a sensor further apart than the threshold.

    Times are bucketed by the threshold's width: two readings in one bucket are
    closer than the threshold, so only the step from a bucket's last reading to
    the next non-empty bucket's first can be a gap.  Buckets are summarised by a
    partial aggregate, consecutive buckets are found within each (sensor, day),
    and the steps between days from per-day first and last times, so no task
    holds more than a day's buckets or a sensor's days."""
    width = int(threshold_minutes * 60_000_000)
    t = readings.select("sensor_id", "ts").withColumn("bucket", F.floor(epoch_micros("ts") / F.lit(width)))
    b = t.groupBy("sensor_id", "bucket").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    b = b.withColumn("day", day_of("first_ts"))
    wb = Window.partitionBy("sensor_id", "day").orderBy("bucket")
    inner = b.select("sensor_id", F.lag("last_ts").over(wb).alias("gap_start"), F.col("first_ts").alias("gap_end"))
    days = b.groupBy("sensor_id", "day").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    wd = Window.partitionBy("sensor_id").orderBy("day")
    across = days.select("sensor_id", F.lag("last_ts").over(wd).alias("gap_start"), F.col("first_ts").alias("gap_end"))
    pairs = inner.unionByName(across).filter(F.col("gap_start").isNotNull())
    pairs = pairs.withColumn("gap_minutes", minutes_between("gap_end", "gap_start"))
    return pairs.filter(F.col("gap_minutes") > threshold_minutes)


def reading_gaps(spark: SparkSession, tables_dir: str, *, threshold_minutes: float = GAP_MINUTES) -> DataFrame:
    """Holes in each sensor's history: consecutive readings further apart than the threshold."""
    return gaps_between(_tel(spark, tables_dir), threshold_minutes)


LATE_ARRIVAL_REPORT_SQL = """
WITH once AS (SELECT DISTINCT ON (seq) * FROM telemetry)
SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) AS late,
       max(date_diff('microsecond', ts, received_at)) / 60000000.0 AS max_delay_minutes
FROM once GROUP BY sensor_id, CAST(ts AS DATE)
"""


def late_arrival_report(spark: SparkSession, tables_dir: str, *, threshold_minutes: float = 60) -> DataFrame:
    """Per sensor and day: rows landed, rows landed later than the threshold, worst delay."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", "received_at").dropDuplicates(["seq"])
    t = t.withColumn("day", day_of("ts"))
    delay = micros_between("received_at", "ts")
    return t.groupBy("sensor_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > F.lit(int(threshold_minutes * 60_000_000)), 1)).alias("late"),
        (F.max(delay) / 60_000_000.0).alias("max_delay_minutes"),
    )


DUPLICATE_REPORT_SQL = """
WITH per_seq AS (
  SELECT sensor_id, ts, seq, count(*) AS c,
         any_value(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS temp
  FROM telemetry GROUP BY sensor_id, ts, seq),
per_ts AS (
  SELECT sensor_id, ts, sum(c) AS rows, count(*) AS seqs, count(DISTINCT temp) >= 2 AS changed
  FROM per_seq GROUP BY sensor_id, ts)
SELECT sensor_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(seqs) AS BIGINT) AS copies,
       count(*) AS readings, CAST(sum(seqs) - count(*) AS BIGINT) AS resent,
       count(*) FILTER (WHERE changed) AS changed
FROM per_ts GROUP BY sensor_id
"""


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: reloaded copies, resent readings and resends that changed the temperature."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", finite_or_null("temp").alias("temp"))
    # Nearly every row is a group of its own, so a task holds its whole part in memory; small parts keep that low.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 8
    t = t.repartition(parts, "sensor_id", "ts")
    per_seq = t.groupBy("sensor_id", "ts", "seq").agg(F.count(F.lit(1)).alias("c"), F.first("temp").alias("temp"))
    per_ts = per_seq.groupBy("sensor_id", "ts").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("seqs"),
        (F.min("temp") < F.max("temp")).alias("changed"),
    )
    return per_ts.groupBy("sensor_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("seqs")).alias("copies"),
        F.count(F.lit(1)).alias("readings"),
        (F.sum("seqs") - F.count(F.lit(1))).alias("resent"),
        F.count(F.when(F.col("changed"), 1)).alias("changed"),
    )


def approx_temp_quantiles(spark: SparkSession, tables_dir: str, *, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile per sensor (rank error
    at most n / accuracy), from mergeable quantile sketches."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", "temp")
    r = usable(keep_last(t, ["seq", "temp"])).withColumn("day", day_of("ts"))
    q = F.percentile_approx("temp", [0.5, 0.95], accuracy)
    return r.groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "sensor_id", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def approx_reporting_sensors(spark: SparkSession, tables_dir: str, *, rsd: float = 0.01) -> DataFrame:
    """Per day: exact distinct landed rows and an approximate (HyperLogLog++)
    count of reporting sensors."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq").withColumn("day", day_of("ts"))
    # Apart from each other: counted in one aggregate, every distinct row would carry a sketch of its own.
    rows = t.groupBy("day").agg(F.count_distinct("seq").alias("rows"), F.lit(None).cast("long").alias("sensors"))
    sensors = t.groupBy("day").agg(F.lit(None).cast("long").alias("rows"), F.approx_count_distinct("sensor_id", rsd).alias("sensors"))
    return rows.unionByName(sensors).groupBy("day").agg(F.max("rows").alias("rows"), F.max("sensors").alias("sensors"))


FLEET_COVERAGE_DAILY_SQL = READINGS_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT sensor_id) FILTER (WHERE temp IS NOT NULL) AS sensors_with_temp,
       count(DISTINCT sensor_id) FILTER (WHERE sensor_id IN (SELECT sensor_id FROM sites)) AS sites_reporting
FROM readings GROUP BY CAST(ts AS DATE)
"""


def fleet_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: readings, reporting sensors, sensors with a temperature and registered sites reporting."""
    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", "temp")
    r = keep_last(t, ["seq", "temp"]).withColumn("day", day_of("ts"))
    per = r.groupBy("day", "sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("temp").alias("n_temp")
    )
    sites = load(spark, tables_dir, "sites").select("sensor_id", F.lit(True).alias("_site"))
    per = per.join(sites, "sensor_id", "left")
    return per.groupBy("day").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("sensors"),
        F.count(F.when(F.col("n_temp") > 0, 1)).alias("sensors_with_temp"),
        F.count(F.when(F.col("_site"), 1)).alias("sites_reporting"),
    )


HEALTH_CHECKS_SQL = READINGS_CTE + """
, r AS (SELECT * FROM readings WHERE ts <= TIMESTAMP '2026-03-01 00:00:00'),
per AS (
  SELECT sensor_id, count(*) AS rows, max(ts) AS latest_ts,
         count(DISTINCT date_trunc('hour', ts)) FILTER (WHERE temp IS NOT NULL) AS hours
  FROM r GROUP BY sensor_id),
led AS (
  SELECT sensor_id, bool_or(coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false)) AS ok FROM ledger_files GROUP BY sensor_id)
SELECT s.sensor_id, coalesce(p.rows, 0) > 0 AS has_history, coalesce(p.rows, 0) AS rows, p.latest_ts,
       coalesce(l.ok, false) AS ledger_ok, coalesce(p.hours, 0) AS hours, coalesce(p.hours, 0) >= 5 AS forecast_ok
FROM sites s LEFT JOIN per p USING (sensor_id) LEFT JOIN led l USING (sensor_id)
"""


def health_checks(spark: SparkSession, tables_dir: str, *, as_of=HEALTH_AS_OF) -> DataFrame:
    """Per site: history present, reading count, latest reading, ledger readable,
    and whether there are enough hours for a forecast."""
    from fleetcast.sources.ledger import parsed_entries

    t = _tel(spark, tables_dir).select("sensor_id", "ts", "seq", "temp")
    t = t.filter(F.col("ts") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    r = keep_last(t, ["seq", "temp"]).withColumn("hour_ts", floor_hour("ts"))
    per_hour = r.groupBy("sensor_id", "hour_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.count("temp").alias("n_temp"), F.max("ts").alias("latest_ts")
    )
    per = per_hour.groupBy("sensor_id").agg(
        F.sum("rows").alias("rows"),
        F.max("latest_ts").alias("latest_ts"),
        F.count(F.when(F.col("n_temp") > 0, 1)).alias("hours"),
    )
    led = parsed_entries(load(spark, tables_dir, "ledger_files")).groupBy("sensor_id").agg(
        F.max(F.col("entries").isNotNull()).alias("ledger_ok")
    )
    sites = load(spark, tables_dir, "sites").select("sensor_id")
    j = sites.join(per, "sensor_id", "left").join(led, "sensor_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    hours = F.coalesce(F.col("hours"), F.lit(0)).cast("long")
    return j.select(
        "sensor_id",
        (rows > 0).alias("has_history"),
        rows.alias("rows"),
        "latest_ts",
        F.coalesce(F.col("ledger_ok"), F.lit(False)).alias("ledger_ok"),
        hours.alias("hours"),
        (hours >= MIN_FORECAST_HOURS).alias("forecast_ok"),
    )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("day", T.DateType()),
    ]
)


def write_history_table(spark: SparkSession, telemetry: DataFrame, path: str) -> DataFrame:
    """Store the deduplicated history partitioned by day, rows in time order
    per sensor within files, as a new version of the whole table.  Returns it."""
    h = keep_last(telemetry, ["seq", *MEASURES]).withColumn("day", day_of("ts"))
    rows = h.select(*HISTORY_SCHEMA.names).repartitionByRange("day", "sensor_id", "ts")
    version = write_version(rows.sortWithinPartitions("day", "sensor_id", "ts"), path, by="day")
    return read_back(spark, version, HISTORY_SCHEMA)


def write_history(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Deduplicated history written partitioned by date and read back."""
    return write_history_table(spark, _tel(spark, tables_dir), path or table_path(spark, "history"))


HOURLY_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("hour_ts", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("n", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def compact_hourly_history(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Hourly rollup stored partitioned by day for the forecast and scoring
    jobs; only days whose content changed are rewritten."""
    path = path or table_path(spark, "hourly_history")
    h = hourly_rollup(_tel(spark, tables_dir)).withColumn("day", day_of("hour_ts"))
    overwrite_changed_partitions(spark, h.select(*HOURLY_HISTORY_SCHEMA.names), path, "day", sort=("sensor_id", "hour_ts"))
    # A day that is no longer in the readings may still be stored; it isn't part of the table.
    return read_back(spark, path, HOURLY_HISTORY_SCHEMA).join(h.select("day").distinct(), "day", "left_semi").select(
        *HOURLY_HISTORY_SCHEMA.names
    )
