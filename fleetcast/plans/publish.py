"""Publishing forecasts: the current forecast table, its JSON export, the
archive, head and chart series, and the per-site status row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.readings import keep_last, latest_usable
from fleetcast.plans.calibration import CALIBRATION_AS_OF, current_observation
from fleetcast.plans.forecast import FORECAST_AS_OF, forecast_48h, publish
from fleetcast.session import table_path
from fleetcast.sources.archive import append_snapshot, archive_rows, current_snapshot
from fleetcast.sources.sinks import replace_sensors, write_version
from fleetcast.sources.ledger import ledger_arrays
from fleetcast.operators.ledger import last_error, smoothed
from fleetcast.sources.tables import load

ARCHIVE_ROWS_CTE = """
WITH a AS (SELECT DISTINCT ON (sensor_id, snapshot_ts, step) * FROM forecast_archive),
cur AS (SELECT a.* FROM a JOIN (SELECT sensor_id, max(snapshot_ts) AS snapshot_ts FROM a GROUP BY sensor_id) m
        USING (sensor_id, snapshot_ts))
"""

PUBLISH_FORECAST_SQL = ARCHIVE_ROWS_CTE + """
SELECT sensor_id, step, forecast_ts, temp_knn, corrected_temp, snapshot_ts FROM cur
"""


def _archive(spark, tables_dir):
    return load(spark, tables_dir, "forecast_archive")


def publish_forecast(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """The current forecast: each sensor's newest archived snapshot, written to
    the published table replacing only those sensors' rows."""
    cur = current_snapshot(_archive(spark, tables_dir)).select(
        "sensor_id", "step", "forecast_ts", "temp_knn", "corrected_temp", "snapshot_ts"
    )
    return replace_sensors(spark, cur, path or table_path(spark, "published_forecast"))


DEDUPE_FORECAST_ARCHIVE_SQL = """
SELECT DISTINCT ON (sensor_id, snapshot_ts, step) * FROM forecast_archive
"""


def dedupe_forecast_archive(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """The archive rewritten with every snapshot step once."""
    rows = archive_rows(_archive(spark, tables_dir))
    dated = rows.withColumn("snapshot_date", F.to_date("snapshot_ts"))
    version = write_version(dated, path or table_path(spark, "forecast_archive_compacted"), by="snapshot_date")
    return spark.read.parquet(version).select(*rows.columns)


def export_forecast_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document per sensor: status, count and its current forecast
    records in step order; missing values are JSON null."""
    cur = current_snapshot(_archive(spark, tables_dir))
    rec = F.struct(
        F.date_format("forecast_ts", "yyyy-MM-dd HH:mm:ss").alias("DateTime"),
        "hour",
        "doy",
        "hour_sin",
        "hour_cos",
        "doy_sin",
        "doy_cos",
        F.col("temp_knn").alias("Temp_KNN"),
        F.col("corrected_temp").alias("Corrected_Temp"),
    )
    per = cur.groupBy("sensor_id").agg(F.array_sort(F.collect_list(F.struct("step", rec.alias("r")))).alias("_a"))
    records = F.transform("_a", lambda x: x["r"])
    n = F.size("_a").cast("int")
    body = F.to_json(
        F.struct(F.lit("success").alias("status"), n.alias("count"), records.alias("forecast")),
        {"ignoreNullFields": "false"},
    )
    return per.select("sensor_id", n.alias("count"), body.alias("body"))


FORECAST_HEAD_SQL = ARCHIVE_ROWS_CTE + """
SELECT sensor_id, step, forecast_ts, corrected_temp FROM cur WHERE step < 3
"""


def forecast_head(spark: SparkSession, tables_dir: str, *, n: int = 3) -> DataFrame:
    """First ``n`` steps of each sensor's current forecast (1: the next hour)."""
    cur = current_snapshot(_archive(spark, tables_dir))
    return cur.filter(F.col("step") < n).select("sensor_id", "step", "forecast_ts", "corrected_temp")


CURVE_SERIES_SQL = ARCHIVE_ROWS_CTE + """
, once AS (SELECT DISTINCT ON (seq) * FROM telemetry),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, ts ORDER BY seq DESC) rn FROM once) WHERE rn = 1
      AND temp IS NOT NULL AND NOT isnan(temp)),
live AS (SELECT sensor_id, max(ts) AS ts, arg_max(temp, ts) AS temp FROM r GROUP BY sensor_id)
SELECT sensor_id, 'forecast' AS series, forecast_ts AS ts, corrected_temp AS temp FROM cur
UNION ALL
SELECT sensor_id, 'live', ts, temp FROM live WHERE sensor_id IN (SELECT sensor_id FROM cur)
"""


def curve_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: each sensor's current forecast curve and its live reading on one time axis."""
    cur = current_snapshot(_archive(spark, tables_dir))
    fc = cur.select("sensor_id", F.lit("forecast").alias("series"), F.col("forecast_ts").alias("ts"),
                    F.col("corrected_temp").alias("temp"))
    tel = load(spark, tables_dir, "telemetry")
    live = latest_usable(keep_last(tel, ["seq", "temp"]))
    live = live.join(cur.select("sensor_id").distinct(), "sensor_id", "left_semi")
    return fc.unionByName(live.select("sensor_id", F.lit("live").alias("series"), "ts", "temp"))


def archive_forecast(
    spark: SparkSession, tables_dir: str, *, as_of=FORECAST_AS_OF, path: str | None = None
) -> DataFrame:
    """Forecast at ``as_of``, stamped with ``snapshot_ts = as_of`` and appended to
    the archive; archiving the same snapshot twice keeps one copy."""
    f = forecast_48h(spark, tables_dir, as_of=as_of)
    stamped = f.withColumn("snapshot_ts", F.lit(str(as_of)).cast("timestamp_ntz"))
    archived = append_snapshot(spark, stamped, path or table_path(spark, "forecast_archive"))
    return archived.filter(F.col("snapshot_ts") == F.lit(str(as_of)).cast("timestamp_ntz"))


def status_summary(spark: SparkSession, tables_dir: str, *, as_of=CALIBRATION_AS_OF) -> DataFrame:
    """One status row per site: live reading, station reading, stored ledger's
    last error and smoothed bias, and the next hour of the newest forecast."""
    sites = load(spark, tables_dir, "sites")
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz")
    tel = load(spark, tables_dir, "telemetry").filter(F.col("ts") <= cutoff)
    live = latest_usable(keep_last(tel, ["seq", "temp"])).select(
        "sensor_id", F.col("ts").alias("live_ts"), F.col("temp").alias("live_temp")
    )
    obs = current_observation(sites, load(spark, tables_dir, "station_feed"), as_of).select(
        "sensor_id", F.col("obs_ts").alias("station_ts"), F.col("temp").alias("station_temp")
    )
    led = ledger_arrays(load(spark, tables_dir, "ledger_files")).select(
        "sensor_id", smoothed(F.col("entries.error")).alias("bias"), last_error(F.col("entries")).alias("last_error")
    )
    nxt = current_snapshot(_archive(spark, tables_dir), as_of=as_of).filter(F.col("step") == 0).select(
        "sensor_id", F.col("corrected_temp").alias("next_hour_temp")
    )
    j = (
        sites.select("sensor_id")
        .join(live, "sensor_id", "left")
        .join(obs, "sensor_id", "left")
        .join(led, "sensor_id", "left")
        .join(nxt, "sensor_id", "left")
    )
    return j.select(
        "sensor_id",
        "live_ts",
        "live_temp",
        "station_ts",
        "station_temp",
        F.coalesce("last_error", F.lit(0.0)).alias("last_error"),
        F.coalesce("bias", F.lit(0.0)).alias("bias"),
        "next_hour_temp",
    )
