"""Faulty readings, such as fault codes and spikes, and the history without their temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, floor_hour
from fleetcast.plans.readings import READINGS_CTE, readings
from fleetcast.session import path_for
from fleetcast.sources.schemas import TELEMETRY
from fleetcast.sources.tables import load
from fleetcast.sources.versions import Change, StoredTable, Version

LIMIT = 5.0
MIN_READINGS = 3

CLEAN = T.StructType([*TELEMETRY.fields, T.StructField("day", T.DateType())])

REMOVE_FAULTY_READINGS_SQL = READINGS_CTE + """
, usual AS (SELECT sensor_id, date_trunc('hour', ts) AS hour_ts, median(temp) AS usual, count(*) AS readings
            FROM readings WHERE temp IS NOT NULL GROUP BY 1, 2)
SELECT r.sensor_id, r.ts, r.temp, u.usual, u.readings
FROM readings r JOIN usual u ON u.sensor_id = r.sensor_id AND u.hour_ts = date_trunc('hour', r.ts)
WHERE u.readings >= 3 AND abs(r.temp - u.usual) > 5
"""


def judged(telemetry: DataFrame, limit: float, min_readings: int) -> DataFrame:
    """The deduplicated history with ``usual``, the median temperature of the sensor's readings in the same clock hour,
    ``readings``, their number, and whether the reading is ``faulty``: more than ``limit`` away from it.

    Rows are dealt by sensor and hour, so a sensor with many readings is spread over tasks."""
    hour = Window.partitionBy("sensor_id", floor_hour("ts"))
    r = readings(telemetry).withColumns({"usual": F.median("temp").over(hour), "readings": F.count("temp").over(hour)})
    far = F.coalesce(F.abs(F.col("temp") - F.col("usual")) > limit, F.lit(False))
    return r.withColumn("faulty", far & (F.col("readings") >= min_readings))


def clean_history(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, CLEAN, by="day", order=("sensor_id", "ts"))


def store_clean(table: StoredTable, telemetry: DataFrame, limit: float, min_readings: int) -> Version:
    """Bring the clean history up to date: only the days of rows that arrived since the last run are judged anew."""

    def change(base: Version) -> Change | None:
        notes = {"seq": telemetry.agg(F.max("seq")).first()[0], "limit": limit, "min_readings": min_readings}
        if notes["seq"] is None or notes == base.notes:
            return None
        dated, replaced = telemetry.withColumn("day", day_of("ts")), base.parts
        if base.number and notes == base.notes | {"seq": notes["seq"]}:
            days = [r[0] for r in dated.filter(F.col("seq") > base.notes["seq"]).select("day").distinct().collect()]
            dated, replaced = dated.filter(F.col("day").isin(days)), [str(d) for d in days]
        clean = judged(dated.drop("day"), limit, min_readings).withColumn("temp", F.when(~F.col("faulty"), F.col("temp")))
        return Change(clean.withColumn("day", day_of("ts")), replaced, notes)

    return table.update(change)


def remove_faulty_readings(
    spark: SparkSession, tables_dir: str, *, limit: float = LIMIT, min_readings: int = MIN_READINGS, path: str | None = None
) -> DataFrame:
    """Readings more than ``limit`` degrees from the sensor's median of their clock hour, if it has ``min_readings`` or more.

    The history in which they have no temperature is stored at ``path``, split by day.  Nothing else in it changes: an
    earlier value that a faulty resend replaced doesn't return."""
    telemetry = load(spark, tables_dir, "telemetry")
    store_clean(clean_history(spark, path or path_for(spark, tables_dir, "clean_history")), telemetry, limit, min_readings)
    return judged(telemetry, limit, min_readings).filter("faulty").select("sensor_id", "ts", "temp", "usual", "readings")
