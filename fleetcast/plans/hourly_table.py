"""The stored hourly table and the forecast made from it.

The table holds each sensor's hours as of some time.  Bringing it up to a later time reads the rows that have arrived since,
and recomputes only the hours that they touch, so a cycle costs what is new and not the whole history.  Late and resent
readings touch their own hour."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, floor_hour
from fleetcast.operators.readings import hourly_mean
from fleetcast.plans.calibration import run_calibration, ts_lit
from fleetcast.plans.forecast import HORIZON, K, forecast_frame
from fleetcast.session import path_for
from fleetcast.sources.schemas import MEASURES
from fleetcast.sources.tables import load
from fleetcast.sources.versions import Change, StoredTable, Version

HOURLY_AS_OF = "2026-03-01 12:30:00"

HOURS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("hour_ts", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("n", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("last_temp", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def hourly_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, HOURS, by="day", order=("sensor_id", "hour_ts"))


def bring_up_to(table: StoredTable, telemetry: DataFrame, as_of) -> Version:
    """Make the table hold the hourly means of the readings taken by ``as_of``, and return that version.

    The running hour has the mean of its readings so far, so it is always computed anew."""
    seen = telemetry.filter(F.col("ts") <= ts_lit(as_of))

    def change(base: Version) -> Change | None:
        newest = telemetry.agg(F.max("seq")).first()[0]
        notes = {"as_of": str(as_of), "seq": newest}
        if newest is None or notes == base.notes:
            return None
        if not base.number:
            return Change(_hours(seen), [], notes)
        # Hours from the earlier of both times on may be cut differently now.
        cut = floor_hour(F.least(ts_lit(as_of), ts_lit(base.notes["as_of"])))
        moved = seen.filter((F.col("seq") > base.notes["seq"]) | (F.col("ts") >= cut))
        touched = moved.select("sensor_id", floor_hour("ts").alias("hour_ts")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        days = {str(r[0]) for r in touched.select(day_of("hour_ts")).distinct().collect()}
        first = str(table.spark.range(1).select(F.to_date(cut)).first()[0])
        replaced = sorted(days | {p for p in base.parts if p >= first})
        stored = table.read(base, replaced).filter(F.col("hour_ts") < cut).join(touched, ["sensor_id", "hour_ts"], "left_anti")
        fresh = seen
        if days:
            fresh = seen.filter(F.col("ts").between(ts_lit(min(days)), F.timestamp_add("DAY", F.lit(1), ts_lit(max(days)))))
        fresh = fresh.withColumn("hour_ts", floor_hour("ts")).join(touched, ["sensor_id", "hour_ts"], "left_semi")
        return Change(stored.unionByName(_hours(fresh.drop("hour_ts"))), replaced, notes)

    return table.update(change)


def _hours(telemetry: DataFrame) -> DataFrame:
    return hourly_mean(telemetry, last=True).withColumn("day", day_of("hour_ts"))


def forecast_from_hourly_table(
    spark: SparkSession, tables_dir: str, *, as_of=HOURLY_AS_OF, k: int = K, horizon: int = HORIZON, path: str | None = None
) -> DataFrame:
    """Each sensor's 48-hour forecast at ``as_of``, from the stored hourly table instead of raw telemetry.

    The table at ``path`` is brought up to ``as_of`` first.  The forecast equals the one from raw telemetry."""
    table = hourly_table(spark, path or path_for(spark, tables_dir, "forecast_hours"))
    version = bring_up_to(table, load(spark, tables_dir, "telemetry"), as_of)
    bias = run_calibration(spark, tables_dir, as_of=as_of).select("sensor_id", "bias")
    hours = table.read(version).select("sensor_id", "hour_ts", "temp", "last_ts", "last_temp")
    found = forecast_frame(hours, as_of=as_of, bias=bias, k=k, horizon=horizon)
    return found.select("sensor_id", "step", "forecast_ts", "temp_knn", "corrected_temp")
