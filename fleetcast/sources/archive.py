"""The forecast archive: every snapshot of every sensor's forecast, kept
permanently, partitioned by snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.sources.schemas import FORECAST_ARCHIVE
from fleetcast.sources.sinks import path_exists

ARCHIVE_COLUMNS = FORECAST_ARCHIVE.names
KEY = ["sensor_id", "snapshot_ts", "step"]


def archive_rows(archive: DataFrame) -> DataFrame:
    """Archive rows once per (sensor_id, snapshot_ts, step): a snapshot archived
    twice repeats all its rows identically."""
    return archive.dropDuplicates(KEY)


def current_snapshot(archive: DataFrame, as_of=None) -> DataFrame:
    """Rows of each sensor's newest snapshot (optionally the newest taken by
    ``as_of``).  The newest time per sensor is a partial aggregate, joined back
    on ``(sensor_id, snapshot_ts)``."""
    a = archive_rows(archive)
    if as_of is not None:
        a = a.filter(F.col("snapshot_ts") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    newest = a.groupBy("sensor_id").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return a.join(newest, ["sensor_id", "snapshot_ts"])


def append_snapshot(spark: SparkSession, forecast: DataFrame, path: str) -> DataFrame:
    """Append stamped forecast rows to the archive at ``path``, partitioned by snapshot date.

    Nothing stored is ever rewritten.  Rows whose ``(sensor_id, snapshot_ts, step)`` the archive has already are left
    out, so archiving a snapshot again adds nothing, and snapshots of one time can arrive in several writes.  Returns
    the archive."""
    new = forecast.select(*ARCHIVE_COLUMNS).withColumn("snapshot_date", F.to_date("snapshot_ts"))
    if path_exists(spark, path):
        # Only the dates at hand are read of all that is stored.
        first, last = new.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
        stored = _stored(spark, path).where(F.col("snapshot_date").between(F.lit(first), F.lit(last)))
        new = new.join(stored.select("snapshot_date", *KEY), ["snapshot_date", *KEY], "left_anti")
    (
        new.repartitionByRange("snapshot_date", "sensor_id", "snapshot_ts")
        .sortWithinPartitions("snapshot_date", "sensor_id", "snapshot_ts", "step")
        .write.mode("append")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    return read_archive(spark, path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*FORECAST_ARCHIVE.fields, T.StructField("snapshot_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive, each step of a snapshot once even if two writers stored it at the same time."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], FORECAST_ARCHIVE)
    return archive_rows(_stored(spark, path).select(*ARCHIVE_COLUMNS))
