"""Tables kept up to date by key as rows land.

These streams must replace or merge values rather than add them: a resent
reading replaces the earlier one of its time, a station observation keeps its
first record.  Spark's streaming aggregates cannot retract a value.  So each
micro-batch stores its rows by day, then takes the keys that it touched anew from
all stored rows of these days and writes them as new versions.  Only rows of the
days at hand are read, no task holds more than a share of them, and the result
does not depend on how arrivals are grouped into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, floor_hour
from fleetcast.operators.readings import keep_last, latest_usable
from fleetcast.plans.stations import observations
from fleetcast.sources.schemas import MEASURES, STATION_FEED, TELEMETRY
from fleetcast.sources.station_feed import type_feed
from fleetcast.streaming.common import file_stream, newest_version, read_batches, start, write_batch

HOURLY = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("hour_ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("n", T.LongType())]
)
STATUS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)
OBSERVATION = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("first_poll_id", T.LongType()),
        T.StructField("polls", T.LongType()),
    ]
)


def hour_means(rows: DataFrame) -> DataFrame:
    """The means of each hour; ``n`` is 0 while it has no temperature."""
    last = keep_last(rows, ["seq", *MEASURES], keys=("sensor_id", "hour_ts", "ts"), clean=MEASURES)
    return last.groupBy("sensor_id", "hour_ts").agg(*[F.avg(m).alias(m) for m in MEASURES], F.count("temp").alias("n"))


def day_status(rows: DataFrame) -> DataFrame:
    """Each day's newest usable reading, or nulls while there is none."""
    last = keep_last(rows, ["seq", "temp", "humidity"], keys=("sensor_id", "day", "ts"))
    newest = F.max(F.when(F.col("temp").isNotNull(), F.struct("ts", "temp", "humidity"))).alias("_r")
    return last.groupBy("sensor_id", "day").agg(newest).select("sensor_id", "day", "_r.*")


class KeyedStream:
    """A file stream folded by key: ``fold`` makes one row for each of ``keys`` from its rows, which have the time ``ts``."""

    def __init__(
        self, spark: SparkSession, out: str, keys: list[str], schema: T.StructType, fold: Callable[[DataFrame], DataFrame], ts: str = "ts"
    ):
        self.spark, self.out, self.keys, self.schema, self.fold, self.ts = spark, out, keys, schema, fold, ts

    def process(self, rows: DataFrame, batch_id: int) -> None:
        dated = rows.withColumn("part", F.coalesce(day_of(self.ts), F.lit("1970-01-01").cast("date")))
        write_batch(dated.hint("rebalance", "part"), f"{self.out}/rows", batch_id, by=("part",))
        stored = read_batches(self.spark, f"{self.out}/rows", dated.schema).filter(F.col("batch") <= batch_id)
        touched = stored.filter(F.col("batch") == batch_id).select("part", *self.keys).distinct().persist()
        parts = [r[0] for r in touched.select("part").distinct().collect()]
        asked = touched.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        found = self.fold(stored.filter(F.col("part").isin(parts)).join(asked, same, "left_semi"))
        write_batch(found.select(*self.schema.names), f"{self.out}/versions", batch_id)
        touched.unpersist()

    def start_from(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None):
        return start(rows.writeStream.foreachBatch(self.process), checkpoint=checkpoint, trigger=trigger)

    def current(self) -> DataFrame:
        return newest_version(read_batches(self.spark, f"{self.out}/versions", self.schema), self.keys)


class StatusStream(KeyedStream):
    def current(self) -> DataFrame:
        """One row per sensor with a usable reading: the newest of all its days."""
        return latest_usable(super().current(), ["temp", "humidity"])


def hourly_means_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Hourly means maintained as telemetry lands, late and resent rows included."""
    src = file_stream(spark, landing, TELEMETRY)
    rows = src.select("sensor_id", floor_hour("ts").alias("hour_ts"), "ts", "seq", *MEASURES)
    ks = KeyedStream(spark, out, ["sensor_id", "hour_ts"], HOURLY, hour_means)
    return ks, ks.start_from(rows, checkpoint, trigger)


def status_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None):
    """Each sensor's newest usable reading as telemetry lands.

    A row is kept for each day of a sensor: a resend without a temperature makes its time unusable, and the newest reading
    left takes its place."""
    src = file_stream(spark, landing, TELEMETRY)
    rows = src.select("sensor_id", day_of("ts").alias("day"), "ts", "seq", "temp", "humidity")
    ks = StatusStream(spark, out, ["sensor_id", "day"], STATUS, day_status)
    return ks, ks.start_from(rows, checkpoint, trigger)


def station_feed_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, trigger: dict | None = None):
    """The deduplicated station observation history, one feed poll after another."""
    src = file_stream(spark, landing, STATION_FEED)
    typed = type_feed(src).filter(F.col("station_id").isNotNull() & F.col("obs_ts").isNotNull())
    rows = typed.select("station_id", "obs_ts", "poll_id", "pos", "fetched_at", "temp", "humidity", "name", "lat", "lon")
    ks = KeyedStream(spark, out, ["station_id", "obs_ts"], OBSERVATION, observations, ts="obs_ts")
    return ks, ks.start_from(rows, checkpoint, trigger)


STATION_TRIGGER = {"processingTime": "15 minutes"}
READINGS_TRIGGER = {"processingTime": "5 minutes"}
