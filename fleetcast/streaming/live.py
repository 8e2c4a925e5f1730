"""The live service loop as one stream: every 5 minutes it ingests the new payload
polls, recalibrates every site against the newest station poll, and re-forecasts,
publishes and archives the sensors that received data.

A cycle ends at the end of each 5-minute interval in which payloads were polled, and
sees what had come by then.  A micro-batch may hold many cycles, such as a backlog
after an outage: each gives the entries and snapshots that it would have given alone.
Landed files must hold whole intervals.

State carried between micro-batches (newest time per sensor, ledgers, hourly means) is
stored per batch and read from earlier batches only, so a replayed micro-batch
reproduces its outputs.  New readings are always newer than those of their sensor
before them, so they only add to hourly means, and forecasts need no readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, finite_or_null, floor_hour
from fleetcast.functions.calendar import calendar_features
from fleetcast.operators.readings import hourly_mean
from fleetcast.plans.snapshots import forecasts_from, interval_end
from fleetcast.sources.archive import append_snapshot, read_archive
from fleetcast.sources.schemas import PAYLOADS
from fleetcast.sources.versions import Change, StoredTable, Version
from fleetcast.streaming.bias import BiasStream, fold_candidates, poll_candidates
from fleetcast.streaming.common import file_stream, start
from fleetcast.streaming.forecast import publish_latest, read_published
from fleetcast.streaming.ingest import IngestStream, ingest_stream

TRIGGER = {"processingTime": "5 minutes"}

HOURS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("hour_ts", T.TimestampNTZType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("last_ts", T.TimestampNTZType()),
        T.StructField("last_temp", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)
HOUR = ["sensor_id", "hour_ts"]


def added_hours(new: DataFrame) -> DataFrame:
    """``since`` and hourly mean, count and newest reading of the readings that each cycle added."""
    usable = new.select(
        "sensor_id", floor_hour("ts").alias("hour_ts"), interval_end(F.col("polled_at")).alias("since"), "ts", finite_or_null("temp").alias("temp")
    ).filter(F.col("temp").isNotNull())
    return usable.groupBy(*HOUR, "since").agg(
        F.avg("temp").alias("temp"), F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "temp")).alias("last")
    )


def growing_hours(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Each hour's mean, count and newest reading from ``since`` until before ``until`` (null: still)."""
    first = stored.select(
        *HOUR, F.lit("1970-01-01").cast("timestamp_ntz").alias("since"), "temp", "n",
        F.struct(F.col("last_ts").alias("ts"), F.col("last_temp").alias("temp")).alias("last"),
    )
    by_time = Window.partitionBy(*HOUR).orderBy("since")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    n, last = F.sum("n").over(so_far), F.max("last").over(so_far)
    return first.unionByName(added).select(
        *HOUR, "since", F.lead("since").over(by_time).alias("until"), (F.sum(F.col("temp") * F.col("n")).over(so_far) / n).alias("temp"),
        n.alias("n"), last["ts"].alias("last_ts"), last["temp"].alias("last_temp"),
    )


class LiveCycle:
    """``feed`` gives the station feed as it is when called, once in each micro-batch, so that new downloads are seen."""

    def __init__(
        self,
        spark: SparkSession,
        *,
        telemetry: DataFrame,
        sites: DataFrame,
        feed: Callable[[], DataFrame],
        ledger_files: DataFrame,
        out: str,
    ):
        self.spark, self.telemetry, self.sites, self.feed, self.out = spark, telemetry, sites, feed, out
        self.ingest: IngestStream = ingest_stream(spark, telemetry, f"{out}/ingest")
        self.calibration = BiasStream(spark, sites, telemetry, ledger_files, f"{out}/calibration")
        self.hours = StoredTable(spark, f"{out}/hours", HOURS, by="day", order=("sensor_id", "hour_ts"))

    def readings(self) -> DataFrame:
        """Stored telemetry, known from its own time on, and the rows that the stream has added, known from their poll on."""
        new = self.ingest.new_rows().withColumns({"seq": F.lit(0).cast("long"), "received_at": F.greatest("ts", "polled_at")})
        stored = self.telemetry.withColumn("received_at", F.col("ts"))
        return stored.unionByName(new.select(*stored.columns))

    def hours_before(self, batch_id: int) -> Version:
        """The hourly table before a micro-batch; the first one makes it from telemetry."""
        version = self.hours.current()
        while version.number and version.notes["batch"] >= batch_id:
            version = self.hours.before(version)
        if version.number:
            return version
        seed = hourly_mean(self.telemetry, measures=("temp",), last=True).withColumn("day", day_of("hour_ts"))
        return self.hours.update(lambda base: Change(seed, base.parts, {"batch": -1}))

    def add_to_hours(self, added: DataFrame, batch_id: int) -> None:
        """Bring the days up to date that the micro-batch added readings to."""

        def change(base: Version) -> Change | None:
            days = [str(r[0]) for r in added.select(day_of("hour_ts")).distinct().collect()]
            if not days or base.notes["batch"] >= batch_id:
                return None
            grown = growing_hours(self.hours.read(base, days), added).filter(F.col("until").isNull())
            return Change(grown.withColumn("day", day_of("hour_ts")), days, {"batch": batch_id})

        self.hours.update(change)

    def current_polls(self, cycles: DataFrame) -> DataFrame:
        """The records of the newest poll that each cycle (``as_of``) has, which come again if it stays the newest.

        A download takes minutes, so a cycle may have a part of it only."""
        feed = self.feed()
        polls = feed.groupBy("poll_id").agg(interval_end(F.min("fetched_at")).alias("as_of"))
        times = polls.withColumn("asked", F.lit(False)).unionByName(cycles.withColumn("asked", F.lit(True)), allowMissingColumns=True)
        # One row for each download and cycle.
        so_far = Window.orderBy("as_of", "asked").rowsBetween(Window.unboundedPreceding, 0)
        newest = times.withColumn("poll_id", F.max("poll_id").over(so_far)).filter("asked").drop("asked")
        return feed.join(newest, "poll_id").filter(interval_end(F.col("fetched_at")) <= F.col("as_of"))

    def calibrate(self, cycles: DataFrame, batch_id: int) -> None:
        found = poll_candidates(self.sites, self.current_polls(cycles), self.readings(), "received_at")
        state = self.calibration.state_before(batch_id)
        new = fold_candidates(state, found).withColumn("last_poll", F.lit(None).cast("long"))
        self.calibration.store(new, batch_id, cycles.agg(F.max("as_of")).first()[0])

    def bias_at(self, points: DataFrame, batch_id: int) -> DataFrame:
        """``sensor_id, as_of, bias`` of the sensors that have a site."""
        by_then = lambda b: b["as_of"].isNull() | (b["as_of"] <= F.col("as_of"))
        state = self.calibration.state_before(batch_id + 1).select("sensor_id", "biases")
        return points.join(state, "sensor_id").select(
            "sensor_id", "as_of", F.element_at(F.filter("biases", by_then), -1)["bias"].alias("bias")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cycles = batch.select(interval_end(F.col("polled_at")).alias("as_of")).dropna().distinct()
        if cycles.isEmpty():
            return
        self.ingest.process(batch, batch_id)
        self.calibrate(cycles, batch_id)
        new = self.ingest.added(batch_id)
        added = added_hours(new).persist()
        points = new.select("sensor_id", interval_end(F.col("polled_at")).alias("as_of")).distinct().persist()
        stored = self.hours.read(self.hours_before(batch_id)).join(points.select("sensor_id").distinct(), "sensor_id", "left_semi")
        snaps = forecasts_from(growing_hours(stored, added), points, bias=self.bias_at(points, batch_id))
        snaps = snaps.withColumnRenamed("as_of", "snapshot_ts").persist()
        append_snapshot(self.spark, snaps.withColumns(calendar_features("forecast_ts")), f"{self.out}/archive")
        publish_latest(self.spark, snaps, f"{self.out}/published")
        self.add_to_hours(added, batch_id)
        for held in (snaps, points, added):
            held.unpersist()

    def start(self, landing: str, checkpoint: str, trigger: dict | None = None, files_per_trigger: int = 1):
        src = file_stream(self.spark, landing, PAYLOADS, files_per_trigger)
        return start(src.writeStream.foreachBatch(self.process), checkpoint=checkpoint, trigger=trigger)

    def published(self) -> DataFrame:
        return read_published(self.spark, f"{self.out}/published")

    def archive(self) -> DataFrame:
        return read_archive(self.spark, f"{self.out}/archive")
