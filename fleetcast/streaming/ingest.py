"""Continuous ingest: each landed payload poll is merged into the reading history.

Polls are taken in ``(polled_at, poll_id)`` order.  An item is new when its
sensor has no history yet or its time is after the newest time left by all
earlier polls; that newest time is a running maximum over polls, so a
micro-batch holding several polls is merged in one plan, exactly as if they had
arrived one by one.  The per-sensor newest time is the stream's state.  The first
micro-batch takes it from the stored history; each writes all of it next to the
appended rows, and reads what the one before it wrote, but no history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.plans.ingest import history_rows
from fleetcast.sources.payloads import typed_items
from fleetcast.sources.schemas import HISTORY_COLUMNS, MEASURES, PAYLOADS
from fleetcast.streaming.common import file_stream, read_batches, start, write_batch

NEW_ROWS = T.StructType(
    [T.StructField("sensor_id", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampNTZType())]
)
MARKS = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("hwm", T.TimestampNTZType())])


def merge_polls(items: DataFrame, marks: DataFrame) -> DataFrame:
    """New rows of a sequence of polls given the newest time per sensor before them.

    items: typed payload items with ``polled_at``; marks: ``sensor_id, hwm``."""
    per_poll = items.groupBy("sensor_id", "polled_at", "poll_id").agg(F.max("ts").alias("poll_max"))
    earlier = Window.partitionBy("sensor_id").orderBy("polled_at", "poll_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_poll = per_poll.withColumn("prev_max", F.max("poll_max").over(earlier))
    j = items.join(per_poll.select("sensor_id", "poll_id", "prev_max"), ["sensor_id", "poll_id"]).join(
        marks, "sensor_id", "left"
    )
    bound = F.greatest(F.col("hwm"), F.col("prev_max"))
    new = j.filter(bound.isNull() | (F.col("ts") > bound))
    # Only the first poll carrying a time can add it; within that poll the later position wins.
    win = new.groupBy("sensor_id", "ts").agg(
        F.max_by(F.struct(*MEASURES, "poll_id", "polled_at"), F.struct("pos")).alias("_v")
    )
    return win.select("sensor_id", "ts", "_v.*")


class IngestStream:
    """Payload file stream merged into a history table.

    ``history`` is the stored reading history the stream starts from; appended
    rows go to ``<out>/rows`` and the per-sensor newest time to ``<out>/marks``,
    both one partition per micro-batch."""

    def __init__(self, spark: SparkSession, history: DataFrame, out: str):
        self.spark = spark
        self.history = history
        self.out = out

    def marks_before(self, batch_id: int) -> DataFrame:
        """``sensor_id, hwm`` that the last batch before ``batch_id`` wrote; before the first one, from the history."""
        written = read_batches(self.spark, f"{self.out}/marks", MARKS, before=batch_id)
        last = written.agg(F.max("batch")).first()[0]
        if last is None:
            return self.history.groupBy("sensor_id").agg(F.max("ts").alias("hwm"))
        return written.filter(F.col("batch") == last).drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        items = typed_items(batch, extra=("polled_at",))
        marks = self.marks_before(batch_id).persist()
        new = merge_polls(items, marks).persist()
        write_batch(new, f"{self.out}/rows", batch_id)
        both = marks.unionByName(new.select("sensor_id", F.col("ts").alias("hwm")))
        write_batch(both.groupBy("sensor_id").agg(F.max("hwm").alias("hwm")), f"{self.out}/marks", batch_id)
        new.unpersist()
        marks.unpersist()

    def start(self, landing: str, checkpoint: str, trigger: dict | None = None, files_per_trigger: int = 1):
        src = file_stream(self.spark, landing, PAYLOADS, files_per_trigger)
        return start(src.writeStream.foreachBatch(self.process), checkpoint=checkpoint, trigger=trigger)

    def new_rows(self) -> DataFrame:
        return read_batches(self.spark, f"{self.out}/rows", NEW_ROWS)

    def added(self, batch_id: int) -> DataFrame:
        """Rows that a micro-batch added."""
        return self.new_rows().filter(F.col("batch") == batch_id).drop("batch")

    def result(self) -> DataFrame:
        """History after the last poll; ``is_new`` marks rows added by the stream."""
        new = self.new_rows().select(*HISTORY_COLUMNS).withColumn("is_new", F.lit(True))
        return self.history.select(*HISTORY_COLUMNS).withColumn("is_new", F.lit(False)).unionByName(new)


TRIGGER = {"processingTime": "5 minutes"}


def ingest_stream(spark: SparkSession, telemetry: DataFrame, out: str) -> IngestStream:
    """An ingest stream starting from the deduplicated ``telemetry`` history."""
    return IngestStream(spark, history_rows(telemetry), out)
