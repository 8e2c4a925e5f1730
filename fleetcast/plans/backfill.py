"""Repairing the reading history: holes that outages and late uploads left in it are filled from landed payloads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import day_of, epoch_micros
from fleetcast.operators.readings import latest_poll_wins
from fleetcast.plans.ingest import history_rows
from fleetcast.plans.readings import GAP_MINUTES, gaps_between
from fleetcast.session import path_for
from fleetcast.sources.payloads import typed_items
from fleetcast.sources.schemas import HISTORY_COLUMNS, MEASURES
from fleetcast.sources.tables import load
from fleetcast.sources.versions import Change, StoredTable, Version

REPAIRED = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("day", T.DateType()),
    ]
)
#: Holes and items meet in time buckets of this width.
BUCKET_MICROS = 6 * 3_600_000_000


def fillers(history: DataFrame, payloads: DataFrame, threshold_minutes: float = GAP_MINUTES) -> DataFrame:
    """``sensor_id, ts``, the measures and ``gap_start`` of every reading in ``payloads`` that lies inside a hole.

    A hole is listed under each bucket it reaches into and an item under its own, so they are joined by equality and a
    sensor with many of them is spread over its buckets.  Of items of one time, the latest poll's wins, then the larger
    poll id's, then the later in the list, even if its temperature is null."""
    bucket = lambda c: F.floor(epoch_micros(c) / F.lit(BUCKET_MICROS))
    holes = gaps_between(history, threshold_minutes).select("sensor_id", "gap_start", "gap_end")
    holes = holes.withColumn("bucket", F.explode(F.sequence(bucket("gap_start"), bucket("gap_end"))))
    items = latest_poll_wins(typed_items(payloads, extra=("polled_at",))).withColumn("bucket", bucket("ts"))
    inside = items.join(holes, ["sensor_id", "bucket"]).filter((F.col("ts") > F.col("gap_start")) & (F.col("ts") < F.col("gap_end")))
    return inside.select("sensor_id", "ts", *MEASURES, "gap_start")


def repaired_history(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, REPAIRED, by="day", order=("sensor_id", "ts"))


def merge_missing(table: StoredTable, history: DataFrame, filled: DataFrame) -> Version:
    """Store ``filled`` in the history at hand, on whose first use ``history`` is stored as well.  Stored readings stay."""

    def change(base: Version) -> Change | None:
        rows = filled.select(*HISTORY_COLUMNS).withColumn("day", day_of("ts"))
        if not base.number:
            return Change(history.select(*HISTORY_COLUMNS).withColumn("day", day_of("ts")).unionByName(rows), [])
        days = [str(r[0]) for r in rows.select("day").distinct().collect()]
        stored = table.read(base, days)
        new = rows.join(stored.select("sensor_id", "ts"), ["sensor_id", "ts"], "left_anti")
        days = [str(r[0]) for r in new.select("day").distinct().collect()]
        return Change(table.read(base, days).unionByName(new.filter(F.col("day").cast("string").isin(days))), days) if days else None

    return table.update(change)


def backfill_history(
    spark: SparkSession, tables_dir: str, *, threshold_minutes: float = GAP_MINUTES, path: str | None = None
) -> DataFrame:
    """The readings in the landed payloads that fill holes of the history, each with the start of its hole.

    They are merged into the repaired history at ``path``, one part a day; a second run changes nothing there, and a
    repaired history has no more holes that the same payloads could fill."""
    history = history_rows(load(spark, tables_dir, "telemetry"))
    payloads = load(spark, tables_dir, "payloads").unionByName(load(spark, tables_dir, "live_payloads"))
    filled = fillers(history, payloads, threshold_minutes).persist(StorageLevel.MEMORY_AND_DISK)
    merge_missing(repaired_history(spark, path or path_for(spark, tables_dir, "repaired_history")), history, filled)
    return filled
