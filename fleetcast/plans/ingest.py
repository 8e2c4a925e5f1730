"""Ingest: merging landed sensor API payloads into the deduplicated reading
history, with the request window, column alignment, high-water mark filter,
quarantine of bad responses and a report of the fields the API sends."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import day_of, parse_full_timestamp
from fleetcast.operators.readings import keep_last, latest_poll_wins
from fleetcast.session import path_for, table_path
from fleetcast.sources.payloads import KEPT_FIELDS, RAW_ITEMS_SCHEMA, body_is_json, exploded_items, typed_items
from fleetcast.sources.schemas import HISTORY_COLUMNS, MEASURES
from fleetcast.sources.sinks import path_exists
from fleetcast.sources.tables import load

WINDOW_AS_OF = "2026-03-01 12:00:00"
LOOKBACK_DAYS = 1
BOOTSTRAP_DAYS = 15


def scan_sensor_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload items with a usable time as typed reading rows."""
    return typed_items(load(spark, tables_dir, "payloads")).select(
        "poll_id", "pos", "sensor_id", "ts", "temp", "humidity", "pressure", "battery", "wind"
    )


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items cut down to the history's columns in its order; fields outside the
    history are dropped and missing ones are null."""
    return typed_items(load(spark, tables_dir, "payloads")).select("poll_id", "pos", *HISTORY_COLUMNS)


def high_water_marks(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("sensor_id").agg(F.max("ts").alias("hwm"))


def newer_than_history(items: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Items strictly after their sensor's newest stored time, or all items of
    a sensor without history (a left join to the per-sensor maximum)."""
    j = items.join(high_water_marks(telemetry), "sensor_id", "left")
    return j.filter(F.col("hwm").isNull() | (F.col("ts") > F.col("hwm"))).drop("hwm")


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed items newer than their sensor's high-water mark."""
    items = typed_items(load(spark, tables_dir, "payloads"))
    return newer_than_history(items, load(spark, tables_dir, "telemetry")).select(
        "poll_id", "pos", "sensor_id", "ts", "temp"
    )


def ingest_window(spark: SparkSession, tables_dir: str, *, as_of=WINDOW_AS_OF) -> DataFrame:
    """Request window per sensor: from yesterday with history, else a 15-day
    bootstrap, both ends inclusive; ``items`` counts landed items inside it."""
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz")
    tel = load(spark, tables_dir, "telemetry")
    known = tel.filter(F.col("ts") <= cutoff).select("sensor_id").distinct().withColumn("known", F.lit(True))
    ids = load(spark, tables_dir, "sites").select("sensor_id").union(tel.select("sensor_id")).distinct()
    end = F.to_date(cutoff)
    w = ids.join(known, "sensor_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    w = w.withColumn("end_date", end).withColumn(
        "start_date", F.date_sub(end, F.when(F.col("known"), LOOKBACK_DAYS).otherwise(BOOTSTRAP_DAYS))
    )
    # Items are counted per sensor and day first, so a sensor with many items is
    # one small row per day before it meets its window.
    items = typed_items(load(spark, tables_dir, "payloads")).groupBy("sensor_id", F.to_date("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("c")
    )
    counted = w.join(items, "sensor_id", "left").groupBy("sensor_id", "known", "start_date", "end_date").agg(
        F.coalesce(F.sum(F.when(F.col("d").between(F.col("start_date"), F.col("end_date")), F.col("c"))), F.lit(0))
        .cast("long").alias("items")
    )
    return counted.select("sensor_id", "known", "start_date", "end_date", "items")


def history_rows(telemetry: DataFrame) -> DataFrame:
    """The stored history: largest seq per sensor and time, NaN temp as null."""
    return keep_last(telemetry, ["seq", *MEASURES]).select(*HISTORY_COLUMNS)


def merge_cycle(history: DataFrame, items: DataFrame) -> DataFrame:
    """New rows of one cycle: items after their sensor's newest history time;
    for a repeated ``(sensor_id, ts)`` the latest poll, then the larger poll id,
    then the later list position wins."""
    hwm = history.groupBy("sensor_id").agg(F.max("ts").alias("hwm"))
    new = items.join(hwm, "sensor_id", "left").filter(F.col("hwm").isNull() | (F.col("ts") > F.col("hwm")))
    return latest_poll_wins(new)


def append_history(spark: SparkSession, new: DataFrame, path: str, cycle: str) -> None:
    """Append a cycle's new rows to the history table, partitioned by day and
    cycle; rewriting the same cycle replaces its files, so replays add nothing."""
    out = new.withColumns({"day": day_of("ts"), "cycle": F.lit(cycle)})
    (
        out.repartitionByRange("day", "sensor_id", "ts")
        .sortWithinPartitions("sensor_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "cycle")
        .parquet(path)
    )


def ingest_cycle(
    spark: SparkSession, tables_dir: str, *, history_path: str | None = None, report_path: str | None = None
) -> DataFrame:
    """One ingest cycle over all landed payloads.

    Returns the merged history (``is_new`` marks appended rows), appends the new
    rows to the history table and writes new-row counts per sensor.  The cycle
    goes on from what earlier cycles stored at ``history_path``, by default a
    table of its own for each ``tables_dir``, so a second run appends nothing."""
    payloads = load(spark, tables_dir, "payloads")
    history_path = history_path or path_for(spark, tables_dir, "ingested_history")
    history = history_rows(load(spark, tables_dir, "telemetry"))
    if path_exists(spark, history_path):
        stored = spark.read.parquet(history_path).select(*HISTORY_COLUMNS)
        history = history.unionByName(stored.join(history.select("sensor_id", "ts"), ["sensor_id", "ts"], "left_anti"))
    items = typed_items(payloads, extra=("polled_at",))
    new = merge_cycle(history, items).persist(StorageLevel.MEMORY_AND_DISK)
    cycle = payloads.agg(F.max("poll_id")).first()[0]
    append_history(spark, new, history_path, f"poll-{cycle}-{uuid.uuid4().hex[:8]}")
    new.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("new_rows")).write.mode("overwrite").parquet(
        report_path or table_path(spark, "ingest_report")
    )
    return history.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Responses with a problem and the reason: ``null_body``, ``malformed``,
    ``no_items`` or ``bad_items`` (with the count of items without a usable time)."""
    items = exploded_items(payloads)
    bad = items.groupBy("poll_id").agg(
        F.count(F.when(F.col("pos").isNotNull(), 1)).alias("_n"),
        F.count(F.when(F.col("pos").isNotNull() & parse_full_timestamp(F.col("it.TimeStamp")).isNull(), 1)).alias(
            "_bad"
        ),
    )
    p = payloads.join(bad, "poll_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(~body_is_json("body"), "malformed")
        .when(n == 0, "no_items")
        .when(F.col("_bad") > 0, "bad_items")
    )
    out = p.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select(
        "poll_id",
        "sensor_id",
        "reason",
        F.when(F.col("reason") == "bad_items", F.col("_bad")).otherwise(0).cast("int").alias("dropped"),
        "body",
    )


def quarantine_bad_payloads(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Set aside empty, broken or partly unusable responses in their own table;
    their usable items still flow through ``scan_sensor_payloads``."""
    q = quarantine(load(spark, tables_dir, "payloads"))
    path = path or table_path(spark, "quarantined_payloads")
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the API sends: items carrying each field, sensors sending
    it, and whether the history keeps it."""
    p = load(spark, tables_dir, "payloads").filter(body_is_json("body"))
    raw = p.select("sensor_id", F.explode(F.from_json("body", RAW_ITEMS_SCHEMA)["items"]).alias("item"))
    fields = raw.select("sensor_id", F.explode(F.array_distinct(F.json_object_keys("item"))).alias("field"))
    g = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("sensor_id").alias("sensors")
    )
    return g.withColumn("kept", F.col("field").isin(KEPT_FIELDS))
