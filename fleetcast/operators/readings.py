"""Deduplication and rollups of the reading history.

A landed file can be loaded twice (rows recur with the same ``seq``) and a
reading can be resent under a new ``seq``.  The canonical history keeps, per
``(sensor_id, ts)``, the row with the largest ``seq``; NaN temperatures count
as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import day_of, finite_or_null, floor_hour
from fleetcast.sources.schemas import MEASURES


def distinct_seq(telemetry: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are identical copies."""
    return telemetry.dropDuplicates(["seq"])


def keep_last(
    telemetry: DataFrame,
    columns: Sequence[str] = ("seq",) + tuple(MEASURES),
    *,
    keys: Sequence[str] = ("sensor_id", "ts"),
    clean: Sequence[str] = ("temp",),
) -> DataFrame:
    """Per ``keys`` the row with the largest ``seq``, even if its temp is null.

    ``max_by`` is a partial (map-side) aggregate, so copies collapse before the
    shuffle and a hot sensor is spread over its many distinct timestamps.
    Columns in ``clean`` have NaN and infinity turned into null.
    """
    vals = [c for c in columns if c not in keys]
    if "seq" not in vals:
        vals.append("seq")
    last = telemetry.groupBy(*keys).agg(F.max_by(F.struct(*vals), F.col("seq")).alias("_r"))
    out = last.select(*keys, *[F.col("_r")[c].alias(c) for c in vals])
    for c in clean:
        if c in vals:
            out = out.withColumn(c, finite_or_null(c))
    return out


def usable(readings: DataFrame) -> DataFrame:
    """Readings whose temperature is a number."""
    return readings.filter(F.col("temp").isNotNull() & ~F.isnan("temp"))


def hourly_mean(
    telemetry: DataFrame,
    *,
    measures: Sequence[str] = tuple(MEASURES),
    as_of=None,
    received_by=None,
    last: bool = False,
) -> DataFrame:
    """Mean of each measure per sensor and clock hour ``[h, h+1)`` labelled ``h``.

    Deduplicates first (largest seq per sensor and time).  Hours without any
    temperature are dropped, not filled; ``n`` counts readings with one.

    Deduplication is hashed on ``(sensor_id, ts)``, so a sensor holding a large
    share of the rows is spread over all tasks; the hourly rollup is then a
    partial (map-side) aggregate, so only one partial row per hour and task
    crosses the second exchange.

    ``as_of`` keeps readings taken by then, ``received_by`` rows landed by then
    (before deduplication, so a later resend is not yet visible).  ``last`` adds
    ``last_ts, last_temp``: the hour's newest reading with a temperature.
    """
    cols = ["sensor_id", "ts", "seq", *measures] + (["received_at"] if received_by is not None else [])
    t = telemetry.select(*cols)
    if as_of is not None:
        t = t.filter(F.col("ts") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    if received_by is not None:
        t = t.filter(F.col("received_at") <= F.lit(str(received_by)).cast("timestamp_ntz")).drop("received_at")
    latest = keep_last(t, ["seq", *measures], clean=measures).withColumn("hour_ts", floor_hour("ts"))
    aggs = [F.avg(m).alias(m) for m in measures] + [F.count("temp").alias("n")]
    if last:
        aggs.append(F.max(F.when(F.col("temp").isNotNull(), F.struct("ts", "temp"))).alias("_last"))
    out = latest.groupBy("sensor_id", "hour_ts").agg(*aggs).filter(F.col("n") > 0)
    if last:
        out = out.withColumns({"last_ts": F.col("_last.ts"), "last_temp": F.col("_last.temp")}).drop("_last")
    return out


def latest_usable(readings: DataFrame, columns: Sequence[str] = ("temp",)) -> DataFrame:
    """Newest reading with a temperature per sensor: ``max_by`` on ``ts``."""
    r = usable(readings)
    return r.groupBy("sensor_id").agg(
        F.max("ts").alias("ts"),
        F.max_by(F.struct(*columns), F.col("ts")).alias("_r"),
    ).select("sensor_id", "ts", *[F.col("_r")[c].alias(c) for c in columns])


def latest_poll_wins(items: DataFrame) -> DataFrame:
    """Of payload items with one ``(sensor_id, ts)``, the one of the latest poll, then of the larger poll id, then the later
    in its list, even if its temperature is null: ``sensor_id, ts`` and the measures."""
    win = items.groupBy("sensor_id", "ts").agg(
        F.max_by(F.struct(*MEASURES), F.struct("polled_at", "poll_id", "pos")).alias("_v")
    )
    return win.select("sensor_id", "ts", *[F.col(f"_v.{m}").alias(m) for m in MEASURES])


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    return df.withColumn(name, day_of(ts))
