"""Tables that are brought up to date instead of rebuilt: versions, the hourly table and the repaired history."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast.functions import day_of
from fleetcast.plans import backfill, hourly_table
from fleetcast.sources.tables import load
from fleetcast.sources.versions import Change
from tests import brute
from tests.compare import assert_same


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_two_writers_lose_nothing(spark, tmp_path):
    table = backfill.repaired_history(spark, str(tmp_path / "table"))

    def rows(sensor, day):
        made = spark.createDataFrame([(sensor, 1.0)], "sensor_id string, temp double")
        made = made.withColumn("ts", F.lit(f"{day} 10:00:00").cast("timestamp_ntz")).withColumn("day", day_of("ts"))
        return made.withColumns({m: F.lit(None).cast("double") for m in ("humidity", "pressure", "battery")})

    add = lambda sensor, day: lambda base: Change(table.read(base, [day]).unionByName(rows(sensor, day)), [day])
    table.update(add("a", "2026-01-01"))
    tries = []

    def overtaken(base):
        tries.append(base.number)
        if len(tries) == 1:
            table.update(add("b", "2026-01-01"))
            table.update(add("b", "2026-01-02"))
        return add("c", "2026-01-01")(base)

    last = table.update(overtaken)
    assert tries == [1, 3] and last.number == 4
    assert sorted((r.sensor_id, str(r.day)) for r in table.read().collect()) == [
        ("a", "2026-01-01"), ("b", "2026-01-01"), ("b", "2026-01-02"), ("c", "2026-01-01")
    ]
    assert len(table.unused(keep=1)) == 2 and table.unused(keep=9) == []
    assert table.update(lambda base: None).number == 4


def test_hourly_table_follows_late_rows_and_earlier_times(spark, root, tmp_path):
    telemetry = load(spark, f"{root}/odd", "telemetry")
    table = hourly_table.hourly_table(spark, str(tmp_path / "hours"))
    middle = telemetry.agg(F.expr("percentile_approx(seq, 0.7)")).first()[0]
    for rows, as_of in [
        (telemetry.filter(F.col("seq") <= middle), "2026-02-10 10:20:00"), (telemetry, "2026-02-10 10:20:00"),
        (telemetry, "2026-02-20 00:00:00"), (telemetry, "2026-02-15 07:59:59"), (telemetry, "2026-03-01 12:30:00"),
    ]:
        version = hourly_table.bring_up_to(table, rows, as_of)
        seen = rows.filter(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz")).toPandas()
        expected = brute.hourly(brute.readings(seen))
        assert_same(table.read(version).toPandas(), expected, ["sensor_id", "hour_ts"])
    assert hourly_table.bring_up_to(table, telemetry, "2026-03-01 12:30:00") == version
    assert hourly_table.bring_up_to(hourly_table.hourly_table(spark, str(tmp_path / "none")), telemetry.limit(0), as_of).number == 0


def test_an_hour_later_only_new_days_are_written(spark, root, tmp_path):
    telemetry = load(spark, f"{root}/sf0.001", "telemetry")
    table = hourly_table.hourly_table(spark, str(tmp_path / "hours"))
    first = hourly_table.bring_up_to(table, telemetry, "2026-02-28 10:00:00")
    later = hourly_table.bring_up_to(table, telemetry, "2026-02-28 11:00:00")
    assert {p for p, f in later.parts.items() if first.parts.get(p) != f} == {"2026-02-28"}


def plain_items(payloads):
    """By sensor and time, the measures of the item that wins."""
    names = ("CurrentTemperature", "Humidity", "Pressure", "BatteryVoltage")
    best = {}
    for p in payloads.itertuples():
        try:
            items = json.loads(p.body)["items"] or []
        except (TypeError, ValueError, KeyError):
            continue
        for pos, item in enumerate(items):
            text = str(item.get("TimeStamp") or "").strip().replace("T", " ") if isinstance(item, dict) else ""
            ts = pd.to_datetime(text, format="%Y-%m-%d %H:%M:%S", errors="coerce") if len(text) == 19 else pd.NaT
            if not pd.isna(ts):
                rank = (p.polled_at, p.poll_id, pos)
                if rank > best.get((p.sensor_id, ts), ((pd.Timestamp.min, 0, 0),))[0]:
                    best[p.sensor_id, ts] = (rank, [brute.num(item.get(n)) for n in names])
    return best


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_backfill_history(spark, root, which, tmp_path):
    d, path = f"{root}/{which}", str(tmp_path / "history")
    telemetry = pd.read_parquet(f"{d}/telemetry.parquet")
    payloads = pd.concat([pd.read_parquet(f"{d}/{t}.parquet") for t in ("payloads", "live_payloads")])
    items, rows = plain_items(payloads), []
    for sensor, times in telemetry.groupby("sensor_id").ts:
        times = sorted(set(times))
        holes = [(a, b) for a, b in zip(times, times[1:]) if b - a > pd.Timedelta(minutes=15)]
        own = [(ts, v) for (s, ts), (_, v) in items.items() if s == sensor]
        rows += [(sensor, ts, *v, a) for a, b in holes for ts, v in own if a < ts < b]
    expected = pd.DataFrame(rows, columns=["sensor_id", "ts", "temp", "humidity", "pressure", "battery", "gap_start"])
    found = backfill.backfill_history(spark, d, path=path)
    assert_same(found.toPandas(), expected, ["sensor_id", "ts"])
    table = backfill.repaired_history(spark, path)
    first = table.current()
    assert table.read().count() == telemetry.drop_duplicates(["sensor_id", "ts"]).shape[0] + len(expected)
    backfill.backfill_history(spark, d, path=path)
    assert table.current() == first
    landed = load(spark, d, "payloads").unionByName(load(spark, d, "live_payloads"))
    assert backfill.fillers(table.read(), landed).count() == 0


def test_stored_readings_stay_when_more_is_filled(spark, tmp_path):
    table = backfill.repaired_history(spark, str(tmp_path / "history"))
    at = lambda minute, temp: ("a", f"2026-01-01 10:{minute:02d}:00", temp)
    frame = lambda rows: spark.createDataFrame(rows, "sensor_id string, ts string, temp double").withColumns(
        {"ts": F.col("ts").cast("timestamp_ntz")} | {m: F.lit(None).cast("double") for m in ("humidity", "pressure", "battery")}
    )
    history = frame([at(0, 1.0), at(50, 2.0)])
    backfill.merge_missing(table, history, frame([at(10, 3.0)]))
    backfill.merge_missing(table, history, frame([at(10, 9.0), at(20, 4.0)]))
    assert sorted((r.ts.minute, r.temp) for r in table.read().collect()) == [(0, 1.0), (10, 3.0), (20, 4.0), (50, 2.0)]
