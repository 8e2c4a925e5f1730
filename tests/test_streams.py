"""Streams on rows made up for the test: resends without a temperature, and polls that are delivered again."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast.functions import floor_hour
from fleetcast.plans import calibration
from fleetcast.sources.schemas import LEDGER_FILES, SITES, STATION_FEED, TELEMETRY
from fleetcast.sources.tables import load
from fleetcast.streaming import keyed
from fleetcast.streaming.bias import BiasStream
from fleetcast.streaming.live import LiveCycle
from tests import brute

T0 = dt.datetime(2026, 1, 1, 10)


def reading(seq, minute, temp, sensor="a"):
    at = T0 + dt.timedelta(minutes=minute)
    return (seq, sensor, at, temp, 50.0, None, None, at)


def test_hourly_stream_reads_only_the_days_that_a_batch_touches(spark, tmp_path):
    rows = lambda readings: spark.createDataFrame(readings, TELEMETRY).withColumn("hour_ts", floor_hour("ts"))
    folded = []

    def fold(stored):
        folded.append(stored.count())
        return keyed.hour_means(stored)

    hours = keyed.KeyedStream(spark, str(tmp_path / "out"), ["sensor_id", "hour_ts"], keyed.HOURLY, fold)
    late = rows([reading(4, 5, None), reading(3, 5, 21.0), reading(5, 1440, 30.0)])
    for batch_id, batch in ((0, rows([reading(1, 0, 20.0), reading(2, 2880, 25.0), reading(3, 5, 21.0)])), (1, late), (1, late)):
        hours.process(batch, batch_id)
    assert folded == [3, 5, 5]
    assert {r.hour_ts.day: (r.temp, r.n) for r in hours.current().collect()} == {1: (20.0, 1), 2: (30.0, 1), 3: (25.0, 1)}


def poll(poll_id, station="S"):
    """One record of a station whose observation is as old as the poll; times in the feed are UTC."""
    at = T0 + dt.timedelta(minutes=15 * poll_id)
    utc = at - dt.timedelta(hours=5, minutes=30)
    return (poll_id, at, 0, station, "name", f"{utc:%Y-%m-%d}", f"{utc:%H:%M:%S}", "20", "50", "1", "1")


def test_bias_stream_applies_each_poll_once_and_reports_every_site(spark, tmp_path):
    site = lambda sensor, station: (sensor, 1.0, 1.0, station, None, None, None)
    stream = BiasStream(
        spark, spark.createDataFrame([site("a", "S"), site("b", "other")], SITES),
        spark.createDataFrame([reading(i, 15 * i, 20.0 + i) for i in range(30)], TELEMETRY),
        spark.createDataFrame([], LEDGER_FILES), str(tmp_path / "out"),
    )
    for batch, polls in enumerate([[0, 1], range(2, 19), [1], [1, 19], [19]]):
        stream.process(spark.createDataFrame([poll(i) for i in polls], STATION_FEED), batch)
    found = {r.sensor_id: r for r in stream.result().collect()}
    assert (found["a"].updates, found["a"].entries, found["a"].last_error) == (20, 15, 19.0)
    assert (found["b"].updates, found["b"].entries, found["b"].bias) == (0, 0, 0.0)
    emitted = spark.read.parquet(str(tmp_path / "out" / "bias")).groupBy("batch").count().collect()
    assert {r.batch: r["count"] for r in emitted} == dict.fromkeys(range(5), 2)


def test_calibration_cycles_carry_their_ledgers_on(spark, tmp_path):
    rows = {
        "sites": ([("a", 1.0, 1.0, "S", None, None, None)], SITES), "station_feed": ([poll(1), poll(2)], STATION_FEED),
        "telemetry": ([reading(i, 15 * i, 20.0 + i) for i in range(4)], TELEMETRY),
    }
    for name, (made, schema) in rows.items():
        spark.createDataFrame(made, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for as_of, errors in (("2026-01-01 10:20:00", [1.0]), ("2026-01-01 10:35:00", [1.0, 2.0]), ("2026-01-01 10:40:00", [1.0, 2.0])):
        found = calibration.run_calibration(spark, str(tmp_path), as_of=as_of, ledger_store=str(tmp_path / "ledgers")).first()
        assert [e.error for e in found.ledger] == errors


def polled_items(poll) -> dict:
    """Time and temperature of the usable items of a payload."""
    try:
        items = json.loads(poll.body)["items"] or []
    except (TypeError, ValueError, KeyError):
        return {}
    timed = [i for i in items if isinstance(i, dict) and len(str(i.get("TimeStamp"))) == 19]
    found = {pd.to_datetime(i["TimeStamp"], errors="coerce"): brute.num(i.get("CurrentTemperature")) for i in timed}
    return {t: v for t, v in found.items() if not pd.isna(t)}


def cycle_by_cycle(t: dict) -> pd.DataFrame:
    """Snapshots of a loop that ingests, calibrates and forecasts at the end of each 5 minutes with polls."""
    known, ledgers, out = t["telemetry"].assign(received_at=t["telemetry"].ts), t["ledger_files"], []
    polls = t["live_payloads"].sort_values(["polled_at", "poll_id"])
    for as_of, landed in polls.groupby(polls.polled_at.dt.floor("5min") + pd.Timedelta(minutes=5)):
        changed = set()
        for poll in landed.itertuples():
            newest = known[known.sensor_id == poll.sensor_id].ts.max()
            new = [(ts, v) for ts, v in polled_items(poll).items() if pd.isna(newest) or ts > newest]
            if new:
                rows = pd.DataFrame(new, columns=["ts", "temp"]).astype({"temp": float})
                first = known.seq.max() + 1
                rows = rows.assign(sensor_id=poll.sensor_id, seq=range(first, first + len(rows)), received_at=poll.polled_at)
                known = pd.concat([known, rows])
                changed.add(poll.sensor_id)
        feed = t["feed"][t["feed"].fetched_at < as_of]
        ledgers = brute.advance(t["sites"], feed[feed.poll_id == feed.poll_id.max()], known, ledgers, as_of)
        bias = {s: v[0] for s, v in brute.calibrate(t["sites"], feed.iloc[:0], known, ledgers, as_of).items()}
        out.append(brute.forecast(known[known.sensor_id.isin(changed)], as_of, bias).assign(snapshot_ts=as_of))
    return pd.concat([snapshot for snapshot in out if len(snapshot)])


@pytest.mark.parametrize("cuts", [[], ["2026-03-02 15:00:00"]], ids=["one batch", "two batches"])
def test_live_loop_runs_every_cycle_of_a_batch(spark, root, tmp_path, cuts):
    d = f"{root}/sf0.001"
    names = ("telemetry", "sites", "ledger_files", "live_payloads", "station_feed", "live_feed")
    t = {n: pd.read_parquet(f"{d}/{n}.parquet") for n in names}
    exp = cycle_by_cycle(t | {"feed": pd.concat([t["station_feed"], t["live_feed"]])})

    table = lambda n: load(spark, d, n)
    live = LiveCycle(
        spark, telemetry=table("telemetry"), sites=table("sites"), feed=lambda: table("station_feed").unionByName(table("live_feed")),
        ledger_files=table("ledger_files"), out=str(tmp_path / "out"),
    )
    ends = ["2026-03-02", *cuts, "2026-03-03"]
    parts = [table("live_payloads").where(F.col("polled_at").between(a, b)) for a, b in zip(ends, ends[1:])]
    for n, part in enumerate(parts):
        live.process(part, n)
    if cuts:
        live.process(parts[-1], len(cuts))  # delivered again
    got = live.archive().toPandas()
    both = exp.merge(got, on=["sensor_id", "snapshot_ts", "step"], suffixes=("_e", "_g"))
    assert len(both) == len(exp) == len(got) and exp.snapshot_ts.nunique() > 5
    assert (both.temp_knn_e - both.temp_knn_g).abs().max() < 1e-9
    assert (both.corrected_temp_e - both.corrected_temp_g).abs().max() < 1e-9
    newest = got[got.snapshot_ts == got.groupby("sensor_id").snapshot_ts.transform("max")]
    assert len(live.published().toPandas()) == len(newest)
