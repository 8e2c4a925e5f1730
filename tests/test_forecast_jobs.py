"""Forecast and calibration jobs against the independent pandas versions."""

import pandas as pd
import pytest
from fleetcast.plans import calibration as C
from fleetcast.plans.new_sites import forecast_new_sites
from fleetcast.sources.tables import load
from tests import brute


def tables(d):
    return {t: pd.read_parquet(f"{d}/{t}.parquet") for t in ("telemetry", "sites", "station_feed", "ledger_files")}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_calibrate_bias(spark, root, which):
    d = f"{root}/{which}"
    t = tables(d)
    exp = brute.calibrate(t["sites"], t["station_feed"], t["telemetry"], t["ledger_files"], C.CALIBRATION_AS_OF)
    got = {r.sensor_id: (r.bias, r.last_error, r.entries, r.appended) for r in C.calibrate_bias(spark, d).collect()}
    assert got == exp


def test_calibration_rerun_appends_nothing(spark, root, tmp_path):
    d = f"{root}/sf0.01"
    store = str(tmp_path / "ledgers")
    first = C.calibrate_bias(spark, d, ledger_store=store).collect()
    assert any(r.appended for r in first)
    second = C.calibrate_bias(spark, d, ledger_store=str(tmp_path / "again"), ledger_source=store).collect()
    assert not any(r.appended for r in second)
    assert {r.sensor_id: r.bias for r in first} == {r.sensor_id: r.bias for r in second}


def test_bias_backfill_replays_ledger(spark, root):
    d = f"{root}/sf0.01"
    pairs = C.sensor_station_pairs(spark, d).toPandas()
    got = C.bias_backfill(spark, d).toPandas()
    rows = []
    for sid, g in pairs.sort_values("obs_ts").groupby("sensor_id"):
        ledger = []
        for p in g.itertuples():
            m = p.obs_ts.floor("min")
            if any(x == m for x, _ in ledger):
                continue
            ledger = (ledger + [(m, p.error)])[-15:]
            rows.append((sid, m, p.error, brute.ewma([e for _, e in ledger]), len(ledger)))
    exp = pd.DataFrame(rows, columns=["sensor_id", "obs_minute", "error", "bias", "entries"])
    m = exp.merge(got, on=["sensor_id", "obs_minute"], suffixes=("_e", "_g"))
    assert len(m) == len(exp) == len(got) > 0
    assert (m.bias_e == m.bias_g).all() and (m.entries_e == m.entries_g).all()


def test_tuned_calibration_replays_every_choice(spark, root):
    d = f"{root}/odd"
    pairs = C.sensor_station_pairs(spark, d).toPandas()
    misses = {(a, n): [] for a in C.ALPHAS for n in C.LENGTHS}
    for _, g in pairs.sort_values("obs_ts").groupby("sensor_id"):
        errors = g.assign(minute=g.obs_ts.dt.floor("min")).drop_duplicates("minute").error.tolist()
        for i in range(1, len(errors)):
            for alpha, length in misses:
                kept = errors[:i][-length:]
                bias = kept[0]
                for x in kept[1:]:
                    bias = alpha * x + (1 - alpha) * bias
                misses[alpha, length].append(abs(errors[i] - bias))
    got = {(r.alpha, r.length): r for r in C.tune_calibration(spark, d).collect()}
    assert got.keys() == misses.keys()
    for choice, exp in misses.items():
        assert got[choice].n == len(exp) > 0 and got[choice].mae == pytest.approx(sum(exp) / len(exp), abs=2e-6)
    assert [c for c, r in got.items() if r.best] == [min(got, key=lambda c: (got[c].mae, c[1], c[0]))]
    none = C.tune(C.sensor_station_pairs(spark, d).limit(0)).collect()
    assert {(r.n, r.mae, r.best) for r in none} == {(0, None, False)} and len(none) == len(misses)


def hourly_readings(spark, days: int):
    """A reading made up for the test at each hour of ``days`` days from 2026-01-20 on; the first hour's is sent again later."""
    rows = [("s", pd.Timestamp("2026-01-20") + pd.Timedelta(hours=h), h, float(h * h % 31)) for h in range(24 * days)]
    rows = [(*r, r[1]) for r in rows] + [("s", rows[0][1], len(rows), 50.0, pd.Timestamp("2026-01-22 05:00:00"))]
    columns = "sensor_id string, ts timestamp_ntz, seq long, temp double, received_at timestamp_ntz"
    return spark.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")]), columns)
