"""Written tables round-trip and stay idempotent; approximate aggregates stay
inside their error bounds; ledgers load like a JSON reader would."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from fleetcast.plans import publish as P
from fleetcast.plans import readings as R
from fleetcast.plans import stations as S
from tests import brute


def test_archive_twice_keeps_one_copy(spark, root, tmp_path):
    d = f"{root}/sf0.001"
    path = str(tmp_path / "archive")
    a = P.archive_forecast(spark, d, path=path).count()
    b = P.archive_forecast(spark, d, path=path).count()
    total = spark.read.parquet(path).count()
    assert a == b == total > 0


def test_assign_home_station_is_stable(spark, root, tmp_path):
    d = f"{root}/sf0.1"
    out = S.assign_home_station(spark, d, path=str(tmp_path / "sites")).toPandas()
    sites = pd.read_parquet(f"{d}/sites.parquet")
    assert len(out) == len(sites)
    feed = pd.read_parquet(f"{d}/station_feed.parquet")
    ids = set(feed[feed.poll_id == feed.poll_id.max()].ID)
    for r in out.itertuples():
        orig = sites[sites.sensor_id == r.sensor_id].station_id.iloc[0]
        assert r.filled == (orig not in ids)
        if not r.filled:
            assert r.station_id == orig
    stored = pd.read_parquet(str(tmp_path / "sites"))
    assert list(stored.columns) == list(sites.columns)


def test_approx_quantiles_within_rank_error(spark, root):
    d = f"{root}/sf0.01"
    got = R.approx_temp_quantiles(spark, d).toPandas()
    r = brute.readings(pd.read_parquet(f"{d}/telemetry.parquet"))
    r = r[r.temp.notna()].assign(day=lambda x: x.ts.dt.date)
    assert len(got) == r.groupby(["sensor_id", "day"]).ngroups
    for row in got.itertuples():
        v = np.sort(r[(r.sensor_id == row.sensor_id) & (r.day == row.day)].temp.to_numpy())
        assert row.n == len(v)
        for q, got_v in ((0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got_v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(v) + 1e-9


def test_approx_reporting_sensors_within_five_percent(spark, root):
    d = f"{root}/sf0.1"
    got = R.approx_reporting_sensors(spark, d).toPandas()
    tel = pd.read_parquet(f"{d}/telemetry.parquet").assign(day=lambda x: x.ts.dt.date)
    exact = tel.groupby("day").agg(rows=("seq", "nunique"), sensors=("sensor_id", "nunique"))
    m = got.merge(exact, left_on="day", right_index=True, suffixes=("", "_x"))
    assert len(m) == len(exact)
    assert (m.rows == m.rows_x).all()
    assert ((m.sensors - m.sensors_x).abs() <= 0.05 * m.sensors_x).all()
