"""Current observations and the status of each site against the independent pandas versions."""

import pandas as pd
import pytest

from fleetcast.plans import calibration, publish
from tests import brute

TABLES = ("telemetry", "sites", "station_feed", "ledger_files", "forecast_archive")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_select_station(spark, root, which):
    sites, feed = (pd.read_parquet(f"{root}/{which}/{t}.parquet") for t in ("sites", "station_feed"))
    rows = calibration.select_station(spark, f"{root}/{which}").collect()
    got = {r.sensor_id: (r.poll_id, r.pos, r.obs_ts, r.temp, r.humidity) for r in rows}
    assert len(got) == len(rows) > 0
    assert got == brute.current_observations(sites, feed, calibration.CALIBRATION_AS_OF)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_status_summary(spark, root, which):
    tables = {t: pd.read_parquet(f"{root}/{which}/{t}.parquet") for t in TABLES}
    rows = publish.status_summary(spark, f"{root}/{which}").collect()
    assert len(rows) == len(tables["sites"])
    assert {r.sensor_id: tuple(r)[1:] for r in rows} == brute.status(tables, calibration.CALIBRATION_AS_OF)
