"""Forecast archive jobs against their reference SQL."""

import json

import pytest

from fleetcast.plans import publish as P
from tests.compare import duck


def test_export_json_round_trip(spark, root):
    d = f"{root}/odd"
    got = P.export_forecast_json(spark, d).toPandas()
    cur = duck(d, P.ARCHIVE_ROWS_CTE + "SELECT * FROM cur").sort_values(["sensor_id", "step"])
    assert len(got) == cur.sensor_id.nunique()
    for _, row in got.iterrows():
        doc = json.loads(row["body"])
        rows = cur[cur.sensor_id == row["sensor_id"]]
        assert doc["status"] == "success"
        assert doc["count"] == row["count"] == len(doc["forecast"]) == len(rows)
        for rec, (_, exp) in zip(doc["forecast"], rows.iterrows()):
            assert set(rec) == {"DateTime", "hour", "doy", "hour_sin", "hour_cos", "doy_sin", "doy_cos",
                                "Temp_KNN", "Corrected_Temp"}
            assert rec["DateTime"] == exp.forecast_ts.strftime("%Y-%m-%d %H:%M:%S")
            if exp.corrected_temp != exp.corrected_temp:
                assert rec["Corrected_Temp"] is None
            else:
                assert abs(rec["Corrected_Temp"] - exp.corrected_temp) < 1e-9
