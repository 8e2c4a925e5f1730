"""Jobs whose tables hold something already: other sensors, days, payloads or snapshots."""

import json

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import ingest, publish, readings
from fleetcast.sources.archive import append_snapshot
from fleetcast.sources.payloads import typed_items
from fleetcast.sources.tables import load


def test_snapshots_of_one_time_arrive_in_several_writes(spark, root, tmp_path):
    rows = load(spark, f"{root}/sf0.001", "forecast_archive").dropDuplicates(["sensor_id", "snapshot_ts", "step"])
    at = rows.agg(F.max("snapshot_ts")).first()[0]
    one = rows.withColumn("snapshot_ts", F.lit(at)).dropDuplicates(["sensor_id", "step"]).persist()
    ids = sorted(r[0] for r in one.select("sensor_id").distinct().collect())
    for part in (ids[:1], ids[1:], ids[:1]):
        stored = append_snapshot(spark, one.where(F.col("sensor_id").isin(part)), str(tmp_path / "archive"))
    assert stored.count() == spark.read.parquet(str(tmp_path / "archive")).count() == one.count()


@pytest.mark.parametrize("job", [publish.publish_forecast, publish.dedupe_forecast_archive, readings.write_history])
def test_a_smaller_table_set_returns_its_own_rows(spark, root, tmp_path, job):
    path = str(tmp_path / "stored")
    job(spark, f"{root}/sf0.01", path=path)
    small = job(spark, f"{root}/sf0.001", path=path).count()
    assert small == job(spark, f"{root}/sf0.001", path=str(tmp_path / "fresh")).count() > 0


def test_ingest_goes_on_from_its_own_history(spark, root, tmp_path):
    d = f"{root}/sf0.01"
    for name in ("all", "half"):
        load(spark, d, "telemetry").where("ts < '2026-03-01'").write.parquet(str(tmp_path / name / "telemetry.parquet"))
        polls = load(spark, d, "payloads")
        polls.where("poll_id % 2 = 0" if name == "half" else "true").write.parquet(
            str(tmp_path / name / "payloads.parquet")
        )
    path = str(tmp_path / "history")
    first = ingest.ingest_cycle(spark, str(tmp_path / "half"), history_path=path).where("is_new").count()
    ingest.ingest_cycle(spark, str(tmp_path / "all"), history_path=path)
    assert ingest.ingest_cycle(spark, str(tmp_path / "all"), history_path=path).where("is_new").count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("sensor_id", "ts").distinct().count() >= first > 0
    added = [ingest.ingest_cycle(spark, str(tmp_path / "all")).where("is_new").count() for _ in range(2)]
    assert added[0] > 0 == added[1]


def test_bodies_are_parsed_strictly_and_element_by_element(spark):
    good = {"TimeStamp": "2026-03-01 10:00:00", "CurrentTemperature": 21.5}
    bodies = [
        (json.dumps({"items": [good, 5, None, good]}), 2), (json.dumps({"items": [good]}) + " x", 0),
        (json.dumps({"items": [good]})[:-3], 0), (json.dumps({"items": [good]}) + ", 1", 0), ("", 0), (None, 0),
    ]
    rows = [(i, "s", body) for i, (body, _) in enumerate(bodies)]
    found = typed_items(spark.createDataFrame(rows, "poll_id long, sensor_id string, body string"))
    counts = {r[0]: r[1] for r in found.groupBy("poll_id").count().collect()}
    assert [counts.get(i, 0) for i in range(len(bodies))] == [n for _, n in bodies]
