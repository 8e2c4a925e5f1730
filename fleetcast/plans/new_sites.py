"""First forecasts for sites whose sensor has too little history to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions import floor_hour
from fleetcast.operators import knn
from fleetcast.plans.calibration import ts_lit
from fleetcast.plans.forecast import FORECAST_AS_OF, HORIZON, K, neighbour_search, training_hours
from fleetcast.plans.stations import locate, observations
from fleetcast.session import shared_dir
from fleetcast.sources.station_feed import type_feed
from fleetcast.sources.tables import load


def station_hours(feed: DataFrame, as_of) -> DataFrame:
    """``station_id, hour_ts, temp``: hourly means of each station's observations made by ``as_of``."""
    seen = observations(type_feed(feed)).filter(F.col("temp").isNotNull() & (F.col("obs_ts") <= ts_lit(as_of)))
    return seen.groupBy("station_id", floor_hour("obs_ts").alias("hour_ts")).agg(F.avg("temp").alias("temp"))


def forecast_new_sites(
    spark: SparkSession, tables_dir: str, *, as_of=FORECAST_AS_OF, k: int = K, horizon: int = HORIZON
) -> DataFrame:
    """The 48-hour forecast of located sites whose sensor has fewer than ``k`` hours of readings, made from the history of the
    nearest station that has as many.

    Each station is forecast once, however many sites use it.  There is no sensor yet to correct the forecast by."""
    shared_dir(spark)
    known = training_hours(load(spark, tables_dir, "telemetry"), as_of=as_of).groupBy("sensor_id").count().filter(F.col("count") >= k)
    sites = load(spark, tables_dir, "sites").join(known, "sensor_id", "left_anti")
    feed = load(spark, tables_dir, "station_feed").filter(F.col("fetched_at") <= ts_lit(as_of))
    hours = station_hours(feed, as_of)
    enough = hours.groupBy("station_id").count().filter(F.col("count") >= k).select("station_id")
    near = locate(sites, feed).join(enough, "station_id").groupBy("sensor_id").agg(
        F.min_by(F.struct("station_id", "distance_km"), "rank").alias("_s")
    )
    chosen = near.select("sensor_id", "_s.station_id", "_s.distance_km").checkpoint()
    history = hours.join(chosen.select("station_id").distinct(), "station_id", "left_semi").checkpoint()
    targets, found = neighbour_search(history, as_of=as_of, k=k, horizon=horizon, keys=("station_id",))
    forecast = targets.select("station_id", "step", "forecast_ts").join(knn.idw(found, "station_id"), ["station_id", "step"])
    return chosen.join(forecast, "station_id").select(
        "sensor_id", F.col("step").cast("int").alias("step"), "forecast_ts", "temp_knn", "station_id", "distance_km"
    )
