"""Jobs over the official station feed: typed records, deduplicated
observations, feed quality, station finder and site registry checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.timecols import floor_hour, micros_between
from fleetcast.operators.geo_knn import nearest_stations
from fleetcast.plans.station_sql import TYPED_FEED_CTE
from fleetcast.session import path_for, table_path
from fleetcast.sources.schemas import SITES, STATION_FEED
from fleetcast.sources.station_feed import newest_poll, type_feed
from fleetcast.sources.tables import load
from fleetcast.sources.versions import Change, StoredTable

STATIONS_LISTED = 5


def _feed(spark, tables_dir):
    return load(spark, tables_dir, "station_feed")


def scan_station_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record typed: local observation time, numeric measures and coordinates."""
    return type_feed(_feed(spark, tables_dir))


def observations(typed: DataFrame) -> DataFrame:
    """Deduplicated observation history: per ``(station_id, obs_ts)`` the values
    of the first record by ``(poll_id, pos)``; ``polls`` counts the polls that
    carried it and ``first_fetched_at`` is its earliest download."""
    t = typed.filter(F.col("station_id").isNotNull() & F.col("obs_ts").isNotNull())
    vals = F.struct("poll_id", "pos", "temp", "humidity", "name", "lat", "lon")
    g = t.groupBy("station_id", "obs_ts").agg(
        F.min_by(vals, F.struct("poll_id", "pos")).alias("_f"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return g.select(
        "station_id",
        "obs_ts",
        *[F.col(f"_f.{c}").alias(c) for c in ("temp", "humidity", "name", "lat", "lon")],
        F.col("_f.poll_id").alias("first_poll_id"),
        "polls",
        "first_fetched_at",
    )


STATION_OBSERVATIONS_COLUMNS = ["station_id", "obs_ts", "temp", "humidity", "name", "lat", "lon", "first_poll_id", "polls"]


def station_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated history of every station's observations, first record wins."""
    return observations(type_feed(_feed(spark, tables_dir))).select(*STATION_OBSERVATIONS_COLUMNS)


def station_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll: records, distinct stations, repeated ids and unusable fields."""
    t = type_feed(_feed(spark, tables_dir))
    g = t.groupBy("poll_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("station_id").alias("stations"),
        F.count("station_id").alias("_ids"),
        F.count(F.when(F.col("obs_ts").isNull(), 1)).alias("no_time"),
        F.count(F.when(F.col("temp").isNull(), 1)).alias("no_temp"),
        F.count(F.when(~F.col("valid_coords"), 1)).alias("bad_coords"),
    )
    return g.select(
        "poll_id", "fetched_at", "records", "stations", (F.col("_ids") - F.col("stations")).alias("repeated_ids"),
        "no_time", "no_temp", "bad_coords",
    )


def stale_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: polls carrying it, newest observation, and the largest age
    of its observation at download time in whole minutes."""
    t = type_feed(_feed(spark, tables_dir)).filter(F.col("station_id").isNotNull())
    lag = F.floor(micros_between("fetched_at", "obs_ts") / F.lit(60_000_000))
    return t.groupBy("station_id").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.max("obs_ts").alias("last_obs_ts"),
        F.max(lag).cast("long").alias("max_lag_minutes"),
    )


def repeated_observations(typed: DataFrame, min_span_hours: float) -> DataFrame:
    """Observations that at least two polls carried whose downloads lie ``min_span_hours`` or more apart, with the first
    poll to carry them."""
    t = typed.filter(F.col("station_id").isNotNull() & F.col("obs_ts").isNotNull())
    seen = t.groupBy("station_id", "obs_ts").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("poll_id").alias("polls"),
        F.min("poll_id").alias("first_poll_id"),
    ).withColumn("span_hours", micros_between("last_seen", "first_seen") / F.lit(3_600_000_000.0))
    return seen.filter((F.col("polls") >= 2) & (F.col("span_hours") >= min_span_hours))


def without_repeats(feed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The feed without the records that repeat one of these observations after the first poll that carried it."""
    found = type_feed(feed.withColumn("record", F.struct(*feed.columns)), keep=("record",))
    first = repeated.select("station_id", "obs_ts", "first_poll_id")
    kept = found.join(first, ["station_id", "obs_ts"], "left").filter(F.col("first_poll_id").isNull() | (F.col("poll_id") == F.col("first_poll_id")))
    return kept.select("record.*")


CLEANED_FEED = T.StructType([*STATION_FEED.fields, T.StructField("day", T.DateType())])


def cleaned_feed(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, CLEANED_FEED, by="day", order=("poll_id", "pos"))


STATION_GAP_FILL_SQL = TYPED_FEED_CTE + """
SELECT station_id, obs_ts, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       date_diff('microsecond', min(fetched_at), max(fetched_at)) / 3600000000.0 AS span_hours, count(DISTINCT poll_id) AS polls
FROM feed WHERE station_id IS NOT NULL AND obs_ts IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT poll_id) >= 2 AND max(fetched_at) - min(fetched_at) >= INTERVAL 24 HOUR
"""


def station_gap_fill(spark: SparkSession, tables_dir: str, *, min_span_hours: float = 24, path: str | None = None) -> DataFrame:
    """Observations that a station kept repeating for ``min_span_hours`` or more, and when.

    The feed without these repeats is stored at ``path``, split by day; a run over it finds nothing more."""
    feed = _feed(spark, tables_dir)
    repeated = repeated_observations(type_feed(feed), min_span_hours)
    rows = without_repeats(feed, repeated).withColumn("day", F.to_date("fetched_at"))
    cleaned_feed(spark, path or path_for(spark, tables_dir, "cleaned_feed")).update(lambda base: Change(rows, base.parts))
    return repeated.select("station_id", "obs_ts", "first_seen", "last_seen", "span_hours", "polls")


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature statistics per station from its deduplicated observations."""
    o = observations(type_feed(_feed(spark, tables_dir))).withColumn("day", F.to_date("obs_ts"))
    return o.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("temp").alias("n_temp"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"),
    )


def candidate_stations(feed: DataFrame) -> DataFrame:
    """Records of the newest poll with usable coordinates (no range check;
    repeated ids stay)."""
    t = type_feed(newest_poll(feed), keep=("CURR_TEMP",))
    return t.filter(F.col("valid_coords"))


def valid_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the newest poll usable for distance search."""
    return candidate_stations(_feed(spark, tables_dir)).select("pos", "station_id", "name", "lat", "lon")


def locate(sites: DataFrame, feed: DataFrame, k: int = STATIONS_LISTED) -> DataFrame:
    c = candidate_stations(feed).select(
        "pos", "station_id", F.col("name").alias("station_name"), F.col("CURR_TEMP").alias("curr_temp"), "lat", "lon"
    )
    r = nearest_stations(sites, c, k=k)
    return r.select("sensor_id", "rank", "station_id", "station_name", "distance_km", "curr_temp", "lat", "lon")


def locate_stations(spark: SparkSession, tables_dir: str, *, k: int = STATIONS_LISTED) -> DataFrame:
    """The five nearest valid stations of every located site by great-circle distance."""
    return locate(load(spark, tables_dir, "sites"), _feed(spark, tables_dir), k)


STATION_NEIGHBOUR_CHECK_SQL = TYPED_FEED_CTE + """
, st AS (SELECT station_id, arg_min(lat, pos) AS lat, arg_min(lon, pos) AS lon FROM feed
         WHERE poll_id = (SELECT max(poll_id) FROM station_feed) AND valid_coords AND station_id IS NOT NULL GROUP BY 1),
d AS (SELECT s.station_id, c.station_id AS other,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(s.lon)) / 2), 2)))) AS km
      FROM st s JOIN st c ON s.station_id <> c.station_id),
near AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY km, other) <= 5),
h AS (SELECT station_id, date_trunc('hour', obs_ts) AS hour_ts, avg(temp) AS temp FROM obs WHERE temp IS NOT NULL GROUP BY 1, 2),
c AS (SELECT near.station_id, h.hour_ts, any_value(own.temp) - median(h.temp) AS diff
      FROM near JOIN h ON h.station_id = near.other
                JOIN h own ON own.station_id = near.station_id AND own.hour_ts = h.hour_ts
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT station_id, count(*) AS hours, avg(diff) AS mean_diff, avg(abs(diff)) AS mae, max(abs(diff)) AS max_abs_diff,
       (SELECT count(*) FROM sites WHERE sites.station_id = c.station_id) AS sites
FROM c GROUP BY station_id
"""


def neighbour_stations(stations: DataFrame, k: int = STATIONS_LISTED) -> DataFrame:
    """``station_id, neighbour``: the ``k`` other stations nearest to each of ``stations`` (``station_id, lat, lon``), of
    equally near ones those with the smaller id."""
    # Each station finds itself too, unless more than k others stand at the same place.
    own = stations.withColumnRenamed("station_id", "home")
    near = nearest_stations(own, stations, k=k + 1, key="home", order="station_id").filter(F.col("home") != F.col("station_id"))
    place = F.row_number().over(Window.partitionBy("home").orderBy("rank"))
    return near.withColumn("rank", place).filter(F.col("rank") <= k).select(
        F.col("home").alias("station_id"), F.col("station_id").alias("neighbour")
    )


def station_neighbour_check(spark: SparkSession, tables_dir: str, *, min_neighbours: int = 3) -> DataFrame:
    """How far each station's hourly temperature is from the median of the stations around it, over all hours in which
    ``min_neighbours`` of them have one, and how many sites are calibrated against it."""
    feed = _feed(spark, tables_dir)
    placed = candidate_stations(feed).filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.min_by(F.struct("lat", "lon"), "pos").alias("_p")
    ).select("station_id", "_p.lat", "_p.lon")
    hours = observations(type_feed(feed)).filter(F.col("temp").isNotNull()).groupBy("station_id", floor_hour("obs_ts").alias("hour_ts"))
    hours = hours.agg(F.avg("temp").alias("temp"))
    around = neighbour_stations(placed).join(hours.withColumnRenamed("station_id", "neighbour"), "neighbour")
    around = around.groupBy("station_id", "hour_ts").agg(F.median("temp").alias("usual"), F.count(F.lit(1)).alias("neighbours"))
    diff = F.col("temp") - F.col("usual")
    found = hours.join(around.filter(F.col("neighbours") >= min_neighbours), ["station_id", "hour_ts"]).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(diff).alias("mean_diff"), F.avg(F.abs(diff)).alias("mae"), F.max(F.abs(diff)).alias("max_abs_diff")
    )
    used = load(spark, tables_dir, "sites").groupBy("station_id").agg(F.count(F.lit(1)).alias("sites"))
    return found.join(used, "station_id", "left").withColumn("sites", F.coalesce("sites", F.lit(0)))


def assign_home_station(spark: SparkSession, tables_dir: str, *, path: str | None = None) -> DataFrame:
    """Give every site without a usable configured station (one whose id is in
    the newest poll) its nearest valid station, and store the updated sites
    table; other columns and rows are unchanged and a rerun changes nothing."""
    sites = load(spark, tables_dir, "sites")
    feed = _feed(spark, tables_dir)
    ids = newest_poll(feed).select(F.col("ID").alias("station_id")).distinct().withColumn("_known", F.lit(True))
    nearest = locate(sites, feed, 1).select("sensor_id", F.col("station_id").alias("_nearest"))
    j = sites.join(ids, "station_id", "left").join(nearest, "sensor_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    j = j.withColumn("filled", ~known).withColumn(
        "station_id", F.when(known, F.col("station_id")).otherwise(F.col("_nearest"))
    )
    path = path or table_path(spark, "sites")
    j.select(*SITES.names).write.mode("overwrite").parquet(path)
    return j.select("sensor_id", "station_id", "filled")


def site_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor in the sites or telemetry tables: registered, reporting,
    located, and whether its configured station exists in the feed (exactly,
    or only after trimming and ignoring case)."""
    sites = load(spark, tables_dir, "sites")
    tel = load(spark, tables_dir, "telemetry").select("sensor_id").distinct().withColumn("has_readings", F.lit(True))
    feed_ids = _feed(spark, tables_dir).select(F.col("ID")).filter(F.col("ID").isNotNull()).distinct()
    exact = feed_ids.select(F.col("ID").alias("station_id"), F.lit(True).alias("_exact"))
    loose = feed_ids.select(F.lower(F.trim("ID")).alias("_norm")).distinct().withColumn("_loose", F.lit(True))
    s = sites.select(
        "sensor_id",
        "station_id",
        (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("has_coords"),
        F.lower(F.trim("station_id")).alias("_norm"),
        F.lit(True).alias("in_sites"),
    )
    s = s.join(exact, "station_id", "left").join(loose, "_norm", "left")
    j = s.join(tel, "sensor_id", "full")
    known = F.coalesce(F.col("_exact"), F.lit(False))
    return j.select(
        "sensor_id",
        F.coalesce("in_sites", F.lit(False)).alias("in_sites"),
        F.coalesce("has_readings", F.lit(False)).alias("has_readings"),
        F.coalesce("has_coords", F.lit(False)).alias("has_coords"),
        known.alias("station_known"),
        (~known & F.coalesce(F.col("_loose"), F.lit(False))).alias("station_near_match"),
    )
