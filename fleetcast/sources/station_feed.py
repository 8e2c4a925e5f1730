"""Typing the official station feed.

The feed is delivered as text: ``DATE``/``TIME`` in UTC, measures and
coordinates as strings with assorted missing markers.  Typing is a projection,
so it runs inside the scan's codegen stage and filters on ``poll_id`` or
``fetched_at`` still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import parse_number

LOCAL_TZ = "Asia/Kolkata"
FEED_TZ = "UTC"

# Observation time text: a date, a space, and HH:mm or HH:mm:ss.
_OBS_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"


def obs_text_raw() -> Column:
    return F.trim(F.concat_ws(" ", F.col("DATE"), F.col("TIME")))


def obs_time(tz: Column | str = LOCAL_TZ) -> Column:
    """Local wall time of the observation, or null when the text is unreadable."""
    raw = obs_text_raw()
    utc = F.when(raw.rlike(_OBS_TIME), raw.try_cast("timestamp_ntz"))
    target = F.lit(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit(FEED_TZ), target, utc)


def type_feed(feed: DataFrame, tz: Column | str = LOCAL_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per feed record, in feed order (``poll_id``, ``pos``).

    ``keep`` names extra input columns to carry through unchanged."""
    obs_ts = obs_time(tz)
    lat = parse_number("Latitude")
    lon = parse_number("Longitude")
    typed = feed.select(
        "poll_id",
        "pos",
        "fetched_at",
        F.col("ID").alias("station_id"),
        F.col("STATION").alias("name"),
        obs_ts.alias("obs_ts"),
        parse_number("CURR_TEMP").alias("temp"),
        parse_number("RH").alias("humidity"),
        lat.alias("lat"),
        lon.alias("lon"),
        obs_text_raw().alias("_raw"),
        *keep,
    )
    return typed.select(
        "poll_id",
        "pos",
        "fetched_at",
        "station_id",
        "name",
        "obs_ts",
        F.coalesce(F.date_format("obs_ts", "yyyy-MM-dd HH:mm:ss"), F.col("_raw")).alias("obs_text"),
        "temp",
        "humidity",
        "lat",
        "lon",
        (
            F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
        ).alias("valid_coords"),
        *keep,
    )


def newest_poll(feed: DataFrame, as_of=None) -> DataFrame:
    """Records of the newest poll (largest ``poll_id``), optionally among
    records fetched at or before ``as_of``.  The poll id is a scalar subquery,
    so the scan of the feed is filtered once it is known."""
    recs = feed
    if as_of is not None:
        recs = recs.filter(F.col("fetched_at") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    newest = recs.agg(F.max("poll_id")).scalar()
    return recs.filter(F.col("poll_id") == newest)
