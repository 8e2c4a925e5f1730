"""Explicit schemas of the stored tables; nothing is inferred on read."""

from pyspark.sql import types as T

TELEMETRY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("battery", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

STATION_FEED = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ID", T.StringType()),
        T.StructField("STATION", T.StringType()),
        T.StructField("DATE", T.StringType()),
        T.StructField("TIME", T.StringType()),
        T.StructField("CURR_TEMP", T.StringType()),
        T.StructField("RH", T.StringType()),
        T.StructField("Latitude", T.StringType()),
        T.StructField("Longitude", T.StringType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("installed_at", T.TimestampNTZType()),
    ]
)

LEDGER_FILES = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FORECAST_COLUMNS = [
    T.StructField("sensor_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("forecast_ts", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("doy", T.IntegerType()),
    T.StructField("hour_sin", T.DoubleType()),
    T.StructField("hour_cos", T.DoubleType()),
    T.StructField("doy_sin", T.DoubleType()),
    T.StructField("doy_cos", T.DoubleType()),
    T.StructField("temp_knn", T.DoubleType()),
    T.StructField("corrected_temp", T.DoubleType()),
]

FORECAST = T.StructType(FORECAST_COLUMNS)

FORECAST_ARCHIVE = T.StructType(
    [FORECAST_COLUMNS[0], T.StructField("snapshot_ts", T.TimestampNTZType())] + FORECAST_COLUMNS[1:]
)

BY_NAME = {
    "telemetry": TELEMETRY,
    "payloads": PAYLOADS,
    "live_payloads": PAYLOADS,
    "station_feed": STATION_FEED,
    "live_feed": STATION_FEED,
    "sites": SITES,
    "ledger_files": LEDGER_FILES,
    "forecast_archive": FORECAST_ARCHIVE,
}

# Columns of the stored reading history, in order.
HISTORY_COLUMNS = ["sensor_id", "ts", "temp", "humidity", "pressure", "battery"]
MEASURES = ["temp", "humidity", "pressure", "battery"]
