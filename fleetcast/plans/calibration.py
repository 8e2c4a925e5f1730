"""Calibration against the official stations: station observation per site,
nearest sensor reading, the 15-entry error ledger and its smoothed bias."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions import floor_minute, round2
from fleetcast.operators.asof import nearest_reading
from fleetcast.operators.ledger import RETAINED, append_entry, last_error, smoothed, weighted
from fleetcast.session import table_path
from fleetcast.sources.ledger import ledger_arrays, read_ledgers, save_ledgers
from fleetcast.sources.station_feed import LOCAL_TZ, newest_poll, type_feed
from fleetcast.sources.tables import load

CALIBRATION_AS_OF = "2026-03-01 12:00:00"

# Choices that tuning compares; a weight of 1 takes the last error as it is.
ALPHAS = (0.05, 0.1, 0.2, 0.4, 0.8, 1.0)
LENGTHS = (5, 15, 45)

ENTRY_TYPE = "struct<obs_minute: timestamp_ntz, error: double, local_temp: double, station_temp: double>"


def ts_lit(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def site_tz() -> F.Column:
    return F.coalesce(F.col("tz"), F.lit(LOCAL_TZ))


def current_observation(sites: DataFrame, feed: DataFrame, as_of=CALIBRATION_AS_OF) -> DataFrame:
    """Per site, the first record (lowest ``pos``) of its configured station in
    the newest poll fetched by ``as_of``, typed in the site's time zone.  The
    station id must match exactly; sites without a match give no row."""
    recs = newest_poll(feed, as_of)
    s = sites.select(F.col("sensor_id").alias("_sensor"), F.col("station_id").alias("_sid"), site_tz().alias("tz"))
    j = recs.join(s, recs["ID"] == s["_sid"])
    typed = type_feed(j, tz=F.col("tz"), keep=("_sensor",))
    first = typed.groupBy("_sensor").agg(
        F.min_by(F.struct(*[c for c in typed.columns if c != "_sensor"]), F.col("pos")).alias("_o")
    )
    return first.select(
        F.col("_sensor").alias("sensor_id"),
        *[F.col(f"_o.{c}").alias(c) for c in ("station_id", "poll_id", "pos", "obs_ts", "obs_text", "temp", "humidity")],
    )


def calibrate(
    sites: DataFrame,
    feed: DataFrame,
    telemetry: DataFrame,
    ledger_files: DataFrame,
    *,
    as_of=CALIBRATION_AS_OF,
    retained: int = RETAINED,
) -> DataFrame:
    """One calibration cycle for every site.

    The site's current observation is matched to the nearest reading at or
    before ``as_of``; ``error = local - station`` (2 decimals) is appended to the
    stored ledger unless its minute is already there, keeping the last
    ``retained`` entries.  Returns ``sensor_id, bias, last_error, entries,
    appended, ledger`` where ``ledger`` is the entry list to store.
    """
    obs = current_observation(sites, feed, as_of)
    probes = obs.filter(F.col("obs_ts").isNotNull() & F.col("temp").isNotNull()).select(
        "sensor_id", "obs_ts", F.col("temp").alias("station_temp")
    )
    tel = telemetry.filter(F.col("ts") <= ts_lit(as_of))
    near = nearest_reading(probes, tel, keys=["sensor_id"], time_col="obs_ts")
    matched = probes.join(near, "sensor_id").select(
        "sensor_id",
        F.struct(
            floor_minute("obs_ts").alias("obs_minute"),
            round2(F.col("local_temp") - F.col("station_temp")).alias("error"),
            F.col("local_temp"),
            F.col("station_temp"),
        ).alias("entry"),
    )
    ledgers = ledger_arrays(ledger_files).select("sensor_id", "entries")
    base = sites.select("sensor_id").join(ledgers, "sensor_id", "left").join(matched, "sensor_id", "left")
    entries = F.coalesce(F.col("entries"), F.array().cast(f"array<{ENTRY_TYPE}>"))
    updated, appended = append_entry(entries, F.col("entry"), retained)
    out = base.select("sensor_id", updated.alias("ledger"), appended.alias("appended"))
    return out.select(
        "sensor_id",
        smoothed(F.col("ledger.error")).alias("bias"),
        last_error(F.col("ledger")).alias("last_error"),
        F.size("ledger").cast("int").alias("entries"),
        "appended",
        "ledger",
    )


def run_calibration(
    spark: SparkSession,
    tables_dir: str,
    *,
    as_of=CALIBRATION_AS_OF,
    ledger_store: str | None = None,
    ledger_source: str | None = None,
) -> DataFrame:
    """Calibrate every site and store the updated ledgers.

    With a ``ledger_store``, the cycle goes on from the ledgers that earlier cycles stored there, and stores its own in it;
    sensors without one start from the ``ledger_files`` table.  Otherwise all start from that table, and the ledgers go to
    the session's ``ledgers`` table.  ``ledger_source`` names another store to start from.  A second run over the stored
    ledgers appends nothing."""
    ledgers = load(spark, tables_dir, "ledger_files")
    if ledger_source or ledger_store:
        stored = read_ledgers(spark, ledger_source or ledger_store)
        ledgers = stored.unionByName(ledgers.join(stored.select("sensor_id"), "sensor_id", "left_anti"), allowMissingColumns=True)
    result = calibrate(
        load(spark, tables_dir, "sites"),
        load(spark, tables_dir, "station_feed"),
        load(spark, tables_dir, "telemetry"),
        ledgers,
        as_of=as_of,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    save_ledgers(result.select("sensor_id", F.col("ledger").alias("entries")), ledger_store or table_path(spark, "ledgers"), as_of)
    return result


def calibrate_bias(spark: SparkSession, tables_dir: str, *, as_of=CALIBRATION_AS_OF, **kw) -> DataFrame:
    """Calibration cycle: ``sensor_id, bias, last_error, entries, appended`` per site."""
    return run_calibration(spark, tables_dir, as_of=as_of, **kw).drop("ledger")


def select_station(spark: SparkSession, tables_dir: str, *, as_of=CALIBRATION_AS_OF) -> DataFrame:
    """The current official observation of every site's configured station."""
    return current_observation(load(spark, tables_dir, "sites"), load(spark, tables_dir, "station_feed"), as_of)


def matched_observations(sites: DataFrame, feed: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every observation with a temperature of a station in ``sites`` (``sensor_id, station_id``), matched to the sensor's
    nearest reading among those known at the observation's first download.
    ``sensor_id, station_id, obs_ts, station_temp, local_ts, local_temp, error``."""
    from fleetcast.plans.stations import observations

    obs = observations(type_feed(feed)).filter(F.col("temp").isNotNull())
    probes = obs.join(sites.select("sensor_id", "station_id"), "station_id").select(
        "sensor_id", "station_id", "obs_ts", F.col("temp").alias("station_temp"), "first_fetched_at"
    )
    keys = ["sensor_id", "station_id", "obs_ts"]
    near = nearest_reading(probes, telemetry, keys=keys, time_col="obs_ts", bound="first_fetched_at")
    return probes.join(near, keys).select(
        *keys, "station_temp", "local_ts", "local_temp", round2(F.col("local_temp") - F.col("station_temp")).alias("error")
    )


def station_pairs(sites: DataFrame, feed: DataFrame, telemetry: DataFrame) -> DataFrame:
    """The observations of every site's configured station, matched to its sensor."""
    return matched_observations(sites, feed, telemetry).drop("station_id")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_pairs(
        load(spark, tables_dir, "sites"), load(spark, tables_dir, "station_feed"), load(spark, tables_dir, "telemetry")
    )


def sensor_station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide as-of match of station observations to sensor readings with the calibration error."""
    return _pairs(spark, tables_dir)


def appended_errors(pairs: DataFrame) -> DataFrame:
    """``sensor_id, obs_minute, error`` of the pairs that a replay in time order appends to the ledgers.

    Pairs of one minute are adjacent in time order, so a pair is skipped
    exactly when an earlier pair has the same minute: the first of each minute
    is appended."""
    p = pairs.withColumn("obs_minute", floor_minute("obs_ts"))
    return p.groupBy("sensor_id", "obs_minute").agg(F.min_by("error", "obs_ts").alias("error"))


def backfill(pairs: DataFrame, retained: int = RETAINED) -> DataFrame:
    """Replay of the ledger over time-ordered pairs, one row per appended pair.

    The retained ledger after an append is the last ``retained`` appended
    entries, a bounded window frame."""
    w = Window.partitionBy("sensor_id").orderBy("obs_minute").rowsBetween(-(retained - 1), 0)
    led = F.collect_list("error").over(w)
    return appended_errors(pairs).select(
        "sensor_id",
        "obs_minute",
        "error",
        smoothed(led).alias("bias"),
        F.size(led).cast("int").alias("entries"),
    )


def tune(pairs: DataFrame, alphas: tuple[float, ...] = ALPHAS, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """``alpha, length, n, mae, best``: how far the bias of each choice was from the next error, over all appended pairs
    but each sensor's first.

    Every pair carries the errors before it once, for all choices, which are sums over one pass."""
    before = Window.partitionBy("sensor_id").orderBy("obs_minute").rowsBetween(-max(lengths), -1)
    scored = appended_errors(pairs).select("error", F.collect_list("error").over(before).alias("past")).filter(F.size("past") > 0)

    def choice(alpha: float, length: int) -> F.Column:
        kept = F.slice("past", F.greatest(F.size("past") - length + 1, F.lit(1)), length)
        miss = F.avg(F.abs(F.col("error") - weighted(kept, alpha)))
        return F.struct(F.round(miss, 6).alias("mae"), F.lit(length).alias("length"), F.lit(alpha).alias("alpha"))

    found = scored.agg(F.count(F.lit(1)).alias("n"), F.array(*[choice(a, n) for a in alphas for n in lengths]).alias("choices"))
    # Structs compare by error first, then by length, then by weight.
    least = F.array_min(F.filter("choices", lambda c: c["mae"].isNotNull()))
    each = found.select("n", least.alias("least"), F.explode("choices").alias("c"))
    best = F.coalesce(F.col("c") == F.col("least"), F.lit(False))
    return each.select("c.alpha", "c.length", "n", "c.mae", best.alias("best"))


def tune_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the bias predicts a sensor's next error with each smoothing weight and ledger length."""
    return tune(_pairs(spark, tables_dir))


def bias_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bias each sensor would have reported after every observation, from an empty ledger."""
    return backfill(_pairs(spark, tables_dir))


def sensor_error_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of each sensor's differences from its configured station."""
    p = _pairs(spark, tables_dir)
    return p.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mae"),
        F.stddev_pop("error").alias("sd_error"),
        F.max("obs_ts").alias("last_obs_ts"),
    )


def ledger_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read-only bias per stored ledger: smoothed and last raw error, over all kept entries."""
    led = ledger_arrays(load(spark, tables_dir, "ledger_files"))
    return led.select(
        "sensor_id",
        F.size("entries").cast("int").alias("entries"),
        smoothed(F.col("entries.error")).alias("bias"),
        last_error(F.col("entries")).alias("last_error"),
    )


def load_bias_ledger(spark: SparkSession, tables_dir: str, *, save_to: str | None = None) -> DataFrame:
    """Stored ledgers as typed rows in insertion order; corrupt files load as
    empty.  Saving writes the same layout back, one ledger per sensor."""
    from fleetcast.sources.ledger import load_ledger_rows, parsed_entries

    files = load(spark, tables_dir, "ledger_files")
    if save_to:
        p = parsed_entries(files).filter(F.col("entries").isNotNull())
        save_ledgers(p.select("sensor_id", "entries"), save_to, CALIBRATION_AS_OF)
    return load_ledger_rows(files)
