"""Stateful calibration stream: every station feed poll updates each site's
error ledger and emits its smoothed bias.

A micro-batch may hold several polls.  Each poll yields at most one candidate
entry per site (its observation matched to the nearest reading taken by the
poll's last download); the candidates of a site are folded into its ledger in
poll order with the ``aggregate`` higher-order function, applying the minute
check and the 15-entry limit at every step.  The ledgers of all sites, with the
newest poll applied to them, are the stream's state.  Each micro-batch writes all
of it and reads what the batch before it wrote, so a replayed batch gives the same
ledgers.  Polls come in order of their ids: one that isn't newer than the state
has been applied already, and changes nothing when it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions import floor_minute, round2
from fleetcast.operators.asof import nearest_reading
from fleetcast.operators.ledger import RETAINED, last_error, smoothed
from fleetcast.plans.calibration import ENTRY_TYPE, site_tz
from fleetcast.sources.ledger import ledger_arrays, save_ledgers
from fleetcast.sources.schemas import STATION_FEED
from fleetcast.sources.station_feed import type_feed
from fleetcast.streaming.common import file_stream, read_batches, start, write_batch

STATE = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("obs_minute", T.TimestampNTZType()),
                        T.StructField("error", T.DoubleType()),
                        T.StructField("local_temp", T.DoubleType()),
                        T.StructField("station_temp", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("updates", T.LongType()),
        T.StructField(
            "biases", T.ArrayType(T.StructType([T.StructField("as_of", T.TimestampNTZType()), T.StructField("bias", T.DoubleType())]))
        ),
        T.StructField("last_poll", T.LongType()),
    ]
)


def poll_candidates(sites: DataFrame, records: DataFrame, telemetry: DataFrame, known_on: str = "ts") -> DataFrame:
    """``sensor_id, poll_id, as_of, entry`` for every site whose station has a timed, measured observation in a poll that a
    reading can match whose ``known_on`` (``ts`` or ``received_at``) is at or before the ``as_of`` of the poll's records."""
    s = sites.select(F.col("sensor_id").alias("_sensor"), F.col("station_id").alias("_sid"), site_tz().alias("tz"))
    j = records.join(s, records["ID"] == s["_sid"])
    typed = type_feed(j, tz=F.col("tz"), keep=("_sensor", "as_of"))
    first = typed.groupBy("_sensor", "poll_id", "as_of").agg(F.min_by(F.struct("obs_ts", "temp"), F.col("pos")).alias("_o"))
    probes = first.select(
        F.col("_sensor").alias("sensor_id"), "poll_id", "as_of", F.col("_o.obs_ts").alias("obs_ts"),
        F.col("_o.temp").alias("station_temp"), F.col("as_of").alias("known_by"),
    ).filter(F.col("obs_ts").isNotNull() & F.col("station_temp").isNotNull())
    keys = ["sensor_id", "poll_id", "as_of"]
    near = nearest_reading(probes, telemetry, keys=keys, time_col="obs_ts", bound="known_by", bound_on=known_on)
    return probes.join(near, keys).select(
        *keys,
        F.struct(
            floor_minute("obs_ts").alias("obs_minute"),
            round2(F.col("local_temp") - F.col("station_temp")).alias("error"),
            F.col("local_temp"),
            F.col("station_temp"),
        ).alias("entry"),
    )


def fold_candidates(state: DataFrame, cands: DataFrame, retained: int = RETAINED) -> DataFrame:
    """``sensor_id, entries, updates, biases`` of every site after appending its
    candidates in poll order; sites without any stay as they are.

    ``biases`` holds the bias before them, without a time, and after each."""
    per = cands.groupBy("sensor_id").agg(F.array_sort(F.collect_list(F.struct("poll_id", "as_of", "entry"))).alias("_c"))
    j = state.join(per, "sensor_id", "left").withColumn("_c", F.coalesce("_c", F.array().cast(per.schema["_c"].dataType)))
    entries = F.coalesce(F.col("entries"), F.array().cast(f"array<{ENTRY_TYPE}>"))

    def bias(as_of, ledger):
        return F.array(F.struct(as_of.alias("as_of"), smoothed(ledger["error"]).alias("bias")))

    init = F.struct(
        entries.alias("l"), F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("u"),
        bias(F.lit(None).cast("timestamp_ntz"), entries).alias("b"),
    )

    def step(acc, c):
        e = c["entry"]
        seen = F.exists(acc["l"], lambda x: x["obs_minute"] == e["obs_minute"])
        grown = F.concat(acc["l"], F.array(e))
        kept = F.when(F.size(grown) > retained, F.slice(grown, -retained, retained)).otherwise(grown)
        after = F.struct(kept.alias("l"), (acc["u"] + 1).alias("u"), F.concat(acc["b"], bias(c["as_of"], kept)).alias("b"))
        return F.when(seen, acc).otherwise(after)

    folded = F.aggregate(F.col("_c"), init, step)
    return j.select("sensor_id", folded["l"].alias("entries"), folded["u"].alias("updates"), folded["b"].alias("biases"))


class BiasStream:
    def __init__(self, spark: SparkSession, sites: DataFrame, telemetry: DataFrame, ledger_files: DataFrame, out: str):
        self.spark, self.sites, self.telemetry, self.out = spark, sites, telemetry, out
        ledgers = ledger_arrays(ledger_files).select("sensor_id", "entries")
        self.initial = sites.select("sensor_id").join(ledgers, "sensor_id", "left").withColumns(
            {"updates": F.lit(0).cast("long"), "biases": F.lit(None).cast(STATE["biases"].dataType), "last_poll": F.lit(None).cast("long")}
        )

    def state_before(self, batch_id: int) -> DataFrame:
        """The state that the last batch before ``batch_id`` wrote; before the first one, the ledgers to start from."""
        written = read_batches(self.spark, f"{self.out}/state", STATE, before=batch_id)
        last = written.agg(F.max("batch")).first()[0]
        return self.initial if last is None else written.filter(F.col("batch") == last).drop("batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state_before(batch_id)
        applied = state.agg(F.max("last_poll")).first()[0]
        fresh = batch if applied is None else batch.filter(F.col("poll_id") > applied)
        newest, as_of = fresh.agg(F.max("poll_id"), F.max("fetched_at")).first()
        if newest is None:
            return self.store(state, batch_id)
        polls = fresh.groupBy("poll_id").agg(F.max("fetched_at").alias("as_of"))
        new = fold_candidates(state, poll_candidates(self.sites, fresh.join(polls, "poll_id"), self.telemetry))
        self.store(new.withColumn("last_poll", F.lit(newest).cast("long")), batch_id, as_of)

    def store(self, state: DataFrame, batch_id: int, as_of=None) -> None:
        """Write the state after a micro-batch, the bias of each site, and the ledgers if they may have changed by ``as_of``."""
        state = state.persist()
        write_batch(state, f"{self.out}/state", batch_id)
        write_batch(self.bias(state), f"{self.out}/bias", batch_id)
        if as_of is not None:
            save_ledgers(state.select("sensor_id", "entries"), f"{self.out}/ledgers", as_of)
        state.unpersist()

    @staticmethod
    def bias(state: DataFrame) -> DataFrame:
        return state.select(
            "sensor_id",
            F.coalesce(smoothed(F.col("entries.error")), F.lit(0.0)).alias("bias"),
            last_error(F.col("entries")).alias("last_error"),
            F.coalesce(F.size("entries"), F.lit(0)).cast("int").alias("entries"),
            "updates",
        )

    def start(self, landing: str, checkpoint: str, trigger: dict | None = None, files_per_trigger: int = 1):
        src = file_stream(self.spark, landing, STATION_FEED, files_per_trigger)
        return start(src.writeStream.foreachBatch(self.process), checkpoint=checkpoint, trigger=trigger)

    def result(self) -> DataFrame:
        """One row per site from its final ledger."""
        return self.bias(self.state_before(1 << 62))


TRIGGER = {"processingTime": "15 minutes"}
