"""Assigning rows to training shards by jump consistent hashing.

The shard depends on the key and the shard count alone, there is no ring table to keep, and when a shard is appended
only the rows that go into it move.  Everything is a column expression or a DataFrame operation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetcast.llm.corpus import table
from fleetcast.session import shared_dir

SHARDS = 40
#: Multiplier of the 64-bit linear congruential generator of the published jump hash.
LCG = 2862933555777941757
#: Jumps tried before the full-length loop takes over; a key needs about ln(shards).
USUAL_JUMPS = 64


def _unsigned(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def jump_shard(key: Column, shards: int) -> Column:
    """Shard in ``[0, shards)`` of a 64-bit integer key; a null key counts as 0.

    The generator's state is an unsigned 64-bit number, kept as a decimal because integer products that wrap around are
    errors in ANSI mode.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.coalesce(key.cast("long"), F.lit(0)).cast("decimal(20,0)")
    state = F.struct(
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"),
        F.when(start < 0, start + _unsigned(2**64)).otherwise(start).cast("decimal(20,0)").alias("seed"),
    )

    def jump(s: Column, _: Column) -> Column:
        seed = ((s["seed"] * F.lit(str(LCG)).cast("decimal(19,0)") + 1) % _unsigned(2**64)).cast("decimal(20,0)")
        high = (seed - seed % _unsigned(2**33)).cast("double") / float(2**33)
        after = ((s["next"] + 1) * (float(2**31) / (high + 1))).cast("long")
        moved = F.struct(s["next"].alias("shard"), after.alias("next"), seed.alias("seed"))
        return F.when(s["next"] >= shards, s).otherwise(moved)

    def run(jumps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), state, jump)

    if shards <= USUAL_JUMPS:
        return run(shards)["shard"].cast("int")
    soon = run(USUAL_JUMPS)
    return F.when(soon["next"] >= shards, soon["shard"]).otherwise(run(shards)["shard"]).cast("int")


def with_slots(rows: DataFrame, shard: str, slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    The rows are written once to the shared checkpoint folder, which fixes their places.  Each piece of a shard that
    lies in one written partition is numbered on its own and starts where the pieces before it end, so no task holds a
    whole shard, however many rows are alike.
    """
    shared_dir(rows.sparkSession)
    fixed = rows.checkpoint().withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    pieces = fixed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(shard, "_part").orderBy("_at")
    return (
        fixed.withColumn("_own", F.row_number().over(own) - 1)
        .join(starts, [shard, "_part"])
        .withColumn(slot, F.col("_start") + F.col("_own"))
        .drop("_part", "_at", "_own", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Size, checksum, shard and place in the shard of every document.

    One row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the record header),
    ``text_crc32``, ``law`` (``key``: id and shard count decide), ``shard``, ``slot`` (from 0, gapless in a shard) and
    ``grown_shard`` (the shard once one more is appended).  A null text has no bytes; a null id hashes as 0; repeated
    ids share a shard and keep a slot each.  Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return with_slots(rows, "shard").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard plan of the whole ``documents`` table."""
    return shard_documents(table(spark, tables_dir, "documents"))
