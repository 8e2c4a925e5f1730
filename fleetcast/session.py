"""Where the library writes: tables and checkpoints live in the shared folder
named by ``spark.checkpoint.dir`` (falling back to the SQL warehouse), never in
a machine-local temporary folder."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

_SUBDIR = "fleetcast"


def shared_dir(spark: SparkSession) -> str:
    """Base folder for everything the library stores.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset the
    warehouse folder is used and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint`` also works.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_" + _SUBDIR
    base = base.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/checkpoints")
    return base


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named table the library maintains."""
    return f"{shared_dir(spark)}/{_SUBDIR}/tables/{name}"


def path_for(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a table lives that is derived from the tables in a folder: each folder has its own."""
    return table_path(spark, f"{name}/{zlib.crc32(tables_dir.rstrip('/').encode()):08x}")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (stream checkpoints, landing areas)."""
    return f"{shared_dir(spark)}/{_SUBDIR}/runs/{name}/{uuid.uuid4().hex}"
