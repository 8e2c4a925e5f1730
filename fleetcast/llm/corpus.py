"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; the path may be on any store Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
