"""Loading the fleet's Parquet tables from a folder, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from fleetcast.sources import schemas


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    An absent table reads as an empty frame with the same columns, so jobs
    treat "no data yet" as empty input rather than an error.
    """
    schema = schemas.BY_NAME[name]
    try:
        return spark.read.schema(schema).parquet(table_location(tables_dir, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
