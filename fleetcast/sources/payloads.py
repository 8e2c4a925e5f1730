"""Sensor API payloads: ``{"items": [{"TimeStamp", "CurrentTemperature", ...}]}``
bodies landed one row per poll.

Bodies are parsed once with an explicit schema in which every field is text:
Spark renders a JSON number as its text, so numbers and numeric strings are
cast the same way, and anything else becomes null.  Cut-off or malformed
bodies parse to no items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions import parse_full_timestamp, parse_number

# API field -> history column.
FIELD_MAP = {
    "CurrentTemperature": "temp",
    "Humidity": "humidity",
    "Pressure": "pressure",
    "BatteryVoltage": "battery",
    "Wind": "wind",
}
# Fields the stored history keeps.
KEPT_FIELDS = ["TimeStamp", "CurrentTemperature", "Humidity", "Pressure", "BatteryVoltage"]

ITEM_SCHEMA = "struct<TimeStamp: string, " + ", ".join(f"{f}: string" for f in FIELD_MAP) + ">"
RAW_ITEMS_SCHEMA = "struct<items: array<string>>"


def is_json(text: Column) -> Column:
    """Whether a text is one complete JSON value with nothing after it.

    In brackets such a text is a list of one element; a cut-off text is none and a further value a second element."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    element = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    return F.coalesce(element(0).isNotNull() & element(1).isNull(), F.lit(False))


def items_column(body: Column | str = "body") -> Column:
    """The elements of a body's ``items``, each parsed by itself: one that is no object has only null fields."""
    b = F.col(body) if isinstance(body, str) else body
    raw = F.from_json(F.when(is_json(b), b), RAW_ITEMS_SCHEMA)["items"]
    return F.transform(raw, lambda item: F.from_json(item, ITEM_SCHEMA))


def exploded_items(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per list element: ``poll_id, sensor_id, pos, it`` (+ ``extra``)."""
    return payloads.select(
        "poll_id", "sensor_id", *extra, F.posexplode(items_column()).alias("pos", "it")
    ).withColumn("pos", F.col("pos").cast("int"))


def typed_items(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Items with a usable time, typed: ``poll_id, pos, sensor_id, ts`` and the
    measures (``temp``, ``humidity``, ``pressure``, ``battery``, ``wind``)."""
    e = exploded_items(payloads, extra)
    typed = e.select(
        "poll_id",
        "pos",
        "sensor_id",
        *extra,
        parse_full_timestamp(F.col("it.TimeStamp")).alias("ts"),
        *[parse_number(F.col("it")[f]).alias(c) for f, c in FIELD_MAP.items()],
    )
    return typed.filter(F.col("ts").isNotNull())


def body_is_json(body: Column | str = "body") -> Column:
    """Whether the text is one complete JSON value."""
    return is_json(F.col(body) if isinstance(body, str) else body)
