"""Column expressions shared by the jobs; all JVM-side built-ins."""

from fleetcast.functions.numeric import finite_or_null, parse_number, round2
from fleetcast.functions.timecols import (
    add_hours,
    day_of,
    epoch_micros,
    floor_hour,
    floor_minute,
    from_epoch_micros,
    micros_between,
    minutes_between,
    parse_full_timestamp,
)

__all__ = [
    "finite_or_null",
    "parse_number",
    "round2",
    "add_hours",
    "day_of",
    "epoch_micros",
    "floor_hour",
    "floor_minute",
    "from_epoch_micros",
    "micros_between",
    "minutes_between",
    "parse_full_timestamp",
]
