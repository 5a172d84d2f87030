"""Column expressions: path parsing, time parsing and the cleaning rules."""

from aerostar.functions.cleaning import (
    CATEGORY_NAMES,
    KNOWN_PARAMETERS,
    kelvin_to_celsius,
    parameter_category,
    round_coordinate,
    sensor_status,
)
from aerostar.functions.paths import path_hour, path_part, path_parts, station_digits
from aerostar.functions.times import (
    epoch_seconds_to_ntz,
    ingestion_time,
    iso_instant_to_ntz,
    parse_run_hour,
    seconds_between,
    to_utc_ntz,
)

__all__ = [
    "CATEGORY_NAMES", "KNOWN_PARAMETERS", "kelvin_to_celsius", "parameter_category",
    "round_coordinate", "sensor_status", "path_hour", "path_part", "path_parts",
    "station_digits", "epoch_seconds_to_ntz", "ingestion_time", "iso_instant_to_ntz",
    "parse_run_hour", "seconds_between", "to_utc_ntz",
]
