"""Column-level functions: times, great-circle geometry and text tokens."""

from wayfarer.functions.geo import EARTH_RADIUS_KM, MAX_DISTANCE_KM, haversine_km, valid_point
from wayfarer.functions.text import delimited_line, space_tokens
from wayfarer.functions.times import (
    WEEKDAY_NAMES,
    epoch_seconds,
    format_wall_time,
    parse_utc_time,
    shift_minutes,
    timestamp_of,
    utc_date_of_ms,
    utc_hour_of_ms,
    wall_time_of_ms,
    weekday_name,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "MAX_DISTANCE_KM",
    "WEEKDAY_NAMES",
    "delimited_line",
    "epoch_seconds",
    "format_wall_time",
    "haversine_km",
    "parse_utc_time",
    "shift_minutes",
    "space_tokens",
    "timestamp_of",
    "utc_date_of_ms",
    "utc_hour_of_ms",
    "valid_point",
    "wall_time_of_ms",
    "weekday_name",
]
