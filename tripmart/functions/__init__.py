"""Column expressions shared by the models: cleaning, keys, labels and measures."""

from tripmart.functions.columns import (
    EARTH_RADIUS_METERS,
    as_text,
    blank_to_null,
    distance_meters,
    duration_minutes,
    duration_seconds,
    endpoint_type,
    id_length,
    int_div,
    month_key,
    nanos_to_timestamp,
    parse_time_text_to_nanos,
    safe_double,
    surrogate_key,
    timestamp_key_text,
)

__all__ = [
    "EARTH_RADIUS_METERS",
    "as_text",
    "blank_to_null",
    "distance_meters",
    "duration_minutes",
    "duration_seconds",
    "endpoint_type",
    "id_length",
    "int_div",
    "month_key",
    "nanos_to_timestamp",
    "parse_time_text_to_nanos",
    "safe_double",
    "surrogate_key",
    "timestamp_key_text",
]
