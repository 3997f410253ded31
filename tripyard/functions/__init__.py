"""Scalar Column expressions: distances, calendar keys, pace and CSV parsing."""

from tripyard.functions.distance import (
    all_finite,
    grid_cell,
    haversine_km,
    is_finite,
    manhattan_km,
    trip_haversine,
    trip_manhattan,
)
from tripyard.functions.speed import distance_ratio, seconds_per_km, speed_kmh
from tripyard.functions.sql import register_functions
from tripyard.functions.time import day_of_week, elapsed_seconds, hour_start, pickup_date, pickup_hour, utc_date

__all__ = [
    "all_finite",
    "day_of_week",
    "distance_ratio",
    "elapsed_seconds",
    "grid_cell",
    "haversine_km",
    "hour_start",
    "is_finite",
    "manhattan_km",
    "pickup_date",
    "pickup_hour",
    "register_functions",
    "seconds_per_km",
    "speed_kmh",
    "trip_haversine",
    "trip_manhattan",
    "utc_date",
]
