"""Per-trip pace, speed and distance ratio.

Divisions use `try_divide`, so a zero divisor gives NULL rather than an error
under ANSI mode or an infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_kmh(km="haversine_distance", seconds="trip_duration") -> Column:
    """Straight-line km/h; NULL for a NULL or zero duration or a NULL distance."""
    secs = _col(seconds)
    return (F.try_divide(_col(km), F.when(secs != 0, secs).cast("double")) * F.lit(3600.0)).cast("double")


def seconds_per_km(seconds="trip_duration", km="haversine_distance") -> Column:
    """Reported seconds per straight-line km."""
    return F.try_divide(_col(seconds).cast("double"), _col(km)).cast("double")


def distance_ratio(grid_km="manhattan_distance", straight_km="haversine_distance") -> Column:
    """Grid distance over straight-line distance."""
    return F.try_divide(_col(grid_km), _col(straight_km)).cast("double")
