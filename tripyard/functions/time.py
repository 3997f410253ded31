"""Calendar keys taken from wall-clock pickup times.

Pickup times are `timestamp_ntz`, so date and hour are read as written and do
not depend on the session time zone; 02:30 on a daylight-saving day stays hour 2.
Upload instants (`timestamp`) are turned into UTC dates from their epoch value,
also independent of the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts="pickup_datetime") -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def pickup_hour(ts="pickup_datetime") -> Column:
    """Hour of day, 0-23, of a wall-clock time."""
    return F.hour(_col(ts)).cast("int")


def day_of_week(ts="pickup_datetime") -> Column:
    """ISO weekday: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def utc_date(instant) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(float(MICROS_PER_DAY)))
    return F.date_from_unix_date(days.cast("int"))


def hour_start(ts="pickup_datetime") -> Column:
    """Start of the whole hour holding a wall-clock time."""
    return F.to_date(_col(ts)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(ts)))


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, counting every day as 24 hours."""
    t = _col(ts)
    whole = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def elapsed_seconds(start="pickup_datetime", end="dropoff_datetime") -> Column:
    """end - start in seconds, with the fraction, between two wall-clock times (no zone)."""
    return (wall_micros(end) - wall_micros(start)) / F.lit(1e6)
