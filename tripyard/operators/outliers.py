"""Per-trip pace, speed and distance-ratio outliers.

These are narrow projections and filters: they run inside the scan's
whole-stage pipeline with no shuffle. The top-10 variants use a global
sort-and-limit, which Spark plans as a per-partition top-k followed by one
small merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.speed import distance_ratio, seconds_per_km, speed_kmh
from tripyard.functions.time import elapsed_seconds
from tripyard.operators.enrich import with_distances
from tripyard.operators.reports import HIGH_RATIO, ROUTE_MIN_KM, SLOW_SECONDS_PER_KM

def trip_pace(trips: DataFrame) -> DataFrame:
    """Duration, both distances and seconds per km of every trip that moved."""
    t = with_distances(trips)
    return t.where(F.col("haversine_distance") > 0).select(
        "trip_duration", "haversine_distance", "manhattan_distance", seconds_per_km().alias("seconds_per_km")
    )


def slow_trips(trips: DataFrame, min_seconds_per_km: float = SLOW_SECONDS_PER_KM) -> DataFrame:
    """trip_pace rows slower than `min_seconds_per_km` (300 s/km is 12 km/h)."""
    return trip_pace(trips).where(F.col("seconds_per_km") > F.lit(min_seconds_per_km))


def route_ratio(trips: DataFrame, min_km: float = ROUTE_MIN_KM) -> DataFrame:
    """All trip columns plus manhattan_haversine_ratio, for trips longer than `min_km`."""
    t = with_distances(trips)
    return t.where(F.col("haversine_distance") > F.lit(min_km)).withColumn(
        "manhattan_haversine_ratio", distance_ratio()
    )


def high_ratio_routes(trips: DataFrame, min_km: float = ROUTE_MIN_KM, min_ratio: float = HIGH_RATIO) -> DataFrame:
    """route_ratio rows whose grid distance exceeds `min_ratio` times the straight line."""
    return route_ratio(trips, min_km).where(F.col("manhattan_haversine_ratio") > F.lit(min_ratio))


def _top(df: DataFrame, metric: str, k: int) -> DataFrame:
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != metric]
    ranked = df.withColumn("_rank_key", F.round(F.col(metric), 6))
    return ranked.orderBy(F.col("_rank_key").desc_nulls_last(), *rest).limit(k).drop("_rank_key")


def slowest_trips(trips: DataFrame, k: int = 10, min_seconds_per_km: float = SLOW_SECONDS_PER_KM) -> DataFrame:
    """The `k` slow trips with the most seconds per km (ties compared at 6 decimals)."""
    return _top(slow_trips(trips, min_seconds_per_km), "seconds_per_km", k)


def highest_ratio_routes(
    trips: DataFrame, k: int = 10, min_km: float = ROUTE_MIN_KM, min_ratio: float = HIGH_RATIO
) -> DataFrame:
    """The `k` high-ratio trips with the largest ratio (ties compared at 6 decimals)."""
    return _top(high_ratio_routes(trips, min_km, min_ratio), "manhattan_haversine_ratio", k)


def trip_speed(trips: DataFrame) -> DataFrame:
    """Per-trip straight-line speed in km/h."""
    t = with_distances(trips)
    return t.select("trip_id", "upload_id", "vendor_id", speed_kmh().alias("speed_kmh"))


def duration_consistency_check(trips: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Trips whose reported duration differs from dropoff - pickup by more than the tolerance."""
    e = elapsed_seconds()
    t = trips.where(
        F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull() & F.col("trip_duration").isNotNull()
    ).select("trip_id", "source_file", "upload_id", "trip_duration", e.alias("elapsed_seconds"))
    t = t.withColumn("difference_seconds", F.col("elapsed_seconds") - F.col("trip_duration"))
    return t.where(F.abs("difference_seconds") > F.lit(tolerance_seconds))
