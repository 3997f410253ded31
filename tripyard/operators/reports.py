"""Grouped trip reports: daily, hourly, passenger, vendor and calendar profiles.

Each report is one hash aggregate (partial per task, final after a shuffle on
the group key). Group keys are low-cardinality (dates, hours, vendors,
passenger counts), so the shuffles carry a few rows per key and task, and a
key holding a third of all trips is combined map-side before it moves.
Windows appear only over already-aggregated daily rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.speed import distance_ratio, seconds_per_km, speed_kmh
from tripyard.functions.time import day_of_week, pickup_date, pickup_hour
from tripyard.operators.enrich import for_vendor, with_distances

# Default thresholds of the outlier reports.
SLOW_SECONDS_PER_KM = 300.0
ROUTE_MIN_KM = 1.0
HIGH_RATIO = 2.0


def _avg(c):
    return F.avg(F.col(c))


def daily_stats(trips: DataFrame, vendor_id: int | None = 1) -> DataFrame:
    """Per pickup date: trips, mean duration and total straight-line km (vendor 1 by default)."""
    t = with_distances(for_vendor(trips, vendor_id))
    return t.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("total_trips"),
        _avg("trip_duration").alias("average_trip_duration_seconds"),
        F.sum("haversine_distance").alias("total_distance_km"),
    )


def hourly_stats(trips: DataFrame, vendor_id: int | None = 1) -> DataFrame:
    """Per hour of day: trips, mean duration, mean straight-line and grid km; hour ascending."""
    t = with_distances(for_vendor(trips, vendor_id))
    return (
        t.groupBy(pickup_hour().alias("pickup_hour"))
        .agg(
            F.count("*").alias("trip_count"),
            _avg("trip_duration").alias("avg_duration_seconds"),
            _avg("haversine_distance").alias("avg_distance_km"),
            _avg("manhattan_distance").alias("avg_manhattan_distance_km"),
        )
        .orderBy(F.col("pickup_hour").asc_nulls_first())
    )


def busiest_hours(trips: DataFrame) -> DataFrame:
    """Trips per hour of day, busiest first, ties by hour ascending with NULL last."""
    return (
        trips.groupBy(pickup_hour().alias("pickup_hour"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.col("count").desc(), F.col("pickup_hour").asc_nulls_last())
    )


def by_passenger_count(trips: DataFrame) -> DataFrame:
    """Per passenger count: trips, mean duration and mean straight-line km; key ascending."""
    t = with_distances(trips)
    return (
        t.groupBy("passenger_count")
        .agg(
            F.count("*").alias("trip_count"),
            _avg("trip_duration").alias("avg_duration"),
            _avg("haversine_distance").alias("avg_distance"),
        )
        .orderBy(F.col("passenger_count").asc_nulls_first())
    )


def vendor_performance(trips: DataFrame) -> DataFrame:
    """Per vendor: trips, mean duration, mean km and the mean of per-trip speeds."""
    t = with_distances(trips)
    return t.groupBy("vendor_id").agg(
        F.count("*").alias("trip_count"),
        _avg("trip_duration").alias("avg_duration"),
        _avg("haversine_distance").alias("avg_distance"),
        F.avg(speed_kmh()).alias("avg_speed_kmh"),
    )


def run_counts(
    trips: DataFrame,
    vendor_id: int = 1,
    slow_seconds_per_km: float = SLOW_SECONDS_PER_KM,
    min_km: float = ROUTE_MIN_KM,
    min_ratio: float = HIGH_RATIO,
) -> DataFrame:
    """One row: all trips, vendor trips, slow trips and high-ratio trips, in one pass."""
    t = with_distances(trips)
    km = F.col("haversine_distance")
    slow = (km > 0) & (seconds_per_km() > F.lit(slow_seconds_per_km))
    high = (km > F.lit(min_km)) & (distance_ratio() > F.lit(min_ratio))
    return t.agg(
        F.count("*").alias("total_trips"),
        F.count_if(F.col("vendor_id") == F.lit(vendor_id)).alias("vendor_trips"),
        F.count_if(slow).alias("slow_trips"),
        F.count_if(high).alias("high_ratio_trips"),
    )


def daily_stats_by_vendor(trips: DataFrame) -> DataFrame:
    """daily_stats for every vendor side by side; NULL vendor and date are groups."""
    t = with_distances(trips)
    return t.groupBy("vendor_id", pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("total_trips"),
        _avg("trip_duration").alias("average_trip_duration_seconds"),
        F.sum("haversine_distance").alias("total_distance_km"),
    )


def vendor_hourly_stats(trips: DataFrame) -> DataFrame:
    """hourly_stats for every vendor at once."""
    t = with_distances(trips)
    return t.groupBy("vendor_id", pickup_hour().alias("pickup_hour")).agg(
        F.count("*").alias("trip_count"),
        _avg("trip_duration").alias("avg_duration_seconds"),
        _avg("haversine_distance").alias("avg_distance_km"),
        _avg("manhattan_distance").alias("avg_manhattan_distance_km"),
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean km per ISO weekday (1 = Monday) and hour."""
    t = with_distances(trips).where(F.col("pickup_datetime").isNotNull())
    return t.groupBy(day_of_week().alias("day_of_week"), pickup_hour().alias("pickup_hour")).agg(
        F.count("*").alias("trips"),
        _avg("trip_duration").alias("avg_duration_seconds"),
        _avg("haversine_distance").alias("avg_distance_km"),
    )


def daily_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(F.count("*").alias("trips"))
    )


def daily_trips_moving_average(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips with a trailing `days`-calendar-day mean and the change on the prior day.

    The window runs over one row per date (a few hundred per year), so its single
    ordered partition stays small however many trips there are.
    """
    d = daily_counts(trips).withColumn("day_no", F.unix_date("pickup_date"))
    w = Window.orderBy("day_no")
    trailing = F.sum("trips").over(w.rangeBetween(-(days - 1), 0))
    prior = F.sum("trips").over(w.rangeBetween(-1, -1))
    return d.select(
        "pickup_date",
        "trips",
        (trailing / F.lit(float(days))).alias("trips_7day_avg"),
        (F.col("trips") - F.coalesce(prior, F.lit(0))).cast("bigint").alias("change_vs_prior_day"),
    )


def busiest_hour_per_day(trips: DataFrame) -> DataFrame:
    """Per date: the hour with most pickups (ties to the smallest hour) and its share."""
    per_hour = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"), pickup_hour().alias("pickup_hour"))
        .agg(F.count("*").alias("n"))
    )
    per_day = per_hour.groupBy("pickup_date").agg(
        F.max(F.struct(F.col("n"), (-F.col("pickup_hour")).alias("neg_hour"))).alias("top"),
        F.sum("n").alias("day_trips"),
    )
    return per_day.select(
        "pickup_date",
        (-F.col("top.neg_hour")).cast("int").alias("busiest_hour"),
        F.col("top.n").alias("hour_trips"),
        F.col("day_trips").cast("bigint"),
        (F.col("top.n") / F.col("day_trips")).alias("hour_share"),
    )


def passenger_vendor_matrix(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per (vendor, passenger count)."""
    return trips.groupBy("vendor_id", "passenger_count").agg(
        F.count("*").alias("trips"), _avg("trip_duration").alias("avg_duration_seconds")
    )


def vendor_daily_share(trips: DataFrame) -> DataFrame:
    """Per date: vendor 1, vendor 2 and other trips, and vendor 1's share."""
    v = F.col("vendor_id")
    d = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count_if(v == 1).alias("vendor1_trips"),
            F.count_if(v == 2).alias("vendor2_trips"),
            F.count_if(v.isNull() | ~v.isin(1, 2)).alias("other_trips"),
            F.count("*").alias("n"),
        )
    )
    return d.select(
        "pickup_date",
        "vendor1_trips",
        "vendor2_trips",
        "other_trips",
        (F.col("vendor1_trips") / F.col("n")).alias("vendor1_share"),
    )


def vendor_daily_speed(trips: DataFrame) -> DataFrame:
    """Per (vendor, date): trips, mean per-trip speed and mean duration."""
    t = with_distances(trips)
    return t.groupBy("vendor_id", pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        F.avg(speed_kmh()).alias("avg_speed_kmh"),
        _avg("trip_duration").alias("avg_duration_seconds"),
    )


def slow_trip_share_by_hour(trips: DataFrame, slow_seconds_per_km: float = SLOW_SECONDS_PER_KM) -> DataFrame:
    """Per hour: moving trips, slow trips and the slow share."""
    t = with_distances(trips).where(F.col("pickup_datetime").isNotNull() & (F.col("haversine_distance") > 0))
    g = t.groupBy(pickup_hour().alias("pickup_hour")).agg(
        F.count("*").alias("moving_trips"),
        F.count_if(seconds_per_km() > F.lit(slow_seconds_per_km)).alias("slow_trips"),
    )
    return g.withColumn("slow_share", F.col("slow_trips") / F.col("moving_trips"))


def distance_distribution(trips: DataFrame, cap_km: int = 100) -> DataFrame:
    """Histogram of straight-line km in 1 km bins (>= cap in the cap bin), with shares."""
    t = with_distances(trips).where(F.col("haversine_distance").isNotNull())
    b = F.least(F.floor("haversine_distance"), F.lit(cap_km)).cast("int")
    g = t.groupBy(b.alias("bin_km")).agg(F.count("*").alias("trips"), _avg("trip_duration").alias("avg_duration_seconds"))
    total = F.sum("trips").over(Window.partitionBy(F.lit(1)))
    return g.withColumn("share", F.col("trips") / total)


def duration_distribution(trips: DataFrame, cap_minutes: int = 180) -> DataFrame:
    """Histogram of reported duration in 1-minute bins (>= cap in the cap bin)."""
    t = with_distances(trips).where(F.col("trip_duration") >= 0)
    b = F.least(F.floor(F.col("trip_duration") / 60), F.lit(cap_minutes)).cast("int")
    return t.groupBy(b.alias("bin_minute")).agg(
        F.count("*").alias("trips"), _avg("haversine_distance").alias("avg_distance_km")
    )


def late_arrival_report(trips: DataFrame, late_days: int = 2) -> DataFrame:
    """Per pickup date: trips, trips landing more than `late_days` later, max lag, uploads."""
    from tripyard.functions.time import utc_date

    t = trips.where(F.col("pickup_datetime").isNotNull()).select(
        pickup_date().alias("pickup_date"),
        F.datediff(utc_date("ingested_at"), pickup_date()).alias("lag_days"),
        "upload_id",
    )
    return t.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("lag_days") > late_days).alias("late_trips"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_distinct("upload_id").alias("uploads"),
    )
