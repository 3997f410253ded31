"""Report plans over the landed trip table of a data folder.

Each function takes (spark, data_dir), reads `taxi_trips.parquet` from that
folder and returns the lazy report DataFrame; nothing runs until the caller
acts on it.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.sql import register_functions
from tripyard.operators import enrich, locations, outliers, quality, reports, revisions, shared_rides, utilisation, versions
from tripyard.operators import unusual_hours as unusual
from tripyard.sources.tables import read_trips


def enrich_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_distances(read_trips(spark, data_dir))


def vendor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.for_vendor(read_trips(spark, data_dir), 1)


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stats(read_trips(spark, data_dir))


def current_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stats(versions.current_trips(read_trips(spark, data_dir)))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_stats(read_trips(spark, data_dir))


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_locations(read_trips(spark, data_dir), "pickup")


def top_dropoff_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_locations(read_trips(spark, data_dir), "dropoff")


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hours(read_trips(spark, data_dir))


def trip_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.trip_pace(read_trips(spark, data_dir))


def slow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.slow_trips(read_trips(spark, data_dir))


def route_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.route_ratio(read_trips(spark, data_dir))


def high_ratio_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.high_ratio_routes(read_trips(spark, data_dir))


def by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.by_passenger_count(read_trips(spark, data_dir))


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_performance(read_trips(spark, data_dir))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_counts(read_trips(spark, data_dir))


def slowest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.slowest_trips(read_trips(spark, data_dir))


def highest_ratio_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.highest_ratio_routes(read_trips(spark, data_dir))


def sql_distance_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances of every trip computed by the SQL functions, called from a SQL statement."""
    register_functions(spark)
    view = "trips_for_distance_functions"
    read_trips(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT trip_id, upload_id,
               haversine_distance_udf(pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude)
                 AS haversine_km,
               manhattan_distance_udf(pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude)
                 AS manhattan_km
        FROM {view}
        """
    )


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.current_trips(read_trips(spark, data_dir))


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.distinct_trips(read_trips(spark, data_dir))


def trip_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.trip_upsert_by_id(read_trips(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_delivery_report(read_trips(spark, data_dir))


def conflicting_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.conflicting_trip_versions(read_trips(spark, data_dir))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_quality_report(read_trips(spark, data_dir))


def duration_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.duration_consistency_check(read_trips(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(read_trips(spark, data_dir))


def daily_stats_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stats_by_vendor(read_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(read_trips(spark, data_dir))


def daily_trips_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_trips_moving_average(read_trips(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hour_per_day(read_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_routes(read_trips(spark, data_dir))


def top_pickup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.top_pickup_areas(read_trips(spark, data_dir))


def origin_destination_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.origin_destination_cells(read_trips(spark, data_dir))


def hotspots_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.hotspots_by_hour(read_trips(spark, data_dir))


def trip_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.trip_speed(read_trips(spark, data_dir))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_distribution(read_trips(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_distribution(read_trips(spark, data_dir))


def slow_trip_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slow_trip_share_by_hour(read_trips(spark, data_dir))


def vendor_daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_daily_speed(read_trips(spark, data_dir))


def vendor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_hourly_stats(read_trips(spark, data_dir))


def passenger_vendor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passenger_vendor_matrix(read_trips(spark, data_dir))


def vendor_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_daily_share(read_trips(spark, data_dir))


def trip_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trip_quality_by_file(read_trips(spark, data_dir))


def trips_under_way_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilisation.trips_under_way_by_hour(read_trips(spark, data_dir))


def slow_for_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilisation.slow_for_route(read_trips(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_rides.shared_ride_potential(read_trips(spark, data_dir))


def daily_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.daily_stats_revisions(read_trips(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual.unusual_hours(read_trips(spark, data_dir))
