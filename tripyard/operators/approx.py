"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and theta sketches, quantiles a Greenwald-Khanna
sketch and heavy hitters a frequent-items sketch. All are mergeable aggregation
buffers of bounded size, so they run as partial aggregates per task and a small final merge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.distance import all_finite
from tripyard.functions.speed import speed_kmh
from tripyard.functions.time import pickup_date, pickup_hour
from tripyard.operators.enrich import with_distances


def _zero_normalized(c: str):
    """-0.0 and 0.0 are one coordinate value."""
    col = F.col(c)
    return F.when(col == 0, F.lit(0.0)).otherwise(col)


def approx_distinct_pickup_points_daily(trips: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Per pickup date: exact trips and a theta-sketch estimate of distinct exact pickup points.

    A sketch keeps up to 2**log2_entries hashes, so days with fewer points are exact.
    """
    t = trips.where(F.col("pickup_datetime").isNotNull() & all_finite("pickup_longitude", "pickup_latitude"))
    point = F.xxhash64(_zero_normalized("pickup_longitude"), _zero_normalized("pickup_latitude"))
    return t.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("trips"), F.theta_sketch_estimate(F.theta_sketch_agg(point, log2_entries)).alias("distinct_points")
    )


def approx_distinct_trips(trips: DataFrame, rsd: float = 0.007) -> DataFrame:
    """One row: exact row count and an HLL estimate of distinct trip ids."""
    return trips.agg(
        F.count("*").alias("total_rows"), F.approx_count_distinct("trip_id", rsd).alias("distinct_trip_ids")
    )


def approx_duration_quantiles_by_hour(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour: exact trips and approximate p50, p90 and p99 of reported duration."""
    t = trips.where(F.col("pickup_datetime").isNotNull() & F.col("trip_duration").isNotNull())
    q = F.percentile_approx("trip_duration", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy(pickup_hour().alias("pickup_hour")).agg(F.count("*").alias("trips"), q.alias("q"))
    return g.select(
        "pickup_hour",
        "trips",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_speed_percentiles_by_vendor(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per vendor: trips with a speed and approximate median and 90th percentile speed."""
    t = with_distances(trips).select("vendor_id", speed_kmh().alias("speed"))
    t = t.where(F.col("speed").isNotNull())
    g = t.groupBy("vendor_id").agg(
        F.count("*").alias("trips"), F.percentile_approx("speed", [0.5, 0.9], accuracy).alias("q")
    )
    return g.select("vendor_id", "trips", F.col("q")[0].alias("p50_kmh"), F.col("q")[1].alias("p90_kmh"))


def approx_top_pickup_locations(
    trips: DataFrame, report_share: float = 0.002, error_share: float = 0.0005, tracked: int = 20000
) -> DataFrame:
    """Pickup points holding at least `report_share` of rows, counted in bounded memory.

    One aggregate gives the number of rows and a frequent-items sketch of `tracked` points,
    whose counts err by far less than `error_share` of the rows. Points estimated at
    (report_share - error_share) of the rows or more are returned: all true heavy hitters
    pass, and nothing under error_share can.
    """
    points = trips.where(all_finite("pickup_longitude", "pickup_latitude"))
    text = F.concat_ws(" ", *[_zero_normalized(c).cast("string") for c in ("pickup_longitude", "pickup_latitude")])
    most = int(1 / (report_share - error_share)) + 1
    summary = points.select(text.alias("point")).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k(point, {most}, {tracked})").alias("top")
    )
    found = summary.select("rows", F.explode("top").alias("top")).where(F.col("top.count") >= (report_share - error_share) * F.col("rows"))
    pair = F.split("top.item", " ")
    return found.select(
        pair[0].cast("double").alias("pickup_longitude"), pair[1].cast("double").alias("pickup_latitude"), F.col("top.count").alias("trips")
    )
