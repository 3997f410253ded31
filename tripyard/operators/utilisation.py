"""How busy the fleet was, and which trips took unusually long for their route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.distance import all_finite, grid_cell
from tripyard.functions.time import wall_micros
from tripyard.functions.distance import grid_cell
from tripyard.operators.versions import distinct_trips

HOUR = 3_600_000_000


def trips_under_way_by_hour(trips: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Per clock hour: the most trips under way at one instant, and the mean number over the hour.

    A trip is under way from pickup to just before dropoff. It adds one where it starts in
    an hour, or at the hour's start, and takes one away where it ends; changes at the same
    instant are summed before the running total is taken.
    """
    spans = distinct_trips(trips).select(wall_micros("pickup_datetime").alias("begin"), wall_micros("dropoff_datetime").alias("end"))
    spans = spans.where((F.col("end") > F.col("begin")) & (F.col("end") - F.col("begin") <= longest_hours * HOUR))
    first, last = F.floor(F.col("begin") / HOUR), F.floor((F.col("end") - 1) / HOUR)
    parts = spans.select("begin", "end", F.explode(F.sequence(first, last)).alias("hour"))
    start, stop = F.greatest("begin", F.col("hour") * HOUR), F.least("end", (F.col("hour") + 1) * HOUR)
    changes = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), (stop - start).alias("length")),
        F.struct(stop.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")),
    )
    moments = parts.select("hour", F.inline(changes)).groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("length").alias("length"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = moments.withColumn("under_way", running).groupBy("hour").agg(F.max("under_way").alias("peak_trips"), F.sum("length").alias("length"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return hours.select(
        (epoch + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"), "peak_trips", (F.col("length") / HOUR).alias("mean_trips")
    )


def slow_for_route(trips: DataFrame, times: float = 2.0, least_trips: int = 10) -> DataFrame:
    """Trips that took more than `times` the median duration between the same two grid cells.

    Only routes with at least `least_trips` trips count; direction matters.
    """
    ends = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    route = [f"{c}_cell" for c in ends]
    placed = distinct_trips(trips).where((F.col("trip_duration") > 0) & all_finite(*ends)).withColumns({r: grid_cell(c, 100) for r, c in zip(route, ends, strict=True)})
    typical = placed.groupBy(*route).agg(F.count("*").alias("route_trips"), F.percentile("trip_duration", F.lit(0.5)).alias("typical_seconds"))
    slow = placed.join(typical.where(F.col("route_trips") >= least_trips), route).where(F.col("trip_duration") > times * F.col("typical_seconds"))
    return slow.select(
        "trip_id", "source_file", "upload_id", "pickup_datetime", "trip_duration", "route_trips", "typical_seconds",
        (F.col("trip_duration") / F.col("typical_seconds")).alias("times_typical"),
    )
