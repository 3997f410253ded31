"""Hours with far more or far fewer pickups than usual for that hour of the week at that time of year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.time import wall_micros
from tripyard.operators.versions import distinct_trips

WEEK = 7 * 24
PERIOD = (date(2025, 1, 1), date(2025, 6, 30))


def unusual_hours(trips: DataFrame, period: tuple[date, date] = PERIOD, times: float = 5.0, weeks: int = 4) -> DataFrame:
    """Hours of the period (both dates included) whose pickups differ from usual by over `times` the spread.

    usual_pickups is the median of the same hour 1 to `weeks` weeks before and after, as far as these lie
    in the period; the spread is the median difference from usual of all hours at that time of day,
    at least 1. Hours without pickups count as 0. All counts are of distinct trips.
    """
    first, last = ((day - date(1970, 1, 1)).days * 24 for day in period)
    number = F.floor(wall_micros("pickup_datetime") / 3_600_000_000).cast("long")
    inside = F.to_date("pickup_datetime").between(F.lit(period[0]), F.lit(period[1]))
    counts = distinct_trips(trips.where(inside)).groupBy(number.alias("hour")).agg(F.count("*").alias("pickups"))
    hours = trips.sparkSession.range(first, last + 24).withColumnRenamed("id", "hour")
    hours = hours.join(counts, "hour", "left").select("hour", F.coalesce("pickups", F.lit(0)).alias("pickups"))

    compared = F.array(*[F.col("hour") + k * WEEK for k in range(-weeks, weeks + 1) if k])
    others = hours.select(F.explode(compared).alias("hour"), F.col("pickups").alias("other"))
    usual = others.groupBy("hour").agg(F.median("other").alias("usual_pickups"))
    judged = hours.join(usual, "hour").withColumn("off", F.abs(F.col("pickups") - F.col("usual_pickups"))).withColumn("time", F.col("hour") % 24)
    spread = judged.groupBy("time").agg(F.greatest(F.median("off"), F.lit(1.0)).alias("spread"))
    start = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("time").cast("int"))
    odd = judged.join(spread, "time").where(F.col("off") > times * F.col("spread"))
    return odd.select(start.alias("hour_start"), "pickups", "usual_pickups", "spread")
