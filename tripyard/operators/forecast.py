"""Hourly demand forecast from past pickup volumes.

Forecast for an hour of a coming day = mean daily pickups over the last
`weeks` weeks × the share of pickups that fall in that hour of day over the
same weeks. Daily volume in landed data is bursty (whole batch files arrive
or not), so the level is averaged over every day of the window that the history
covers, while the hour-of-day profile, which is stable, shapes it. Days that
stand more than a week behind all earlier pickups are taken for typing errors
and left out. The history is first
aggregated to one row per hour, so all later work is tiny.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.time import day_of_week, hour_start, pickup_hour


def hourly_demand_forecast(trips: DataFrame, horizon_days: int = 7, weeks: int = 8) -> DataFrame:
    """Predicted pickups for each hour of the `horizon_days` days after the last pickup day."""
    spark = trips.sparkSession
    hourly = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .groupBy(hour_start().alias("hour"))
        .agg(F.count("*").alias("trips"))
    )
    daily = hourly.groupBy(F.to_date("hour").alias("day")).agg(F.sum("trips").alias("trips"))
    in_order = Window.orderBy("day")
    daily = daily.withColumns({
        "gap": F.datediff("day", F.lag("day").over(in_order)),
        "left": F.sum("trips").over(in_order.rowsBetween(0, Window.unboundedFollowing)),
        "all": F.sum("trips").over(Window.partitionBy()),
    })
    # One row per day. A day behind a gap of over a week ends the history if under 1 % of the pickups are left.
    strays = F.min(F.when((F.col("gap") > 7) & (100 * F.col("left") < F.col("all")), F.col("day")))
    stray = daily.agg(strays).first()[0]
    first, last = daily.where(F.lit(stray is None) | (F.col("day") < F.lit(stray))).agg(F.min("day"), F.max("day")).first()
    if last is None:
        return spark.createDataFrame(
            [], "forecast_hour timestamp_ntz, day_of_week int, pickup_hour int, predicted_trips double, history_weeks int"
        )
    end = last + dt.timedelta(days=1)
    start = max(first, end - dt.timedelta(weeks=weeks))
    lo, hi = F.lit(str(start)).cast("timestamp_ntz"), F.lit(str(end)).cast("timestamp_ntz")
    covered = float((end - start).days)
    window = hourly.where((F.col("hour") >= lo) & (F.col("hour") < hi))
    # Mean pickups per day in each hour of day = daily level x that hour's share.
    profile = window.groupBy(pickup_hour("hour").alias("pickup_hour")).agg(
        (F.sum("trips") / F.lit(covered)).alias("predicted_trips")
    )
    future = spark.range(horizon_days * 24).select(
        (hi + F.make_dt_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("forecast_hour")
    )
    future = future.withColumns(
        {"day_of_week": day_of_week("forecast_hour"), "pickup_hour": pickup_hour("forecast_hour")}
    )
    return future.join(profile, ["pickup_hour"], "left").select(
        "forecast_hour",
        "day_of_week",
        "pickup_hour",
        F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips"),
        F.lit(weeks).alias("history_weeks"),
    )
