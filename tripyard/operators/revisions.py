"""How published daily figures changed as late files and corrected uploads landed.

Each upload counts for an interval of publishing days: from the day it is its file's newest until
another takes over. Its trips are summed once per pickup date, added on the first day of the interval
and taken back on the last, so the whole history comes from one pass over the trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.time import pickup_date, utc_date
from tripyard.operators.enrich import for_vendor, with_distances

SUMS = ["n", "durations", "seconds", "distances", "km"]
EXACT = "decimal(38,9)"


def current_intervals(trips: DataFrame) -> DataFrame:
    """Per source file, which upload is current from which publishing day until before which (null: still).

    On a day, the current upload is that of the greatest (ingested_at, upload_id) landed so far.
    """
    landed = trips.groupBy("source_file", utc_date("ingested_at").alias("day")).agg(F.max(F.struct("ingested_at", "upload_id")).alias("newest"))
    file = Window.partitionBy("source_file").orderBy("day")
    changes = landed.withColumn("before", F.lag("newest.upload_id").over(file)).where("before is null or before != newest.upload_id")
    return changes.select("source_file", F.col("newest.upload_id").alias("upload_id"), F.col("day").alias("since"), F.lead("day").over(file).alias("until"))


def daily_stats_revisions(trips: DataFrame, vendor_id: int | None = 1) -> DataFrame:
    """Per publishing day and pickup date whose current trips changed that day: the new daily figures.

    A publishing day is the UTC date of ingested_at. previous_trips is the count of the day before.
    A pickup date left without trips shows 0 and nulls; trips without a pickup time have a null date.
    """
    chosen = with_distances(for_vendor(trips, vendor_id))
    sums = chosen.groupBy("source_file", "upload_id", utc_date("ingested_at").alias("landed"), pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("n"),
        F.count("trip_duration").alias("durations"),
        F.sum("trip_duration").alias("seconds"),
        F.count("haversine_distance").alias("distances"),
        F.sum("haversine_distance").cast(EXACT).alias("km"),
    )
    # Decimals, so that what is taken back leaves nothing behind.
    sums = sums.select("source_file", "upload_id", "landed", "pickup_date", *[F.coalesce(c, F.lit(0)).cast(EXACT).alias(c) for c in SUMS])
    valid = sums.join(current_intervals(trips), ["source_file", "upload_id"]).withColumn("since", F.greatest("since", "landed"))
    valid = valid.where("until is null or since < until")
    added = valid.select(F.col("since").alias("published_date"), "pickup_date", *SUMS)
    taken = valid.where("until is not null").select(F.col("until").alias("published_date"), "pickup_date", *[(-F.col(c)).cast(EXACT).alias(c) for c in SUMS])
    changes = added.unionByName(taken).groupBy("published_date", "pickup_date").agg(*[F.sum(c).cast(EXACT).alias(c) for c in SUMS])
    so_far = Window.partitionBy("pickup_date").orderBy("published_date").rowsBetween(Window.unboundedPreceding, 0)
    state = changes.select("published_date", "pickup_date", F.col("n").alias("change"), *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    return state.select(
        "published_date",
        "pickup_date",
        F.col("n").cast("long").alias("total_trips"),
        F.when(F.col("durations") > 0, F.col("seconds").cast("double") / F.col("durations").cast("double")).alias("average_trip_duration_seconds"),
        F.when(F.col("distances") > 0, F.col("km").cast("double")).alias("total_distance_km"),
        (F.col("n") - F.col("change")).cast("long").alias("previous_trips"),
    )
