"""Streaming reports over trip rows as they land.

Each function takes a streaming DataFrame of taxi_trips rows and an output and
checkpoint folder, starts a Structured Streaming query and returns it. The
checkpoint records which input files each micro-batch consumed and the state
of running aggregates, so a restart continues where the last committed batch
ended, neither repeating nor skipping rows. No watermark is set: late files
must still update old days, so aggregate state is kept per key (dates, hours,
vendors, exact points), which is what the reports publish anyway.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.time import pickup_date
from tripyard.operators.enrich import enrich_distances
from tripyard.functions.speed import seconds_per_km
from tripyard.streaming.publish import (
    read_before,
    upsert_snapshot,
    write_version,
)


def _start(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _upsert_query(agg: DataFrame, out: str, checkpoint: str, keys: list[str], available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: upsert_snapshot(df, bid, out, keys))
    return _start(writer, checkpoint, available_now)


def stream_daily_stats(
    trips: DataFrame, out: str, checkpoint: str, vendor_id: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Vendor daily stats kept current; each batch republishes the days it touched."""
    t = enrich_distances(trips.where(F.col("vendor_id") == vendor_id))
    agg = t.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count("*").alias("total_trips"),
        F.avg("trip_duration").alias("average_trip_duration_seconds"),
        F.sum("haversine_distance").alias("total_distance_km"),
    )
    return _upsert_query(agg, out, checkpoint, ["pickup_date"], available_now)


def stream_hourly_windows(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Trips per tumbling one-hour pickup window, late rows still counted."""
    t = trips.where(F.col("pickup_datetime").isNotNull())
    agg = t.groupBy(F.window("pickup_datetime", "1 hour").alias("w")).agg(
        F.count("*").alias("trips"),
        F.avg("trip_duration").alias("avg_duration_seconds"),
        F.count_if(F.col("vendor_id") == 1).alias("vendor1_trips"),
    )
    agg = agg.select(F.col("w.start").alias("window_start"), "trips", "avg_duration_seconds", "vendor1_trips")
    return _upsert_query(agg, out, checkpoint, ["window_start"], available_now)


def stream_vendor_performance(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-vendor trip count, mean duration, mean km and mean per-trip speed."""
    from tripyard.operators.reports import vendor_performance

    return _upsert_query(vendor_performance(trips), out, checkpoint, ["vendor_id"], available_now)


def stream_slow_trips(
    trips: DataFrame, out: str, checkpoint: str, min_seconds_per_km: float = 300.0, available_now: bool = True
) -> StreamingQuery:
    """Append every slow trip once, with its trip id and upload."""
    t = enrich_distances(trips).where(F.col("haversine_distance") > 0)
    rows = t.select(
        "trip_id",
        "upload_id",
        "trip_duration",
        "haversine_distance",
        "manhattan_distance",
        seconds_per_km().alias("seconds_per_km"),
    ).where(F.col("seconds_per_km") > F.lit(min_seconds_per_km))
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, available_now)


def _dedup_key(df: DataFrame) -> list:
    """Key columns for exact-row equality: NaN equals NaN and -0.0 equals 0.0."""
    keys = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        keys.append(c.alias(f"_k_{name}"))
    return keys


def stream_trip_dedup(trips: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each distinct row the first time it appears, however late a repeat comes.

    The streaming deduplication keeps one state entry per distinct row in the
    checkpoint's state store, which survives restarts.
    """
    keyed = trips.select("*", *_dedup_key(trips))
    key_cols = [c for c in keyed.columns if c.startswith("_k_")]
    rows = keyed.dropDuplicates(key_cols).drop(*key_cols)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, available_now)


def stream_top_pickup_locations(
    trips: DataFrame, out: str, checkpoint: str, k: int = 100, vendor_id: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Top-k exact pickup points over all rows so far, republished after each batch.

    Counts per point live in the aggregation state; each batch receives only the
    points whose counts changed. Counts never fall, so the new top-k lies within
    the previous top-k plus the changed points, and the merge touches at most
    k + changed rows.
    """
    counts = (
        trips.where(F.col("vendor_id") == vendor_id)
        .groupBy("pickup_longitude", "pickup_latitude")
        .agg(F.count("*").alias("pickup_count"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev = read_before(batch.sparkSession, out, batch_id, batch.schema)
        cand = batch if prev is None else prev.unionByName(batch)
        best = cand.groupBy("pickup_longitude", "pickup_latitude").agg(F.max("pickup_count").alias("pickup_count"))
        top = best.orderBy(
            F.col("pickup_count").desc(),
            F.col("pickup_longitude").asc_nulls_last(),
            F.col("pickup_latitude").asc_nulls_last(),
        ).limit(k)
        write_version(top, out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, available_now)
