"""The four vendor tables kept current over a stream of trip uploads, taking replaced trips back.

A batch only counts its own trips. What they add to each table is kept per source file, so that when a
newer upload replaces a file, the old one's share is subtracted without reading its trips again.

    manifest/                     the current upload of each file
    shares/files=<b>/batch=<n>    per file and upload, what its trips add to each key of each table
    changes/keys=<b>/batch=<n>    what each batch changed, by key
    best/                         per bucket of keys: all days and hours, and its top points

Changed buckets of keys are summed again and leave their best rows; the tables come from these.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.time import pickup_date, pickup_hour
from tripyard.operators.enrich import enrich_distances, for_vendor
from tripyard.sources.sinks import write_results
from tripyard.streaming.publish import read_before, read_latest, version_path, write_version
from tripyard.streaming.uploads import merge_manifest

TOP_POINTS = 100
KEYS = {"table_name": "string", "pickup_date": "date", "pickup_hour": "int", "longitude": "double", "latitude": "double"}
EXACT = "decimal(38,9)"
SUMS = ["trips", "durations", "seconds", "distances", "km", "grid_km"]
ENDS = {"top_pickup_locations": "pickup", "top_dropoff_locations": "dropoff"}
RESULT = (
    "table_name string, pickup_date date, pickup_hour int, longitude double, latitude double, trips long, "
    "avg_duration_seconds double, total_distance_km double, avg_distance_km double, avg_manhattan_distance_km double"
)


def _by_count() -> list[Column]:
    return [F.desc("trips"), F.asc_nulls_last("longitude"), F.asc_nulls_last("latitude")]


def _key(table: str, **values: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), *[values.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in list(KEYS.items())[1:]])


def table_shares(trips: DataFrame, vendor_id: int | None = 1) -> DataFrame:
    """What the trips of each upload add to each key of the four tables. Decimals, so that taking back leaves nothing."""
    keys = F.array(
        _key("daily_stats", pickup_date=pickup_date()),
        _key("hourly_stats", pickup_hour=pickup_hour()),
        *[_key(table, longitude=F.col(f"{end}_longitude"), latitude=F.col(f"{end}_latitude")) for table, end in ENDS.items()],
    )
    chosen = enrich_distances(for_vendor(trips, vendor_id))
    rows = chosen.select("source_file", "upload_id", "trip_duration", "haversine_distance", "manhattan_distance", F.inline(keys))
    return rows.groupBy("source_file", "upload_id", *KEYS).agg(
        F.count("*").cast(EXACT).alias("trips"),
        F.count("trip_duration").cast(EXACT).alias("durations"),
        F.coalesce(F.sum("trip_duration"), F.lit(0)).cast(EXACT).alias("seconds"),
        F.count("haversine_distance").cast(EXACT).alias("distances"),
        F.coalesce(F.sum("haversine_distance"), F.lit(0)).cast(EXACT).alias("km"),
        F.coalesce(F.sum("manhattan_distance"), F.lit(0)).cast(EXACT).alias("grid_km"),
    )


def _append(rows: DataFrame, path: str, bucket: str, batch_id: int) -> DataFrame:
    """Store a batch's rows by bucket, replacing those of an earlier try, and return the log up to this batch."""
    rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    # Few files: small buckets share a task, and a large one is split.
    rows.hint("rebalance", bucket).write.partitionBy(bucket, "batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("batch") <= batch_id)


def _best(totals: DataFrame) -> DataFrame:
    """Of each bucket, all days and hours and its top points of either end."""
    is_point = F.col("table_name").isin(*ENDS)
    # A limit on the row number keeps only that many rows of each bucket while it is sorted.
    bucket = Window.partitionBy("keys", "table_name").orderBy(*_by_count())
    points = totals.where(is_point).withColumn("place", F.row_number().over(bucket)).where(F.col("place") <= TOP_POINTS)
    return totals.where(~is_point).unionByName(points.drop("place"))


def result_tables(best: DataFrame) -> dict[str, DataFrame]:
    """The four tables from the best rows of all buckets, under the column names of the batch job."""

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n).cast("double"))

    n, seconds = F.col("trips").cast("long"), mean("seconds", "durations")
    daily, hourly = (best.where(F.col("table_name") == name) for name in ("daily_stats", "hourly_stats"))
    tables = {
        "daily_stats": daily.select(
            "pickup_date", n.alias("total_trips"), seconds.alias("average_trip_duration_seconds"),
            F.when(F.col("distances") > 0, F.col("km").cast("double")).alias("total_distance_km"),
        ),
        "hourly_stats": hourly.select(
            "pickup_hour", n.alias("trip_count"), seconds.alias("avg_duration_seconds"),
            mean("km", "distances").alias("avg_distance_km"), mean("grid_km", "distances").alias("avg_manhattan_distance_km"),
        ),
    }
    for name, end in ENDS.items():
        points = best.where(F.col("table_name") == name).orderBy(*_by_count()).limit(TOP_POINTS)
        tables[name] = points.select(F.col("longitude").alias(f"{end}_longitude"), F.col("latitude").alias(f"{end}_latitude"), n.alias(f"{end}_count"))
    return tables


def stream_result_tables(
    trips: DataFrame, root: str, checkpoint: str, vendor_id: int | None = 1, buckets: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Keep the four tables under `root`/aggregations equal to a batch run over the current trips seen so far.

    Uploads may arrive in any order and over several batches. A batch reads the buckets of files and of
    keys that it changes, so choose `buckets` to grow with the history.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        old = read_before(spark, f"{root}/manifest", batch_id)
        uploads = batch.groupBy("source_file", "upload_id").agg(F.max("ingested_at").alias("ingested_at"))
        manifest = merge_manifest(spark, uploads, f"{root}/manifest", batch_id, "source_file", "ingested_at")
        current = batch.join(manifest.select("source_file", "upload_id"), ["source_file", "upload_id"], "left_semi")
        of_file = F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")
        shares = _append(table_shares(current, vendor_id).withColumn("files", of_file), f"{root}/shares", "files", batch_id)
        changes = shares.where(F.col("batch") == batch_id).select(*KEYS, *SUMS)
        if old is not None:
            now = manifest.select("source_file", F.col("upload_id").alias("now"))
            replaced = old.join(now, "source_file").where("upload_id != now").select("source_file", "upload_id", of_file.alias("files"))
            touched = [bucket for (bucket,) in replaced.select("files").distinct().collect()]
            back = shares.where(F.col("files").isin(touched) & (F.col("batch") < batch_id))
            back = back.join(replaced, ["files", "source_file", "upload_id"], "left_semi")
            changes = changes.unionByName(back.select(*KEYS, *[(-F.col(c)).cast(EXACT).alias(c) for c in SUMS]))
        sums = [F.sum(c).cast(EXACT).alias(c) for c in SUMS]
        of_key = F.pmod(F.xxhash64(*KEYS), F.lit(buckets)).cast("int")
        log = _append(changes.groupBy(*KEYS).agg(*sums).withColumn("keys", of_key), f"{root}/changes", "keys", batch_id)
        hit = [bucket for (bucket,) in log.where(F.col("batch") == batch_id).select("keys").distinct().collect()]
        fresh = _best(log.where(F.col("keys").isin(hit)).groupBy("keys", *KEYS).agg(*sums).where("trips > 0"))
        kept = read_before(spark, f"{root}/best", batch_id, T.StructType(fresh.schema.fields))
        best = fresh if kept is None else kept.where(~F.col("keys").isin(hit)).unionByName(fresh)
        write_version(best, f"{root}/best", batch_id)
        write_results(result_tables(spark.read.schema(best.schema).parquet(version_path(f"{root}/best", batch_id))), f"{root}/aggregations")
        batch.unpersist()

    writer = trips.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_result_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four tables stacked into one, with null for columns that a table lacks."""
    if read_latest(spark, f"{root}/best") is None:
        return spark.createDataFrame([], RESULT)
    renamed = {
        "total_trips": "trips", "trip_count": "trips", "average_trip_duration_seconds": "avg_duration_seconds",
        **{f"{end}_{c}": new for end in ENDS.values() for c, new in (("count", "trips"), ("longitude", "longitude"), ("latitude", "latitude"))},
    }
    out = spark.createDataFrame([], RESULT)
    for name in ("daily_stats", "hourly_stats", *ENDS):
        table = spark.read.parquet(f"{root}/aggregations/{name}").withColumnsRenamed(renamed)
        out = out.unionByName(table.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
    return out
