"""Upload versions: current uploads, exact repeats, per-trip upserts and conflicts.

A batch file (source_file) may be uploaded several times; the current upload
is the one with the greatest ingested_at, then the greatest upload_id. All
selections here first reduce the trips to one small row per upload or per
distinct row with partial (map-side) aggregation, then semi-join back, so no
operator gathers a whole file or a whole trip id into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schema import TRIP_VALUE_COLUMNS
from tripyard.workspace import new_work_dir


def current_upload_ids(trips: DataFrame, key: str = "source_file", stamp: str = "ingested_at") -> DataFrame:
    """One row per `key`: its current upload_id (greatest `stamp`, then upload_id)."""
    uploads = trips.groupBy(key, "upload_id").agg(F.max(stamp).alias(stamp))
    return uploads.groupBy(key).agg(F.max(F.struct(stamp, "upload_id")).getField("upload_id").alias("upload_id"))


def superseded_uploads(trips: DataFrame, key: str = "source_file", stamp: str = "ingested_at") -> DataFrame:
    """(key, upload_id) of every upload that a later upload of the same key replaced."""
    uploads = trips.groupBy(key, "upload_id").agg(F.max(stamp).alias(stamp))
    current = uploads.groupBy(key).agg(
        F.max(F.struct(stamp, "upload_id")).getField("upload_id").alias("upload_id")
    )
    return uploads.join(current, [key, "upload_id"], "left_anti").select(key, "upload_id")


def current_trips(trips: DataFrame) -> DataFrame:
    """Rows of each source file's current upload; repeats inside it are kept.

    Rows are kept by excluding superseded uploads rather than by matching
    current ones. Re-uploads are few; their list is stored when this is called, so
    that the planner knows its size and broadcasts it if it is small. The trips
    are then filtered where they are read, however often the result is used.
    """
    spark = trips.sparkSession
    path = new_work_dir(spark, "superseded")
    superseded_uploads(trips).write.parquet(path)
    return trips.join(spark.read.parquet(path), ["source_file", "upload_id"], "left_anti").select(*trips.columns)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Current trips with exact repeats removed (NULL equals NULL, NaN equals NaN)."""
    return current_trips(trips).distinct()


def trip_upsert_by_id(trips: DataFrame) -> DataFrame:
    """Per trip_id, the distinct rows of the newest upload that contains it.

    The (trip_id, upload_id) pairs are a narrow table with a few rows per trip
    id, so ranking them per trip id is cheap and skew-free. Only pairs that a
    newer upload superseded are then excluded from the distinct rows; they are
    few, so the exclusion is normally a broadcast anti-join and the full rows
    are shuffled once, for the distinct.
    """
    pairs = trips.groupBy("trip_id", "upload_id").agg(F.max("ingested_at").alias("ingested_at"))
    newest = pairs.groupBy("trip_id").agg(F.max(F.struct("ingested_at", "upload_id")).getField("upload_id").alias("newest"))
    old = pairs.join(newest, "trip_id").where(F.col("upload_id") != F.col("newest"))
    return trips.distinct().join(old.select("trip_id", "upload_id"), ["trip_id", "upload_id"], "left_anti").select(
        *trips.columns
    )


def duplicate_delivery_report(trips: DataFrame) -> DataFrame:
    """Per source file: uploads, rows, distinct rows, repeats and the current upload.

    Distinct rows are found by grouping on every column; the copies of one row
    are pre-aggregated per task before the shuffle, so a row repeated a billion
    times still costs one row per task.
    """
    per_row = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    per_upload = per_row.groupBy("source_file", "upload_id").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
    )
    per_file = per_upload.groupBy("source_file").agg(
        F.count("*").alias("uploads"),
        F.sum("rows").alias("total_rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.max(F.struct("ingested_at", "upload_id", "rows")).alias("current"),
    )
    return per_file.select(
        "source_file",
        F.col("uploads").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("current.upload_id").alias("current_upload_id"),
        F.col("current.rows").cast("bigint").alias("current_rows"),
    )


def _varies(c: str):
    """More than one distinct value in the group, NULL counting as a value."""
    col = F.col(c)
    distinct_values = ~F.min(col).eqNullSafe(F.max(col))
    mixed_null = (F.count(col) > 0) & (F.count(col) < F.count("*"))
    return distinct_values | mixed_null


def conflicting_trip_versions(trips: DataFrame) -> DataFrame:
    """Trip ids whose rows disagree across uploads, with the columns that changed.

    versions counts distinct rows once source_file, upload_id and ingested_at are
    ignored. A column changed when min and max differ or NULL mixes with values,
    which needs no per-group collection of values.
    """
    versions = trips.select("trip_id", *TRIP_VALUE_COLUMNS).distinct()
    per_trip = versions.groupBy("trip_id").agg(
        F.count("*").alias("versions"), *[_varies(c).alias(f"chg_{c}") for c in TRIP_VALUE_COLUMNS]
    )
    changed = F.filter(
        F.array(*[F.when(F.col(f"chg_{c}"), F.lit(c)) for c in TRIP_VALUE_COLUMNS]), lambda x: x.isNotNull()
    )
    conflicts = per_trip.where(F.col("versions") >= 2).select(
        "trip_id", F.col("versions").cast("bigint"), changed.alias("changed_columns")
    )
    uploads = (
        trips.select("trip_id", "upload_id")
        .distinct()
        .groupBy("trip_id")
        .agg(F.count("*").cast("bigint").alias("uploads"))
    )
    return conflicts.join(uploads, "trip_id").select("trip_id", "versions", "uploads", "changed_columns")


__all__ = [
    "superseded_uploads",
    "conflicting_trip_versions",
    "current_trips",
    "current_upload_ids",
    "distinct_trips",
    "duplicate_delivery_report",
    "trip_upsert_by_id",
]
