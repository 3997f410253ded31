"""Data-quality checks over landed trips: counts per check and a quarantine split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.time import elapsed_seconds
from tripyard.operators.enrich import with_distances

# Checks reported by trip_quality_report, in report order.
QUALITY_CHECKS = [
    "missing_vendor",
    "missing_pickup_time",
    "missing_coordinate",
    "zero_distance",
    "missing_duration",
    "zero_duration",
    "negative_duration",
    "duration_mismatch",
    "repeated_row",
]


def _row_checks(tolerance_seconds: float = 1.0) -> dict:
    km = F.col("haversine_distance")
    dur = F.col("trip_duration")
    both_times = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull() & dur.isNotNull()
    return {
        "missing_vendor": F.col("vendor_id").isNull(),
        "missing_pickup_time": F.col("pickup_datetime").isNull(),
        "missing_coordinate": km.isNull(),
        "zero_distance": km == 0,
        "missing_duration": dur.isNull(),
        "zero_duration": dur == 0,
        "negative_duration": dur < 0,
        "duration_mismatch": both_times & (F.abs(elapsed_seconds() - dur) > F.lit(tolerance_seconds)),
    }


def trip_quality_report(trips: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Nine rows: failing rows per check and the total row count on each.

    Rows are first grouped on every column (copies combine map-side), then every
    check is summed over the groups weighted by copies, so exact repeats and the
    row checks come from one shuffle.
    """
    per_row = trips.groupBy(*trips.columns).agg(F.count("*").alias("_copies"))
    checks = _row_checks(tolerance_seconds)
    t = with_distances(per_row)
    copies = F.col("_copies")
    sums = t.agg(
        *[F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in checks.items()],
        F.sum(copies - 1).alias("repeated_row"),
        F.sum(copies).alias("total_rows"),
    )
    long = sums.unpivot("total_rows", QUALITY_CHECKS, "check", "failing_rows")
    return long.select(
        "check",
        F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
    )


def with_quarantine_reasons(trips: DataFrame) -> DataFrame:
    """Trips plus `reasons`: the failed validity checks, sorted ascending (empty when valid)."""
    t = with_distances(trips)
    dur = F.col("trip_duration")
    checks = {
        "bad_duration": dur.isNull() | (dur <= 0),
        "missing_coordinate": F.col("haversine_distance").isNull(),
        "missing_pickup_time": F.col("pickup_datetime").isNull(),
        "missing_vendor": F.col("vendor_id").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]), lambda x: x.isNotNull()
    )
    return t.select(*trips.columns, reasons.alias("reasons"))


def split_quarantine(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, invalid rows with their reasons)."""
    r = with_quarantine_reasons(trips)
    clean = r.where(F.size("reasons") == 0).drop("reasons")
    bad = r.where(F.size("reasons") > 0)
    return clean, bad


def quarantine_invalid_trips(trips: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to `clean_path` and invalid rows with reasons to `quarantine_path`.

    Returns the quarantine table as stored.
    """
    spark = trips.sparkSession
    clean, bad = split_quarantine(trips)
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def trip_quality_by_file(trips: DataFrame, tolerance_seconds: float = 1.0) -> DataFrame:
    """Per upload of each batch file: rows, failing rows per check, rows with any issue, and
    whether the upload is the file's current one.

    Lets a corrected re-upload be compared with the version it replaces. Of a row
    without other issues that repeats, all copies but one count as rows with an issue. Rows
    are grouped on every column first (copies combine map-side), then summed
    per upload, as in `trip_quality_report`.
    """
    from tripyard.operators.versions import current_upload_ids

    per_row = trips.groupBy(*trips.columns).agg(F.count("*").alias("_copies"))
    checks = _row_checks(tolerance_seconds)
    t = with_distances(per_row)
    copies = F.col("_copies")
    any_issue = None
    for cond in checks.values():
        c = F.coalesce(cond, F.lit(False))
        any_issue = c if any_issue is None else any_issue | c
    per_upload = t.groupBy("source_file", "upload_id").agg(
        F.max("ingested_at").alias("ingested_at"),
        F.sum(copies).alias("total_rows"),
        *[F.sum(F.when(cond, copies).otherwise(0)).alias(name) for name, cond in checks.items()],
        F.sum(copies - 1).alias("repeated_row"),
        F.sum(F.when(any_issue, copies).otherwise(copies - 1)).alias("rows_with_issue"),
    )
    current = current_upload_ids(trips).withColumn("is_current", F.lit(True))
    out = per_upload.join(current, ["source_file", "upload_id"], "left")
    counts = ["total_rows"] + QUALITY_CHECKS + ["rows_with_issue"]
    return out.select(
        "source_file",
        "upload_id",
        "ingested_at",
        F.coalesce("is_current", F.lit(False)).alias("is_current"),
        *[F.col(c).cast("bigint").alias(c) for c in counts],
    )
