"""Batch jobs: enrichment of raw files, aggregation, analysis and the full refresh.

Jobs take explicit storage paths. A storage root holds the zones
`processed/`, `aggregations/`, `analysis/`, `status/` and `catalog/`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators import locations, outliers, reports
from tripyard.operators.enrich import enrich_distances, for_vendor
from tripyard.schema import COORDINATE_COLUMNS, require_columns
from tripyard.sources import raw_csv
from tripyard.sources.csv_files import read_trip_records
from tripyard.sources.sinks import (
    PROCESSED_TRIP_COLUMNS,
    processed_rows,
    read_processed,
    register_results,
    stored_row_counts,
    write_processed,
    write_results,
    write_tables,
)

# Result tables of the aggregation job (vendor 1 only) and of the analysis job (all vendors).
AGGREGATION_TABLES = ["daily_stats", "hourly_stats", "top_pickup_locations", "top_dropoff_locations"]
ANALYSIS_TABLES = ["busiest_hours", "slow_trips", "high_ratio_routes", "by_passenger_count", "vendor_performance"]

JOB_REQUIRED_COLUMNS = ["vendor_id", "pickup_datetime", "passenger_count", "trip_duration"] + COORDINATE_COLUMNS


def aggregation_tables(trips: DataFrame, vendor_id: int | None = 1) -> dict[str, DataFrame]:
    """The four vendor-filtered tables over enriched trips."""
    require_columns(trips, JOB_REQUIRED_COLUMNS, "trips")
    t = enrich_distances(for_vendor(trips, vendor_id))
    return {
        "daily_stats": reports.daily_stats(t, None),
        "hourly_stats": reports.hourly_stats(t, None),
        "top_pickup_locations": locations.top_locations(t, "pickup", 100, None),
        "top_dropoff_locations": locations.top_locations(t, "dropoff", 100, None),
    }


def analysis_tables(trips: DataFrame) -> dict[str, DataFrame]:
    """The five all-vendor tables over enriched trips."""
    require_columns(trips, JOB_REQUIRED_COLUMNS, "trips")
    t = enrich_distances(trips)
    return {
        "busiest_hours": reports.busiest_hours(t),
        "slow_trips": outliers.slow_trips(t),
        "high_ratio_routes": outliers.high_ratio_routes(t),
        "by_passenger_count": reports.by_passenger_count(t),
        "vendor_performance": reports.vendor_performance(t),
    }


def run_aggregations(trips: DataFrame, root: str, vendor_id: int | None = 1) -> dict[str, str]:
    """Replace the four aggregation tables under `root`/aggregations; returns their paths."""
    return write_results(aggregation_tables(trips, vendor_id), f"{root}/aggregations")


def run_analysis(trips: DataFrame, root: str) -> dict[str, str]:
    """Replace the five analysis tables under `root`/analysis; returns their paths."""
    return write_results(analysis_tables(trips), f"{root}/analysis")


def run_all_results(trips: DataFrame, root: str, vendor_id: int | None = 1) -> dict[str, str]:
    """Replace all nine result tables (aggregations/ and analysis/) in one concurrent batch of jobs."""
    tables = {name: (df, f"{root}/aggregations/{name}") for name, df in aggregation_tables(trips, vendor_id).items()}
    tables.update({name: (df, f"{root}/analysis/{name}") for name, df in analysis_tables(trips).items()})
    return write_tables(tables)


def enriched_lines(lines: DataFrame) -> DataFrame:
    """Parsed and enriched rows of every upload present in `lines`."""
    parsed = raw_csv.parse_trip_lines(lines, keep_extra=True)
    return enrich_distances(parsed).withColumnRenamed("object_key", "source_file")


def enriched_uploads(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Parsed and enriched rows of the listed uploads (object_key, upload_id)."""
    return enriched_lines(lines.join(uploads.select("upload_id"), "upload_id", "left_semi"))


def process_uploads(
    lines: DataFrame, uploads: DataFrame, processed_path: str, fmt: str = "parquet", chosen_lines: DataFrame | None = None
) -> None:
    """Parse, enrich and store the listed uploads, replacing each file's earlier output.

    A listed upload that yields no rows (only a header, or a required column
    missing) replaces its file's output with nothing. `chosen_lines`, when
    given, are already exactly the listed uploads' lines.
    """
    rows = enriched_lines(chosen_lines) if chosen_lines is not None else enriched_uploads(lines, uploads)
    files = uploads.select(F.col("object_key").alias("source_file"), "upload_id")
    write_processed(processed_rows(rows, files), processed_path, fmt)


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each raw key's current upload, found by excluding the (few) superseded uploads."""
    return lines.join(raw_csv.superseded_raw_uploads(lines), "upload_id", "left_anti")


def run_enrichment(lines: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Process the current upload of every raw CSV key and record per-upload status.

    The processed zone is Parquet by default, so later jobs get column pruning
    and pushed-down filters; `fmt="csv"` writes headed CSV instead.
    """
    from concurrent.futures import ThreadPoolExecutor

    processed = f"{root}/processed"
    status = raw_csv.ingest_status(lines)
    # The two outputs are independent Spark jobs; submit them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(
                process_uploads, lines, raw_csv.current_raw_uploads(lines), processed, fmt, current_lines(lines)
            ),
            pool.submit(lambda: status.write.mode("overwrite").parquet(f"{root}/status/ingest_status")),
        ]
        for job in jobs:
            job.result()
    return processed


def load_trip_history(spark: SparkSession, path: str, processed_path: str) -> DataFrame:
    """Read one very large headed CSV file, add both distances and store the trips; returns them as stored."""
    enrich_distances(read_trip_records(spark, path)).write.mode("overwrite").parquet(processed_path)
    return spark.read.parquet(processed_path)


def processed_trips(spark: SparkSession, processed_path: str, fmt: str = "parquet") -> DataFrame:
    """Processed trips as stored, marker rows dropped."""
    return read_processed(spark, processed_path, fmt)


def as_trips(processed: DataFrame) -> DataFrame:
    """Processed rows viewed with taxi_trips column names."""
    return processed.withColumnRenamed("id", "trip_id")


def run_full_refresh(lines: DataFrame, root: str, database: str) -> dict[str, str]:
    """Raw lines to processed trips to all nine result tables, registered in `database`."""
    spark = lines.sparkSession
    processed = run_enrichment(lines, root)
    trips = as_trips(read_processed(spark, processed, "parquet")).drop("haversine_distance", "manhattan_distance")
    paths = run_all_results(trips, root)
    register_results(spark, paths, database, f"{root}/catalog/{database}.db")
    return paths


def processed_report(processed: DataFrame) -> DataFrame:
    return processed.select(*PROCESSED_TRIP_COLUMNS)


__all__ = [
    "AGGREGATION_TABLES",
    "ANALYSIS_TABLES",
    "aggregation_tables",
    "analysis_tables",
    "current_lines",
    "enriched_lines",
    "enriched_uploads",
    "load_trip_history",
    "process_uploads",
    "processed_trips",
    "run_aggregations",
    "run_all_results",
    "run_analysis",
    "run_enrichment",
    "run_full_refresh",
    "stored_row_counts",
]
