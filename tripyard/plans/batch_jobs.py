"""Batch job plans over a data folder; each writes under a fresh work folder.

Every function takes (spark, data_dir), runs the job against the landed
tables of that folder, writes its outputs under a new folder of the session's
checkpoint root, and returns a DataFrame read back from what it stored.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.versions import current_trips
from tripyard.plans import jobs
from tripyard.plans.gate import publish_passing_uploads
from tripyard.sources import raw_csv, sinks
from tripyard.sources.tables import read_csv_lines, read_trips
from tripyard.workspace import new_work_dir

RESULTS_DATABASE = "trip_results"


def distance_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current upload of every raw CSV key, parsed, enriched and stored per source file."""
    root = new_work_dir(spark, "enrichment")
    processed = jobs.run_enrichment(read_csv_lines(spark, data_dir), root)
    return jobs.processed_report(sinks.read_processed(spark, processed, "parquet"))


def processed_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips stored as headed CSV per source file, read back from storage."""
    root = new_work_dir(spark, "processed-csv")
    processed = jobs.run_enrichment(read_csv_lines(spark, data_dir), root, "csv")
    return jobs.processed_report(sinks.read_processed(spark, processed, "csv"))


def reprocess_corrected_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed zone from first uploads, then reprocess keys re-uploaded later."""
    lines = read_csv_lines(spark, data_dir)
    processed = f"{new_work_dir(spark, 'reprocess')}/processed"
    first = raw_csv.first_raw_uploads(lines)
    jobs.process_uploads(lines, first, processed)
    latest = raw_csv.current_raw_uploads(lines)
    corrected = latest.join(first, ["object_key", "upload_id"], "left_anti")
    jobs.process_uploads(lines, corrected, processed)
    cols = ["source_file", "line_no", "upload_id"] + jobs.PROCESSED_TRIP_COLUMNS[2:]
    return sinks.read_processed(spark, processed, "parquet").select(*cols)


def aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four vendor-1 tables over current trips; returns each table's stored row count."""
    root = new_work_dir(spark, "aggregation")
    paths = jobs.run_aggregations(current_trips(read_trips(spark, data_dir)), root)
    return sinks.stored_row_counts(spark, paths)


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five all-vendor tables over current trips; returns each table's stored row count."""
    root = new_work_dir(spark, "analysis")
    paths = jobs.run_analysis(current_trips(read_trips(spark, data_dir)), root)
    return sinks.stored_row_counts(spark, paths)


def _publish_all(spark: SparkSession, data_dir: str, database: str) -> tuple[str, dict[str, str]]:
    root = new_work_dir(spark, "results")
    trips = current_trips(read_trips(spark, data_dir))
    paths = jobs.run_all_results(trips, root)
    sinks.register_results(spark, paths, database, f"{root}/catalog/{database}.db")
    return root, paths


def result_catalog(spark: SparkSession, data_dir: str, database: str = RESULTS_DATABASE) -> DataFrame:
    """Nine result tables registered in `database`; returns name, column count and SQL row count."""
    _, paths = _publish_all(spark, data_dir, database)
    parts = [
        spark.sql(
            f"SELECT '{name}' AS table_name, CAST({len(spark.table(f'`{database}`.`{name}`').columns)} AS INT) AS column_count, "
            f"count(*) AS row_count FROM `{database}`.`{name}`"
        )
        for name in paths
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# An example of ad-hoc SQL over the registered results: vendor 1's share of each hour's trips.
HOURLY_VENDOR_SHARE_SQL = """
SELECT b.pickup_hour, b.count AS all_trips, h.trip_count AS vendor1_trips,
       h.trip_count / b.count AS vendor1_share
FROM busiest_hours b LEFT JOIN hourly_stats h ON b.pickup_hour <=> h.pickup_hour
"""


def sql_over_results(spark: SparkSession, data_dir: str, sql: str = HOURLY_VENDOR_SHARE_SQL) -> DataFrame:
    """Publish and register the result tables, run `sql` over them and save it as headed CSV."""
    root, _ = _publish_all(spark, data_dir, RESULTS_DATABASE)
    return sinks.query_results(spark, sql, RESULTS_DATABASE, f"{root}/query-results/answer")


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines through processed trips to nine registered result tables."""
    root = new_work_dir(spark, "refresh")
    paths = jobs.run_full_refresh(read_csv_lines(spark, data_dir), root, RESULTS_DATABASE)
    return sinks.stored_row_counts(spark, paths)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw CSV files written out as files, then read back with inferred column types."""
    from tripyard.sources.csv_files import export_raw_files, read_csv_inferred

    root = new_work_dir(spark, "raw-zone")
    lines = read_csv_lines(spark, data_dir)
    export_raw_files(lines, raw_csv.current_raw_uploads(lines), root)
    return read_csv_inferred(spark, root)



def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips to a clean table, invalid ones with reasons to a quarantine table; returns the latter."""
    from tripyard.operators.quality import quarantine_invalid_trips as split_and_store

    root = new_work_dir(spark, "quarantine")
    return split_and_store(read_trips(spark, data_dir), f"{root}/clean_trips", f"{root}/quarantined_trips")


def quality_gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine result tables from uploads that pass the quality gate; returns which upload each file publishes."""
    return publish_passing_uploads(read_trips(spark, data_dir), new_work_dir(spark, "gated-results"))
