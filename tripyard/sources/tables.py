"""Readers of the landed tables stored as Parquet in one folder.

Reads declare their schema, so no inference job runs, and they stay lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.schema import CSV_LINES_SCHEMA, TRIP_SCHEMA, UPLOAD_EVENTS_SCHEMA

TABLE_SCHEMAS = {
    "taxi_trips": TRIP_SCHEMA,
    "trip_csv_lines": CSV_LINES_SCHEMA,
    "upload_events": UPLOAD_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table (taxi_trips, trip_csv_lines or upload_events) from `data_dir`."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")


def read_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_events")
