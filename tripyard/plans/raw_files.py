"""Plans over the raw CSV text lines and storage notifications of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators import notifications
from tripyard.sources import raw_csv
from tripyard.sources.tables import read_csv_lines, read_upload_events


def raw_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows of every raw CSV upload, bound by header name."""
    return raw_csv.parse_trip_lines(read_csv_lines(spark, data_dir))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_csv.ingest_status(read_csv_lines(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_csv.header_report(read_csv_lines(spark, data_dir))


def unparseable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_csv.unparseable_value_counts(read_csv_lines(spark, data_dir))


def dedup_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.dedup_notifications(read_upload_events(spark, data_dir))


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return notifications.upload_inventory(read_upload_events(spark, data_dir))
