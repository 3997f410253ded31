"""tripyard: trip-record analytics on Spark.

Reads landed taxi-trip data (typed batch tables, raw CSV text lines and storage
notifications), adds great-circle and street-grid distances, and publishes
daily, hourly, location, outlier, vendor and data-quality reports as Parquet
tables that Spark SQL can query. Everything is expressed with the DataFrame,
SQL and Structured Streaming APIs so Catalyst plans it and executors run it.
"""

from tripyard.schema import TRIP_COLUMNS, TRIP_SCHEMA

__all__ = ["TRIP_COLUMNS", "TRIP_SCHEMA"]
