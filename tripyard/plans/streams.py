"""Streaming plans over a data folder: start, drain, and read back the result.

Each function reads a landed table of `data_dir` as a file stream, runs the
streaming query to the end of the available input (`availableNow`), and
returns the published result read back from storage. The stream's output and
checkpoint live in a fresh folder of the session's checkpoint root.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.notifications import inventory_from_state
from tripyard.plans.jobs import PROCESSED_TRIP_COLUMNS
from tripyard.schema import TRIP_COLUMNS
from tripyard.sources.tables import TABLE_SCHEMAS, read_csv_lines
from tripyard.streaming import trips as trip_streams
from tripyard.streaming import uploads as upload_streams
from tripyard.streaming import overdue, results, zone
from tripyard.streaming.publish import path_exists, read_latest
from tripyard.workspace import new_work_dir

# Files older than the newest one are still read: backfilled uploads keep old times.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table of `data_dir` as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file source wants a folder or a pattern; this pattern fits the table as one file or as a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}}}.parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def _latest(spark: SparkSession, out: str, empty_schema: str) -> DataFrame:
    df = read_latest(spark, out)
    return df if df is not None else spark.createDataFrame([], empty_schema)


def streaming_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-daily-stats")
    _run(trip_streams.stream_daily_stats(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return _latest(
        spark,
        out,
        "pickup_date date, total_trips bigint, average_trip_duration_seconds double, total_distance_km double",
    )


def streaming_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-hourly-windows")
    _run(trip_streams.stream_hourly_windows(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return _latest(
        spark, out, "window_start timestamp_ntz, trips bigint, avg_duration_seconds double, vendor1_trips bigint"
    )


def streaming_vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-vendor-performance")
    _run(trip_streams.stream_vendor_performance(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return _latest(
        spark,
        out,
        "vendor_id int, trip_count bigint, avg_duration double, avg_distance double, avg_speed_kmh double",
    )


def streaming_slow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-slow-trips")
    _run(trip_streams.stream_slow_trips(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return spark.read.parquet(out)


def streaming_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-trip-dedup")
    _run(trip_streams.stream_trip_dedup(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return spark.read.schema(TABLE_SCHEMAS["taxi_trips"]).parquet(out)


def streaming_top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-top-pickups")
    _run(trip_streams.stream_top_pickup_locations(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return _latest(spark, out, "pickup_longitude double, pickup_latitude double, pickup_count bigint")


def streaming_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-current-trips")
    _run(upload_streams.stream_current_trips(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return upload_streams.read_current_trips(spark, out, TRIP_COLUMNS)


def streaming_upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-upload-inventory")
    _run(upload_streams.stream_upload_inventory(read_stream(spark, data_dir, "upload_events"), out, ckpt))
    return inventory_from_state(read_latest(spark, out))


def streaming_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-ingest-status")
    _run(upload_streams.stream_ingest_status(read_stream(spark, data_dir, "trip_csv_lines"), out, ckpt))
    return read_latest(spark, f"{out}/status")


def file_arrival_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-file-ingest")
    _run(upload_streams.stream_file_ingest(read_stream(spark, data_dir, "trip_csv_lines"), out, ckpt))
    return zone.current_rows(spark, f"{out}/processed").select(*PROCESSED_TRIP_COLUMNS)


def incremental_result_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four vendor-1 tables after the stream of all uploads, stacked into one."""
    out, ckpt = _dirs(spark, "stream-results")
    _run(results.stream_result_tables(read_stream(spark, data_dir, "taxi_trips"), out, ckpt))
    return results.read_result_tables(spark, out)


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-refresh")
    events = read_stream(spark, data_dir, "upload_events")
    _run(upload_streams.stream_refresh_on_arrival(events, lambda: read_csv_lines(spark, data_dir), out, ckpt))
    path = f"{out}/aggregations/daily_stats"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "pickup_date date, total_trips bigint, average_trip_duration_seconds double, total_distance_km double"
        )
    return spark.read.parquet(path)


def overdue_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads whose data or notification came over an hour after the other part, or never."""
    out, ckpt = _dirs(spark, "stream-overdue")
    signs = overdue.arrivals(*[read_stream(spark, data_dir, name) for name in ("taxi_trips", "trip_csv_lines", "upload_events")])
    _run(overdue.stream_overdue_uploads(signs, out, ckpt))
    state = read_latest(spark, f"{out}/state", overdue.STATE)
    return overdue.overdue_uploads(state if state is not None else spark.createDataFrame([], overdue.STATE))
