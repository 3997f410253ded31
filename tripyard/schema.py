"""Column names and types shared by every stage."""

from pyspark.sql import types as T

# The eleven trip columns of a raw CSV file, in the standard header order.
CSV_TRIP_COLUMNS = [
    "id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "store_and_fwd_flag",
    "trip_duration",
]

# Header names a raw file must carry to be processed.
REQUIRED_CSV_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "trip_duration",
]

# Parse type of each known CSV column.
CSV_COLUMN_TYPES = {
    "id": "text",
    "vendor_id": "decimal_int",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "passenger_count": "int",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "store_and_fwd_flag": "text",
    "trip_duration": "int",
}

# Columns whose unparseable values are counted in ingest status.
STATUS_CHECKED_COLUMNS = REQUIRED_CSV_COLUMNS + ["dropoff_datetime"]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("trip_duration", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Columns that describe the trip itself, not the upload that carried it.
TRIP_VALUE_COLUMNS = TRIP_COLUMNS[1:11]

COORDINATE_COLUMNS = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

UPLOAD_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("detail_type", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("storage_class", T.StringType()),
    ]
)


def require_columns(df, columns, what="input"):
    """Raise before any work if `df` lacks one of `columns`."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
